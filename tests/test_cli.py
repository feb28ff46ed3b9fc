"""Tests for the command-line interface."""

import pytest

from riskweave.catalog import BATCH_JOBS, QUERIES, REPORTS, STREAM_JOBS
from riskweave.cli import main
from riskweave.sources.recording import Recording
from tests.compare import assert_same_rows, to_sorted_rows
from tests.made_up import SyntheticRecording, change, event, member


@pytest.fixture
def recording(record, configure):
    configure("spark.sql.shuffle.partitions", "1")
    synthetic = SyntheticRecording().send("risk", event("a", -1.4)).send("risk", "[]")
    return record(synthetic.send("store", change(member("a", "0049-01-02"))))


def build_topic_args(recording):
    return ["--risk", recording.risk_topic.path, "--store", recording.store_topic.path]


def test_list_prints_all_jobs_and_reports(capsys):
    main(["list"])
    listed_names = [
        line.split()[1].rstrip(":") for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_names == [*STREAM_JOBS, *REPORTS, *BATCH_JOBS]


def test_stream_runs_the_three_feeds_by_default(spark, recording, tmp_path, capsys):
    options = [
        *build_topic_args(recording),
        "--folder",
        str(tmp_path),
        "--sink",
        f"risk_result_feed={tmp_path}/results",
    ]
    main(["stream", "--until-drained", *options])
    output = capsys.readouterr().out
    assert "-1.4" in output and "0049" in output

    message = '{"customer":"a","score":-1.4,"email":"a","birthYear":49}'
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/results")) == [("a", message)]
    main(["result", "risk_result_feed", *options])
    assert message in capsys.readouterr().out


def test_sets_app_name_and_warn_log_level(spark, recording):
    spark.sparkContext.setLogLevel("ERROR")
    main(["report", "customer_records", "--data-dir", recording.folder])
    assert spark.conf.get("spark.app.name") == "riskweave customer_records"
    assert (
        spark._jvm.org.apache.logging.log4j.LogManager.getRootLogger()
        .getLevel()
        .toString()
        == "WARN"
    )


def test_finish_flushes_pending_alerts_to_configured_sink(spark, record, tmp_path):
    options = [
        *build_topic_args(record(SyntheticRecording().send("risk", event("a")))),
        "--folder",
        str(tmp_path),
        "--finish",
    ]
    main(
        [
            "stream",
            "stream_unmatched_timeouts",
            *options,
            "--sink",
            f"stream_unmatched_timeouts={tmp_path}/alerts",
        ]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/alerts").select("customer")
    ) == [("a",)]


def test_stream_rejects_unknown_jobs_and_unsupported_sinks(spark, tmp_path):
    for args in (
        ["no_such_job"],
        ["stream_risk_graph", "--sink", "stream_risk_graph=out"],
    ):
        with pytest.raises(SystemExit):
            main(["stream", *args, "--folder", str(tmp_path)])


def test_report_saves_its_result(spark, recording, tmp_path):
    main(
        [
            "report",
            "risk_join_current_customer",
            "--data-dir",
            recording.folder,
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("customer", "birthYear")
    ) == [("a", 49)]


def test_report_accepts_only_known_parameters(recording, capsys):
    report_args = [
        "report",
        "decline_prediction",
        "--data-dir",
        recording.folder,
        "--set",
    ]
    main([*report_args, "month=2024-01-01"])
    assert "december_mean" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="it has: month"):
        main([*report_args, "year=2024"])


def test_append_job_supports_console_sink(recording, tmp_path, capsys):
    sink = "stream_join_distinct_years=console:5"
    options = [
        *build_topic_args(recording),
        "--folder",
        str(tmp_path),
        "--sink",
        sink,
        "--event-shares",
        "2",
    ]
    main(["stream", "stream_join_distinct_years", "--until-drained", *options])
    assert capsys.readouterr().out.count("-1.4") == 1


def test_watch_runs_sql_over_both_streams(recording, capsys):
    statement = "SELECT score, year(birthDay) FROM CustomerRisk AS e JOIN CustomerRecords ON e.customer = email"
    main(["watch", statement, *build_topic_args(recording), "--until-drained"])
    assert "|-1.4 |49 " in capsys.readouterr().out


def test_console_sink_evaluates_entire_stateful_batch(spark, awkward_dir, capsys):
    statement = (
        "SELECT partition_id, msg_offset, count(*) FROM CustomerRisk GROUP BY ALL"
    )
    recording = Recording(spark, awkward_dir)
    main(
        [
            "watch",
            statement,
            "--risk",
            recording.risk_topic.path,
            "--output-mode",
            "update",
            "--until-drained",
        ]
    )
    assert f"Batch 0: {recording.risk.count()} rows" in capsys.readouterr().out


def test_record_copies_each_message_once(spark, recording, tmp_path):
    for _ in range(2):
        main(
            [
                "record",
                *build_topic_args(recording),
                "--data-dir",
                str(tmp_path),
                "--until-drained",
            ]
        )
    copy = Recording(spark, str(tmp_path))
    assert_same_rows(copy.risk, recording.risk)
    assert_same_rows(copy.store, recording.store)
    assert QUERIES["risk_result_feed"](spark, copy.folder).count() == 1


def test_audit_lists_missing_and_unexpected_results(spark, recording, tmp_path):
    spark.createDataFrame(
        [("a", "{}"), ("b", "{}")], "key string, value string"
    ).write.parquet(f"{tmp_path}/results")
    main(
        [
            "audit",
            f"{tmp_path}/results",
            "--data-dir",
            recording.folder,
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("a", 1, 1, 1, 1),
        ("b", 0, 1, 0, 1),
    ]


def test_sql_can_query_both_topics(recording, capsys):
    statement = "SELECT score, birthDay FROM CustomerRisk JOIN CustomerRecords ON customer = email"
    main(["sql", statement, "--data-dir", recording.folder])
    assert "|-1.4 |0049-01-02|" in capsys.readouterr().out


def test_batch_table_can_be_shown_and_superseded_folders_listed(
    recording, tmp_path, capsys
):
    for _ in range(2):
        main(
            [
                "batch",
                "risk_event_rejects",
                "--data-dir",
                recording.folder,
                "--folder",
                str(tmp_path),
            ]
        )
    capsys.readouterr()
    main(["table", str(tmp_path)])
    assert capsys.readouterr().out.count("not_object") == 1
    main(["superseded", str(tmp_path)])
    (folder,) = capsys.readouterr().out.splitlines()
    assert folder.startswith(f"{tmp_path}/_superseded/")

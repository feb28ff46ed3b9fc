"""Test the persisted output and idempotency of the batch jobs."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskweave.catalog import BATCH_JOBS
from riskweave.plans import archive, quarantine, upkeep
from riskweave.sources.recording import Recording
from riskweave.storage.table import Table
from tests.compare import assert_same_rows, run_reference_query, to_sorted_rows
from tests.made_up import (
    SyntheticRecording,
    change,
    event,
    member,
    make_removal_payload,
)

DAY = timedelta(days=1)


def make_small_recording() -> SyntheticRecording:
    lines = [
        ("a.jsonl", n, text)
        for n, text in enumerate([event(), event(score=7), event(score=7), None], 1)
    ]
    return (
        SyntheticRecording(archive=lines * 2)
        .send("store", change(member()))
        .send("risk", event())
        .send("risk", event(day=None))
        .send("risk", event(score=3), after=40 * DAY)
    )


@pytest.mark.parametrize(
    "name",
    [
        "archive_file_ingest",
        "risk_history_merge",
        "risk_result_backfill",
        "daily_score_restatement",
        "customer_history",
    ],
)
def test_job_is_idempotent(spark, record, tmp_path, name):
    data_dir = record(make_small_recording()).folder
    BATCH_JOBS[name](spark, data_dir, str(tmp_path))
    assert_same_rows(
        BATCH_JOBS[name](spark, data_dir, str(tmp_path)),
        run_reference_query(name, data_dir),
    )


def test_backfill_replaces_previous_date_partitions(spark, record, tmp_path):
    archive.risk_result_backfill(
        spark, record(make_small_recording()).folder, str(tmp_path)
    )
    new_recording = (
        SyntheticRecording()
        .send("store", change(member()))
        .send("risk", event(day="2024-02-02"))
    )
    backfilled_df = archive.risk_result_backfill(
        spark, record(new_recording).folder, str(tmp_path)
    )
    assert to_sorted_rows(backfilled_df.select("riskDate")) == [(date(2024, 2, 2),)]
    assert all("riskDate=2024-02-02" in file for file in backfilled_df.inputFiles())


def test_direct_parquet_read_has_no_duplicates_after_repeated_backfill(
    spark, record, tmp_path
):
    data_dir = record(make_small_recording()).folder
    for _ in range(2):
        archive.risk_result_backfill(spark, data_dir, str(tmp_path))
    parquet_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        parquet_df.select("riskDate", "key", "value"),
        run_reference_query("risk_result_backfill", data_dir),
    )
    assert len(parquet_df.columns) == 3 and (tmp_path / "riskDate=2024-01-01").is_dir()


def test_job_rejects_output_dir_with_unrelated_files(spark, record, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        archive.risk_result_backfill(
            spark, record(make_small_recording()).folder, str(tmp_path)
        )
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    "job", [upkeep.daily_score_restatement, upkeep.approx_active_customers]
)
def test_interleaved_incremental_loads_match_full_load(
    spark, awkward, record, tmp_path, job
):
    arrivals = awkward.arrivals[:600]
    for batch in (arrivals[::3], arrivals[1::3] + arrivals[2::3] + arrivals[:30:3]):
        totals_df = job(spark, record(SyntheticRecording(batch)).folder, str(tmp_path))
    assert_same_rows(totals_df, job(spark, record(SyntheticRecording(arrivals)).folder))


def test_archive_load_recovers_from_failure_before_ledger_commit(
    spark, record, tmp_path, monkeypatch
):
    lines_df = record(make_small_recording()).archive
    failing_loader = archive.ArchiveLoader(spark, str(tmp_path))
    monkeypatch.setattr(failing_loader.ledger, "append", lambda df: None)
    failing_loader.load(lines_df)

    loader = archive.ArchiveLoader(spark, str(tmp_path))
    loader.load(lines_df)
    loader.load(
        lines_df.union(lines_df.replace("a.jsonl", "b.jsonl").filter("line_no = 1"))
    )
    expected = [
        ("a.jsonl", 1, 1.5),
        ("a.jsonl", 2, 7.0),
        ("a.jsonl", 3, 7.0),
        ("b.jsonl", 1, 1.5),
    ]
    assert (
        to_sorted_rows(loader.readings.read().select("file_name", "line_no", "score"))
        == expected
    )
    assert to_sorted_rows(loader.quarantine.read()) == [
        ("a.jsonl", 4, None, "empty", 1)
    ]


def test_late_reading_rewrites_only_its_date_partition(spark, record, tmp_path):
    totals_table = upkeep.open_daily_totals_table(spark, str(tmp_path))
    recording = (
        SyntheticRecording()
        .send("risk", event(day="2024-01-01"))
        .send("risk", event(day="2024-01-02"))
    )
    upkeep.load_monthly_increments(totals_table, record(recording).risk)
    files_before = set(totals_table.read().inputFiles())
    upkeep.load_monthly_increments(
        totals_table,
        record(recording.send("risk", event(day="2024-01-02"), 40 * DAY)).risk,
    )

    (unchanged_file,) = files_before & set(totals_table.read().inputFiles())
    assert "riskDate=2024-01-01" in unchanged_file
    assert to_sorted_rows(
        totals_table.read().select("readings", "loads", "late_readings")
    ) == [(1, 1, 0), (2, 2, 1)]


def test_reloading_month_with_new_events_counts_each_exactly_once(
    spark, record, tmp_path
):
    recording = make_small_recording()
    upkeep.daily_score_restatement(spark, record(recording).folder, str(tmp_path))
    data_dir = record(recording.send("risk", event(score=-4), after=41 * DAY)).folder
    restated_df = upkeep.daily_score_restatement(spark, data_dir, str(tmp_path))
    assert_same_rows(
        restated_df, run_reference_query("daily_score_restatement", data_dir)
    )


def test_purge_deletes_only_removed_customers_and_is_idempotent(
    spark, record, tmp_path
):
    recording = SyntheticRecording()
    for payload in (
        change(member("gone")),
        make_removal_payload(*map(member, ["gone", "back", "idle"])),
        change(member("back")),
    ):
        recording.send("store", payload)
    for payload in (event("gone"), event("gone", None), event("back"), None):
        recording.send("risk", payload)
    data_dir = record(recording).folder

    for expected_deleted in (2, 0):
        report_df = upkeep.removed_customer_purge(spark, data_dir, str(tmp_path))
        assert to_sorted_rows(report_df.select("email", "deleted_events")) == [
            ("gone", expected_deleted),
            ("idle", 0),
        ]
        assert to_sorted_rows(
            Table.open(spark, str(tmp_path)).read().select("customer")
        ) == [("back",), (None,)]


def read_customers_on_disk(table_dir: Path) -> set[str]:
    return {
        name
        for file in table_dir.rglob("bucket=*/*.parquet")
        for name in pq.read_table(file)["customer"].to_pylist()
    }


def test_incremental_purge_reports_all_deleted_events_and_hides_them_from_readers(
    spark, record, tmp_path
):
    recording = (
        SyntheticRecording()
        .send("risk", event("gone"))
        .send("risk", event("later"))
        .send("risk", event("stays"))
    )
    recording.send("store", make_removal_payload(member("gone")))
    upkeep.removed_customer_purge(spark, record(recording).folder, str(tmp_path))
    assert read_customers_on_disk(tmp_path) == {"later", "stays"}

    recording.send("risk", event("gone")).send("risk", event("stays")).send(
        "store", make_removal_payload(member("later"))
    )
    report_df = upkeep.removed_customer_purge(
        spark, record(recording).folder, str(tmp_path)
    )
    assert to_sorted_rows(report_df.select("email", "deleted_events")) == [
        ("gone", 1),
        ("later", 1),
    ]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path)).select("customer")) == [
        ("stays",),
        ("stays",),
    ]
    (superseded_dir,) = Table.open(spark, str(tmp_path)).superseded_folders()
    assert "later" in read_customers_on_disk(Path(superseded_dir))


def test_quarantine_preserves_raw_bytes(spark, awkward_dir, tmp_path):
    rejected_df = quarantine.risk_event_rejects(spark, awkward_dir, str(tmp_path))
    risk_df = Recording(spark, awkward_dir).risk
    expected = risk_df.join(rejected_df, ["partition_id", "msg_offset"], "left_semi")
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*risk_df.columns), expected
    )


def test_repair_fixes_only_known_format_errors(record):
    recording = SyntheticRecording().send(
        "risk", '{"Customer":"a","score":"-2.5","riskDate":"1/31/2024"}'
    )
    for payload in (
        event("b", day=1706745599999),
        event(day="02/30/2024"),
        event(score="high"),
        event(None),
        event(),
    ):
        recording.send("risk", payload)
    repaired_df = quarantine.repair_messages(
        quarantine.get_rejected_messages(record(recording).risk)
    )
    assert to_sorted_rows(repaired_df.select("repairs", "value")) == [
        (
            "customer,score,riskDate",
            '{"customer":"a","score":-2.5,"riskDate":"2024-01-31"}',
        ),
        ("riskDate", event("b", day="2024-01-31T23:59:59.999Z")),
    ]


def test_repair_changes_only_the_malformed_field(record):
    nested_prefix = '{"device":{"score":"7","log":[{"Customer":"}"}]},"note":"\\"score\\":\\"7\\"","customer":"a",'
    payloads = [
        f'{nested_prefix}"score":%s,"riskDate":"2024-01-31T{hour}:00Z"}}'
        for hour in ("09", "17")
    ]
    recording = (
        SyntheticRecording()
        .send("risk", payloads[0] % '"7"')
        .send("risk", payloads[1] % '"07"')
    )
    repaired_df = quarantine.repair_messages(
        quarantine.get_rejected_messages(record(recording).risk)
    )
    assert to_sorted_rows(repaired_df.select("value")) == [
        (payload % 7,) for payload in payloads
    ]

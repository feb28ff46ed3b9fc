"""Tests for the runtime behaviour of streaming jobs: output timing, state eviction, and termination."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskweave.plans import arrival
from riskweave.sources.recording import Recording
from riskweave.sources.topics import FolderTopic
from riskweave.streaming import drills
from riskweave.streaming.boards import CurrentCustomers, CustomerBoard, RiskGraph
from riskweave.streaming.feeds import BirthYearFeed, ResultFeed, ScoreFeed
from riskweave.streaming.job import Inputs, get_default_salt_buckets, run_concurrently
from riskweave.streaming.joins import TimeBoundedJoin
from riskweave.streaming.routing import ChangeRouting
from riskweave.streaming.sequences import (
    DeclineAlerts,
    SmoothedScores,
    UnmatchedTimeouts,
)
from riskweave.streaming.sinks import ForeachBatchSink, open_sink
from riskweave.streaming.windows import SilentCustomers, Sittings
from tests.compare import assert_same_rows, run_reference_query, to_sorted_rows
from tests.made_up import (
    HALF_HOUR,
    SyntheticRecording,
    change,
    encode_base64,
    event,
    member,
    make_removal_payload,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
INSTANT = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "1")


class StreamHarness:
    """Test harness that appends messages to the input topics between job runs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.data_dir = folder / "data"
        self.made_up = SyntheticRecording()
        self.progress = []

    def deliver(self, *messages):
        self.made_up.arrivals.clear()
        for message in messages:
            self.made_up.send(*message)
        self.made_up.write(self.data_dir)

    def job(self, kind, *sink, **overrides):
        inputs = replace(
            Inputs.of(Recording(self.spark, str(self.data_dir))), **overrides
        )
        return kind(self.spark, inputs, str(self.folder / kind.name), *sink)

    def run(self, kind, *messages, **overrides):
        self.deliver(*messages)
        job = self.job(kind, **overrides)
        self.progress = job.drain().recentProgress
        return job


@pytest.fixture
def live(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def make_heartbeats(timestamp):
    """Return empty messages that only advance event time on both topics."""
    return [("risk", None, timestamp), ("store", None, timestamp)]


def test_console_feed_prints_from_earliest_offset_on_every_run(live, capsys):
    live.run(ScoreFeed, ("risk", event("first@x.example")), ("risk", b"\xff"))
    capsys.readouterr()
    live.run(ScoreFeed, ("risk", event("second@x.example")))
    stdout = capsys.readouterr().out
    assert "first@x.example" in stdout and "second@x.example" in stdout


@pytest.mark.parametrize(("address", "shown"), [("console", 20), ("console:all", 50)])
def test_console_sink_saves_all_rows_and_prints_transcript_path(
    spark, live, capsys, address, shown
):
    live.deliver(*[("risk", event())] * 50)
    transcript_path = str(live.folder / "transcript")
    live.job(ScoreFeed, open_sink(address, transcript=transcript_path)).drain()
    stdout = capsys.readouterr().out
    assert stdout.count("ada@x.example") == shown and transcript_path in stdout
    assert spark.read.parquet(transcript_path).count() == 50


def test_started_job_runs_until_stopped(live):
    live.deliver(("risk", event("a", 8)))
    job = live.job(ResultFeed)
    query = job.start()
    try:
        query.processAllAvailable()
        live.deliver(("store", change(member("a"))))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_rows(job.result()) == [
        ("a", '{"customer":"a","score":8.0,"email":"a","birthYear":1950}')
    ]


def test_job_failure_stops_concurrent_jobs(spark, live):
    def fail_write(_batch_df, _load_id):
        raise OSError("sink unreachable")

    live.deliver(("risk", event()))
    with pytest.raises(StreamingQueryException, match="sink unreachable"):
        run_concurrently(
            [live.job(BirthYearFeed), live.job(ScoreFeed, ForeachBatchSink(fail_write))]
        )
    assert not spark.streams.active


def test_missing_input_is_named_in_error(live):
    live.deliver()
    with pytest.raises(ValueError, match="store"):
        live.job(ResultFeed, store=None).drain()


def test_job_preserves_session_conf_and_uses_configured_state_store(
    spark, live, configure
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure("spark.sql.streaming.stateStore.providerClass", provider)
    original_conf = spark.conf.getAll
    assert (
        live.run(ResultFeed, ("risk", event()), ("store", change(member())))
        .result()
        .count()
        == 1
    )
    assert spark.conf.getAll == original_conf
    assert not any(
        "rocksdb" in metric
        for metric in live.progress[0].stateOperators[0].customMetrics
    )


def read_join_state(job, side):
    return (
        job.spark.read.format("statestore")
        .option("joinSide", side)
        .load(job.checkpoint())
    )


@pytest.mark.parametrize(
    "changes", [{}, {"event_shares": 1, "busy_accounts": ["ada@x.example"]}]
)
def test_join_state_is_salted_for_key_that_becomes_hot_after_first_run(
    live, configure, changes
):
    configure("spark.sql.shuffle.partitions", "8")
    live.run(ResultFeed, ("store", change(member())), **changes)
    job = live.run(ResultFeed, *[("risk", event())] * 2000)
    state_counts = [
        count
        for _, count in read_join_state(job, "left")
        .groupBy("partition_id")
        .count()
        .collect()
    ]
    output_counts = [
        count
        for _, count in job.result().groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(state_counts) == sum(output_counts) == 2000
        and max(*state_counts, *output_counts) <= 1000
    )


def test_salt_buckets_scale_with_shuffle_partitions_and_persist_across_restarts(
    spark, live, awkward, configure
):
    awkward.write(live.data_dir)
    configure("spark.sql.shuffle.partitions", "400")
    event_salting, _ = live.job(ResultFeed).spreads
    events_df = spark.range(2000).withColumn("customer", F.lit("newly.busy@x.example"))
    configure("spark.sql.shuffle.partitions", "8")
    assert events_df.select(event_salting.one_share("id")).distinct().count() == 20
    assert live.job(ResultFeed).spreads[0] == event_salting


def test_state_growth_report_matches_state_store(spark, live, awkward):
    data_dir = awkward.write(live.data_dir)
    report = (
        arrival.join_state_growth(spark, data_dir)
        .orderBy(F.desc("sent_date"), "source")
        .take(2)
    )
    for kind, column in {
        ResultFeed: "held_for_ever",
        TimeBoundedJoin: "held_in_range",
    }.items():
        job = live.job(kind)
        job.drain()
        assert [read_join_state(job, side).count() for side in ("left", "right")] == [
            row[column] for row in report
        ]


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    }


@pytest.mark.parametrize("kind", [CurrentCustomers, CustomerBoard, RiskGraph])
def test_small_batch_writes_few_rows_to_large_table(live, kind):
    def make_messages(num_customers, birth_year):
        emails = [f"user{i}" for i in range(num_customers)]
        return [
            message
            for email in emails
            for message in [
                ("risk", event(email)),
                ("store", change(member(email, birth_year))),
            ]
        ]

    live.run(kind, *make_messages(2000, "1950"))
    existing_files = count_rows_per_file(live.folder / kind.name)
    job = live.run(kind, *make_messages(15, "1951"))
    assert (
        0
        < sum(
            num_rows
            for file, num_rows in count_rows_per_file(live.folder / kind.name).items()
            if file not in existing_files
        )
        <= 32
    )
    assert_same_rows(job.result(), run_reference_query(kind.name, str(live.data_dir)))


def test_each_route_has_own_table_and_only_quarantine_keeps_raw_payload(spark, live):
    exercise_json = json.dumps(
        {"customer": {"email": "a"}, "steps": 7, "startTime": 5, "stopTime": 25}
    )
    invalid_exercise_json = json.dumps(
        {"customer": [1], "steps": "7", "startTime": -(2**63), "stopTime": 1}
    )
    write_payload = json.dumps({"key": encode_base64("k"), "value": encode_base64("v")})
    payloads = [
        change(exercise_json, invalid_exercise_json, key="Exercise"),
        change(member()),
        make_removal_payload("x"),
        write_payload,
        change(),
        b"\xff",
    ]
    job = live.run(ChangeRouting, *(("store", payload) for payload in payloads))

    def read_route(route, *columns):
        return to_sorted_rows(
            spark.read.parquet(f"{job.folder}/{route}").select(*columns)
        )

    assert read_route("exercise", "email", "steps", "duration_ms") == [
        ("a", 7, 20),
        (None, None, None),
    ]
    assert read_route("customer", "email", "msg_value") == [("ada@x.example", None)]
    assert read_route("removal", "content") + read_route("write", "content") == [
        ("x",),
        ("v",),
    ]
    assert set(read_route("quarantine", "msg_value")) == {
        (change().encode(),),
        (b"\xff",),
    }


def test_time_bounded_join_applies_bounds_to_event_ten_days_late_then_evicts_state(
    live,
):
    event_time = 40 * DAY
    store_times = [
        event_time - 30 * DAY - INSTANT,
        event_time - 30 * DAY,
        event_time + HOUR,
        event_time + HOUR + INSTANT,
    ]
    live.run(
        TimeBoundedJoin,
        *(("store", change(member()), time) for time in store_times),
        *make_heartbeats(event_time + 10 * DAY),
    )
    job = live.run(
        TimeBoundedJoin,
        ("risk", event(), event_time),
        *make_heartbeats(event_time + 50 * DAY),
    )

    assert job.result().count() == 2
    assert_same_rows(job.result(), run_reference_query(job.name, str(live.data_dir)))
    num_evicted = sum(batch.stateOperators[0].numRowsRemoved for batch in live.progress)
    assert num_evicted == 1 + len(store_times) * get_default_salt_buckets(job.spark)


def test_reading_ten_days_late_merges_two_sessions(live):
    live.run(
        Sittings,
        ("risk", event()),
        ("risk", event(), 2 * HALF_HOUR),
        *make_heartbeats(10 * DAY + HALF_HOUR),
    )
    job = live.run(
        Sittings,
        ("risk", event(), HALF_HOUR),
        ("risk", event(), 3 * HALF_HOUR + INSTANT),
    )
    job.finish()
    assert to_sorted_rows(job.delivered().select("readings", "mean_score")) == [
        (1, 1.5),
        (3, 1.5),
    ]


def test_dropped_late_reading_is_logged(live, caplog):
    live.run(Sittings, *make_heartbeats(30 * DAY))
    job = live.run(Sittings, ("risk", event()))
    job.finish()
    assert job.result().isEmpty()
    assert "dropped at least 1 rows as too late" in caplog.text


def test_inactivity_is_detected_without_new_customer_events(live):
    job = live.run(
        SilentCustomers, ("risk", event("quiet")), *make_heartbeats(14 * DAY)
    )
    assert job.result().isEmpty()
    job = live.run(SilentCustomers, *make_heartbeats(25 * DAY))
    assert to_sorted_rows(job.delivered().select("customer", "returned_at")) == [
        ("quiet", None)
    ]
    job = live.run(SilentCustomers, ("risk", event("quiet"), 26 * DAY))
    job.finish()
    assert_same_rows(job.result(), run_reference_query(job.name, str(live.data_dir)))


def test_consecutive_declines_are_tracked_across_batches(live):
    live.run(
        DeclineAlerts,
        ("risk", event(score=9)),
        ("risk", event(score=8), DAY),
        *make_heartbeats(12 * DAY),
    )
    later_messages = [
        ("risk", event(score=score), day * DAY)
        for score, day in ((5, 5), (6, 4), (7, 2))
    ]
    job = live.run(DeclineAlerts, *later_messages, *make_heartbeats(30 * DAY))
    assert to_sorted_rows(job.delivered().select("from_score", "score")) == [(9.0, 6.0)]


def test_reading_behind_watermark_is_logged_and_excluded_from_smoothing(live, caplog):
    live.run(SmoothedScores, ("risk", event(score=10)), *make_heartbeats(12 * DAY))
    job = live.run(
        SmoothedScores,
        ("risk", event(score=99), 2 * DAY - 2 * HOUR),
        ("risk", event(score=0), 2 * DAY),
    )
    job.finish()
    assert "dropped at least 1 rows as too late" in caplog.text
    assert to_sorted_rows(job.result().select("readings", "smoothed_score")) == [
        (2, pytest.approx(8.0))
    ]


def test_readings_are_buffered_in_bounded_state_rows_until_watermark_passes(
    spark, live
):
    live.run(
        SmoothedScores,
        ("risk", event(), 11 * DAY),
        *[("risk", event(), 15 * DAY)] * 9000,
    )
    job = live.run(SmoothedScores, *make_heartbeats(23 * DAY))
    assert to_sorted_rows(job.result().select("readings")) == [(1,)]
    assert spark.read.format("statestore").load(job.checkpoint()).count() == 3


def test_finish_flushes_pending_alerts_exactly_once(live):
    job = live.run(UnmatchedTimeouts, ("risk", event("a")), ("risk", event("b"), DAY))
    assert job.delivered().isEmpty()
    for _ in range(2):
        live.job(UnmatchedTimeouts).finish()
        assert to_sorted_rows(job.delivered().select("customer")) == [("a",), ("b",)]


def test_no_alert_is_emitted_while_store_topic_lags(live):
    job = live.run(
        UnmatchedTimeouts,
        ("risk", event("a")),
        ("risk", event("b"), 50 * DAY),
        ("store", None),
    )
    assert job.delivered().isEmpty()
    job = live.run(
        UnmatchedTimeouts,
        ("store", change(member("a")), HOUR),
        *make_heartbeats(70 * DAY),
    )
    assert to_sorted_rows(job.delivered().select("customer")) == [("b",)]


def test_late_record_timestamped_at_deadline_suppresses_alert(live):
    live.run(
        UnmatchedTimeouts,
        ("risk", event("in time")),
        ("risk", event("too late")),
        *make_heartbeats(11 * DAY),
    )
    records = [
        ("store", change(member("in time")), DAY),
        ("store", change(member("too late")), DAY + INSTANT),
    ]
    job = live.run(UnmatchedTimeouts, *records, *make_heartbeats(12 * DAY))
    assert to_sorted_rows(job.delivered().select("customer")) == [("too late",)]


def test_late_drop_report_matches_messages_dropped_by_join(
    spark, awkward_dir, tmp_path
):
    dropped_df = drills.stream_late_drop_report(
        spark, awkward_dir, str(tmp_path / "drill")
    ).cache()
    assert {row.source for row in dropped_df.collect()} == {"risk_topic", "store_topic"}

    recording = Recording(spark, awkward_dir)
    retained_dir = SyntheticRecording().write(tmp_path / "survivors")
    for source, messages_df in {
        "risk_topic": recording.risk,
        "store_topic": recording.store,
    }.items():
        retained_df = messages_df.join(
            dropped_df.filter(dropped_df.source == source),
            ["partition_id", "msg_offset"],
            "left_anti",
        )
        retained_df.drop("msg_key").write.mode("append").parquet(
            f"{retained_dir}/{source}.parquet"
        )
    joined_df = spark.read.parquet(str(tmp_path / "drill" / "output"))
    assert_same_rows(
        joined_df, run_reference_query("stream_join_time_bounded", retained_dir)
    )


def test_late_drop_report_replays_topics_without_shuffle(
    spark, awkward_dir, as_if_large, monkeypatch
):
    original_deliver, plans = FolderTopic.deliver, []

    def capture_plan_and_deliver(topic, messages):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        original_deliver(topic, messages)

    monkeypatch.setattr(FolderTopic, "deliver", capture_plan_and_deliver)
    assert drills.stream_late_drop_report(spark, awkward_dir).count()
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0] * 4


def test_lateness_reports_match_job_fed_in_arrival_order(spark, live, record):
    # (send hour, partition) pairs in arrival order. Messages are ordered within each of the two partitions.
    arrivals = [(10, 0), (5, 1), (9, 1), (20, 0), (12, 1)]
    allowed_lateness = HOUR
    full_recording = SyntheticRecording()
    deliveries = [[("store", change(member())), ("store", None, 30 * HOUR)]]
    deliveries += [
        [("risk", event(score=hour), hour * HOUR, partition)]
        for hour, partition in arrivals
    ]
    live.deliver()
    job = live.job(TimeBoundedJoin, lateness=allowed_lateness)
    query = job.start()
    try:
        for minute, delivery in enumerate(deliveries):
            live.deliver(*delivery)
            # Wait twice: the first call may return after a source poll that started before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
            for message in delivery:
                full_recording.send(*message).arriving(DAY + timedelta(minutes=minute))
    finally:
        query.stop()
    assert {row.score for row in job.result().collect()} == {10, 9, 20}

    data_dir = record(full_recording).folder
    dropped_df = drills.stream_late_drop_report(
        spark, data_dir, lateness=allowed_lateness
    )
    assert {hour for (hour,) in dropped_df.select(F.hour("msg_ts")).collect()} == {
        5,
        12,
    }
    losses_df = arrival.lateness_limit_losses(spark, data_dir).filter(
        F.col("limit_seconds") == allowed_lateness.total_seconds()
    )
    assert to_sorted_rows(losses_df.select("source", "late_messages")) == [
        ("risk_topic", 2),
        ("store_topic", 0),
    ]


def test_drill_salts_only_hot_keys_and_resumes_from_snapshots(
    spark, record, tmp_path, configure, as_if_large
):
    configure("spark.sql.shuffle.partitions", "8")
    recording = SyntheticRecording()
    hot_key = "ada@x.example"
    folder = tmp_path / "drill"
    for email in (hot_key, "quiet"):
        recording.send("store", change(member(email))).send("risk", event(email))
    # The account becomes a hot key only after the first run.
    for _ in range(2000):
        recording.send("risk", event(hot_key), 60 * DAY)
    data_dir = record(recording).folder
    original_conf = spark.conf.getAll
    audit_df = drills.risk_result_delivery_audit(spark, data_dir, str(folder))
    assert to_sorted_rows(audit_df) == [
        (hot_key, 2001, 4001, 0, 2000),
        ("quiet", 1, 1, 0, 0),
    ]
    assert spark.conf.getAll == original_conf

    job = ResultFeed(spark, Inputs(), str(folder))
    state_counts = [
        count
        for _, count in read_join_state(job, "left")
        .groupBy("partition_id")
        .count()
        .collect()
    ]
    assert sum(state_counts) == 2002 and max(state_counts) <= 1000
    assert read_join_state(job, "right").filter("value.email = 'quiet'").count() == 1
    assert not list(folder.rglob("*.changelog"))


def test_drill_rejects_non_empty_folder(spark, awkward_dir):
    with pytest.raises(FileExistsError):
        drills.risk_result_restart(spark, awkward_dir, awkward_dir)

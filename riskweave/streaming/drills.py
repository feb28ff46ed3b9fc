"""Rehearsals of the joining jobs on a recording: a restart, a crash, and too tight a lateness limit.

A drill hands the recorded messages, unchanged, to a real job in several deliveries.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskweave.operators import decode
from riskweave.operators.arrivals import get_arrival_order
from riskweave.operators.skew import bloom_filter_join
from riskweave.plans.arrival import find_late_messages
from riskweave.plans.delivery import reconcile_deliveries
from riskweave.schemas import MESSAGE_ID_COLUMNS
from riskweave.session import use_default_settings
from riskweave.sources.recording import Recording
from riskweave.sources.topics import FolderTopic
from riskweave.storage.files import Files
from riskweave.storage.table import Load
from riskweave.storage.workspace import allocate_temp_folder, stage
from riskweave.streaming.feeds import ResultFeed
from riskweave.streaming.job import (
    DEFAULT_LATENESS,
    STATE_CHANGELOG_KEY,
    Inputs,
    StreamJob,
)
from riskweave.streaming.joins import TimeBoundedJoin
from riskweave.streaming.sinks import ForeachBatchSink, FolderSink

DEFAULT_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)
_RESULT_WITH_RUN_SCHEMA = "run int, key string, value string"


class _ReplayHarness:
    """Two empty topics that will get the messages of a recording, and a job folder."""

    def __init__(
        self,
        recording: Recording,
        folder: str | None,
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        self.folder = folder or allocate_temp_folder(recording.spark, "drill")
        if Files(recording.spark).names(self.folder):
            raise FileExistsError(
                f"A drill starts from nothing, but {self.folder} is not empty"
            )
        self._risk, self._store = FolderTopic(f"{self.folder}/risk"), FolderTopic(
            f"{self.folder}/store"
        )
        self.inputs = Inputs(
            self._risk, self._store, lateness=lateness, foreseen=recording
        )

    def deliver(self, risk: DataFrame, store: DataFrame, chosen: Column) -> None:
        self._risk.deliver(risk.filter(chosen))
        self._store.deliver(store.filter(chosen))


def _run_until_drained(job: StreamJob) -> None:
    """Run a job through a delivery, saving its state as snapshots unless the session says otherwise.

    A drill restarts its job after every delivery. From a log of changes, each start would write all state anew,
    row by row.
    """
    with use_default_settings(job.spark, {STATE_CHANGELOG_KEY: "false"}):
        job.drain()


@dataclass(frozen=True)
class _RunTaggedSink(FolderSink):
    """A folder whose rows say which run wrote them."""

    run: int = 1

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return super().writer(rows.withColumn("run", F.lit(self.run)))


def risk_result_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Stop and restart the result feed twice, and return its messages with the ``run`` that wrote each.

    Run 1 sees the messages before ``cut``, run 2 also the rest, and run 3 nothing new. Progress, join state
    and results are kept under ``output``.
    """
    recording = Recording(spark, data_dir)
    rehearsal = _ReplayHarness(recording, output)
    early = F.col("msg_ts") < F.lit(cut)
    results = f"{rehearsal.folder}/results"
    for run, delivery in enumerate([early, ~early, None], start=1):
        if delivery is not None:
            rehearsal.deliver(recording.risk, recording.store, delivery)
        _run_until_drained(
            ResultFeed(
                spark,
                rehearsal.inputs,
                rehearsal.folder,
                _RunTaggedSink(results, run=run),
            )
        )
    return spark.read.schema(_RESULT_WITH_RUN_SCHEMA).parquet(results)


class PlannedCrash(Exception):
    """Ends a drill's job on purpose."""


def risk_result_crash_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Crash the result feed between publishing and saving progress, resume it, and return all it published.

    Like Kafka, the stand-in topic takes a batch again that it already has. Run 1 publishes the messages
    before ``cut``. Run 2 publishes the rest and crashes, and run 3 publishes those once more. So every
    message arrives at least once, and only those of the interrupted batch twice.
    """
    recording = Recording(spark, data_dir)
    rehearsal = _ReplayHarness(recording, output)
    results = f"{rehearsal.folder}/results"

    def run_feed(run: int, crash: bool = False) -> None:
        def publish(batch: DataFrame, _load: Load) -> None:
            batch.withColumn("run", F.lit(run)).write.mode("append").parquet(results)
            if crash:
                raise PlannedCrash

        try:
            _run_until_drained(
                ResultFeed(
                    spark, rehearsal.inputs, rehearsal.folder, ForeachBatchSink(publish)
                )
            )
        except StreamingQueryException as failure:
            if not (crash and PlannedCrash.__name__ in str(failure)):
                raise

    early = F.col("msg_ts") < F.lit(cut)
    rehearsal.deliver(recording.risk, recording.store, early)
    run_feed(1)
    rehearsal.deliver(recording.risk, recording.store, ~early)
    run_feed(2, crash=True)
    run_feed(3)
    return spark.read.schema(_RESULT_WITH_RUN_SCHEMA).parquet(results)


def risk_result_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Crash and resume the result feed, and report per customer how many messages were lost or repeated."""
    recording = Recording(spark, data_dir)
    return reconcile_deliveries(
        risk_result_crash_delivery(spark, data_dir, output, cut),
        recording.risk,
        recording.store,
    )


def stream_late_drop_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = timedelta(minutes=1),
    interval: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """List the events and records that the time-bounded join drops under a tight lateness limit, and run it so.

    The job is taken to work through whatever has arrived once per ``interval``. That makes far too many batches to
    run, so the ``watermark`` that each message meets is computed from the order of arrival. The real join then
    gets the punctual messages first and the late ones after them. It drops the same ones that way, and leaves under
    ``output`` exactly the pairs that the live job would publish.
    """
    recording = Recording(spark, data_dir)
    rehearsal = _ReplayHarness(recording, output, lateness)
    late = stage(
        find_late_messages(get_arrival_order(recording), lateness, interval).drop(
            "msg_ts"
        )
    ).rows
    risk, store = (
        bloom_filter_join(
            topic.backlog(spark),
            late.filter(F.col("source") == source),
            *MESSAGE_ID_COLUMNS,
        )
        for source, topic in {
            "risk_topic": recording.risk_topic,
            "store_topic": recording.store_topic,
        }.items()
    )
    is_late = F.col("watermark").isNotNull()
    for delivery in (~is_late, is_late):
        rehearsal.deliver(risk, store, delivery)
        _run_until_drained(TimeBoundedJoin(spark, rehearsal.inputs, rehearsal.folder))

    late_by = (F.unix_millis("watermark") - F.unix_millis("msg_ts")).alias("late_by_ms")
    report = [
        "source",
        *MESSAGE_ID_COLUMNS,
        "customer",
        "msg_ts",
        "arrival",
        "watermark",
        late_by,
    ]
    records = decode.parse_records_with_email(store.filter(is_late)).withColumnRenamed(
        "email", "customer"
    )
    return (
        decode.parse_customer_events(risk.filter(is_late))
        .select(*report)
        .union(records.select(*report))
    )

"""Base classes for streaming jobs, covering inputs, query lifecycle and checkpointing."""

import math
import zlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import Any, ClassVar, Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskweave.functions.dates import format_duration
from riskweave.schemas import MESSAGE_SCHEMA
from riskweave.session import (
    SHUFFLE_PARTITIONS_KEY,
    use_default_settings,
    forced_settings,
    get_shuffle_partitions,
)
from riskweave.sources.recording import Recording, read_export
from riskweave.sources.topics import FolderTopic, Topic
from riskweave.storage.files import Files
from riskweave.storage.table import Load
from riskweave.storage.workspace import allocate_temp_folder
from riskweave.streaming.monitoring import MonitoredQuery
from riskweave.streaming.sinks import ForeachBatchSink, FolderSink, Sink

DEFAULT_LATENESS = timedelta(days=10)
MIN_SALT_BUCKETS = 8
# Spark drops rows exactly at the watermark, so this margin keeps messages that are exactly at the lateness limit.
WATERMARK_MARGIN = timedelta(seconds=1)
# Timestamps of the empty sentinel messages: one marks the end of input, the other advances the watermark past it.
END_OF_INPUT = datetime(5000, 1, 1, tzinfo=UTC)
_END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)
_END_FOLDER = "end_of_input"

# These settings are defaults; values set on the session take precedence.
_STREAMING_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# RocksDB keeps state on disk, so state can exceed the heap. Join state format 3 uses one store per task, not four.
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    STATE_CHANGELOG_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns a shell process for every rename, and
# Hadoop already checksums every file.
_MOUNTED_FS_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_default_salt_buckets(spark: SparkSession) -> int:
    """Return the default number of salt buckets for each customer's events in a streaming join.

    More buckets spread a hot key over more tasks, but the customer's records are replicated to every bucket.
    The maximum load per task is lowest when the bucket count is near the square root of the number of tasks.
    """
    return max(MIN_SALT_BUCKETS, math.isqrt(get_shuffle_partitions(spark)))


@dataclass(frozen=True)
class Inputs:
    """The input topics and export path of a job, with their lateness and skew settings.

    ``lateness`` is how far a message's timestamp may lag behind those of earlier messages. Joins salt each
    customer's events into ``event_shares`` buckets (see :func:`get_default_salt_buckets`), and spread the events of
    ``busy_accounts`` across all tasks. ``foreseen`` is a recording of the topics' complete input. When it is set,
    all hot keys are known in advance, so by default only the keys that are hot in that recording are salted.
    """

    risk: Topic | None = None
    store: Topic | None = None
    export: str | None = None
    lateness: timedelta = DEFAULT_LATENESS
    event_shares: int | None = None
    busy_accounts: Sequence[str] = ()
    foreseen: Recording | None = None

    @classmethod
    def of(cls, recording: Recording) -> Self:
        """Create inputs from a recording's topics and export."""
        return cls(recording.risk_topic, recording.store_topic, recording.export_path)

    def needed(self, name: Literal["risk", "store", "export"]) -> Any:
        """Return a required input, raising ``ValueError`` if it is not set."""
        value = getattr(self, name)
        if value is None:
            raise ValueError(f"The job needs the input {name!r}, which was not given")
        return value


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and outputs under one folder.

    A new job created with the same folder resumes from that checkpoint.
    """

    name: ClassVar[str]
    output_mode: str = "append"
    # Whether rows are buffered until the watermark passes, so the last ones are emitted only at end of input.
    holds_back: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str, sink: Sink):
        self.spark = spark
        self.inputs = inputs
        self.folder = folder
        self.sink = sink

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job over a recording in a new temporary folder and return its result."""
        job = cls(
            spark,
            Inputs.of(Recording(spark, data_dir)),
            allocate_temp_folder(spark, cls.name),
        )
        # A recording is read in a single batch, so the end-of-input sentinel can be part of that batch.
        job.finish(caught_up=True)
        return job.result()

    @abstractmethod
    def build(self) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output so far from its sink or tables."""

    @cached_property
    def rows(self) -> DataFrame:
        """The cached result of :meth:`build`."""
        return self.build()

    def prepare(self) -> None:
        """Run any setup needed before the first batch. Called on every start."""

    def checkpoint(self) -> str:
        """Return the checkpoint location for the next start."""
        return f"{self.folder}/progress"

    def start(
        self, until_drained: bool = False, interval: timedelta = timedelta(0)
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. With ``until_drained``, process available data and stop."""
        self.prepare()
        checkpoint = self.checkpoint()
        trigger = (
            {"availableNow": True}
            if until_drained
            else {"processingTime": format_duration(interval)}
        )
        writer = (
            self._writer()
            .queryName(f"{self.name}-{zlib.crc32(checkpoint.encode()):08x}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        with use_default_settings(self.spark, self._settings(checkpoint)):
            return writer.start()

    def drain(self) -> StreamingQuery:
        """Process all currently available messages and return the terminated query."""
        return run_concurrently([self], until_drained=True)[0]

    def finish(self, caught_up: bool = False) -> None:
        """Drain the topics, signal end of input, and flush all buffered rows. This is idempotent.

        Sentinel messages advance the watermark to the far future, so any subsequent message is dropped as late.
        """
        if not (caught_up and self.holds_back):
            self.drain()
        if self.holds_back:
            with forced_settings(
                self.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
            ):
                # A watermark takes effect in the next batch. Spark runs a no-data batch, but not for every source.
                if self._announce_end().lastProgress.numInputRows:
                    self._announce_end()

    @property
    def risk(self) -> DataFrame:
        """The stream of risk messages."""
        return self.inputs.needed("risk").stream(self.spark)

    @property
    def store(self) -> DataFrame:
        """The stream of store messages."""
        return self.inputs.needed("store").stream(self.spark)

    @property
    def export(self) -> DataFrame:
        """The customer export."""
        return read_export(self.spark, self.inputs.needed("export"))

    def on_time(self, messages: DataFrame) -> DataFrame:
        """Add a watermark on ``msg_ts`` using the configured lateness."""
        if self.holds_back:
            # Use a glob pattern so that the folder does not have to exist yet.
            sentinels = self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(
                f"{self.folder}/{{{_END_FOLDER}}}"
            )
            messages = messages.unionByName(sentinels)
        return messages.withWatermark(
            "msg_ts", format_duration(self.inputs.lateness + WATERMARK_MARGIN)
        )

    def _announce_end(self) -> StreamingQuery:
        sentinel_topic = FolderTopic(f"{self.folder}/{_END_FOLDER}")
        timestamps = (
            [_END_OF_TIME]
            if Files(self.spark).names(sentinel_topic.path)
            else [END_OF_INPUT, _END_OF_TIME]
        )
        sentinel_topic.deliver(
            self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(timestamps)).alias("msg_ts")
            )
        )
        return self.drain()

    def _writer(self) -> DataStreamWriter:
        return self.sink.writer(self.rows)

    def _settings(self, checkpoint: str) -> dict[str, str]:
        settings = _STREAMING_SETTINGS | {
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark))
        }
        if self.spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
            settings |= _ROCKSDB_SETTINGS
        if Files(self.spark).is_mounted(checkpoint):
            settings |= _MOUNTED_FS_SETTINGS
        return settings


class AppendJob(StreamJob):
    """A job that appends each row once to a sink, by default the ``output`` folder."""

    def __init__(
        self, spark: SparkSession, inputs: Inputs, folder: str, sink: Sink | None = None
    ):
        super().__init__(
            spark, inputs, folder, sink or self.default_sink(spark, folder)
        )

    def default_sink(self, spark: SparkSession, folder: str) -> Sink:
        """Create the sink to use when none is provided."""
        return FolderSink(f"{folder}/output")

    def delivered(self) -> DataFrame:
        """Read the rows written to the sink, which must be a :class:`FolderSink`."""
        if not isinstance(self.sink, FolderSink):
            raise TypeError(f"{self.name} delivers to a sink that cannot be read back")
        return self.sink.read(self.spark, self._delivered_schema())

    def result(self) -> DataFrame:
        return self.delivered()

    def _delivered_schema(self) -> StructType:
        return self.rows.schema


class BatchTransformJob(AppendJob):
    """An append job that transforms each micro-batch before writing it, for example with a table lookup."""

    # The output schema as a DDL string.
    columns: ClassVar[str]

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Process a micro-batch as in :meth:`TableJob.apply`, calling :meth:`deliver` at most once."""

    def deliver(self, df: DataFrame, load_id: Load) -> None:
        """Conform a micro-batch's output to the output schema and write it to the sink."""
        self.sink.put(df.to(self._delivered_schema()), load_id.number)

    def _writer(self) -> DataStreamWriter:
        return ForeachBatchSink(self.apply).writer(self.rows)

    def _delivered_schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class TableJob(StreamJob):
    """A job that applies each micro-batch to stored tables."""

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder, ForeachBatchSink(self.apply))

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Update the tables. After a crash, the last batch is retried with the same ``load_id``.

        A batch from a stateful stream must be fully evaluated even on a retry, because that commits the state.
        """


def run_concurrently(
    jobs: Sequence[StreamJob],
    until_drained: bool = False,
    interval: timedelta = timedelta(0),
) -> list[StreamingQuery]:
    """Run jobs concurrently and await termination. If one fails, stop the others and raise its error."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(until_drained, interval))
        running = [MonitoredQuery(query) for query in queries]
        while running:
            running = [query for query in running if not query.wait(seconds=1)]
    finally:
        for query in queries:
            query.stop()
    return queries

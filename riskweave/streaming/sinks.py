"""Output sinks for streaming jobs."""

import re
import sys
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskweave.functions.text import compact_json
from riskweave.sources.topics import KAFKA_SCHEME, KafkaTopic
from riskweave.storage.batches import BatchFolder
from riskweave.storage.files import OwnFolder
from riskweave.storage.table import Load
from riskweave.storage.workspace import scratch, stage

DEFAULT_CONSOLE_ROWS = 20

# Prevents concurrent jobs from interleaving their console output.
_CONSOLE_LOCK = threading.Lock()


class Sink(Protocol):
    """A destination for the rows of a stream."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for this sink. The caller sets the checkpoint location and trigger."""
        return df.writeStream.foreachBatch(self.put)

    def put(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Prints the first ``shown_rows`` rows of each batch (all if ``None``) and saves every row under ``transcript``.

    Spark's built-in console sink collects the whole batch to the driver before printing a few rows. This sink
    writes the batch to storage and prints from there.
    """

    transcript: str
    shown_rows: int | None = DEFAULT_CONSOLE_ROWS

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        shown_rows: int | None = DEFAULT_CONSOLE_ROWS,
    ) -> Self:
        """Create a console sink with a new transcript directory under ``folder``."""
        return cls(OwnFolder(spark, folder, "transcript").path, shown_rows)

    def put(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = stage(batch_df, f"{self.transcript}/batch={batch_id}")
        with _CONSOLE_LOCK:
            print(f"Batch {batch_id}: {staged.count} rows, kept in {staged.path}")
            if self.shown_rows is None:
                for row in staged.rows.toLocalIterator():
                    print(*row, sep="\t")
            else:
                staged.rows.show(self.shown_rows, truncate=False)
            sys.stdout.flush()


@dataclass(frozen=True)
class KafkaSink(Sink):
    """Publishes to Kafka with at-least-once delivery. Rows without a ``value`` column are serialized as JSON."""

    topic: KafkaTopic

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            _to_kafka_rows(df)
            .writeStream.format(self.topic.connector)
            .options(**self._options)
        )

    def put(self, batch_df: DataFrame, batch_id: int) -> None:
        _to_kafka_rows(batch_df).write.save(
            format=self.topic.connector, mode="append", **self._options
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"topic": self.topic.name, **self.topic.connection()}


def _to_kafka_rows(df: DataFrame) -> DataFrame:
    return (
        df
        if "value" in df.columns
        else df.select(compact_json(*map(F.col, df.columns)).alias("value"))
    )


@dataclass(frozen=True)
class FolderSink(Sink):
    """Appends Parquet files with exactly-once semantics. Readers see only committed batches."""

    path: str
    partition_by: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .option("path", self.path)
            .partitionBy(*self.partition_by)
        )

    def put(self, batch_df: DataFrame, batch_id: int) -> None:
        BatchFolder(batch_df.sparkSession, self.path, batch_df.schema).append(
            batch_df, batch_id
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows committed so far."""
        return BatchFolder(spark, self.path, schema).read()


@dataclass(frozen=True)
class ForeachBatchSink(Sink):
    """Calls a function with each micro-batch and its load ID, then cleans up any data the function staged."""

    apply: Callable[[DataFrame, Load], None]

    def put(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            self.apply(batch_df, Load("stream", batch_id))


def open_sink(
    address: str,
    kafka_options: Mapping[str, str] | None = None,
    transcript: str = "transcript",
) -> Sink:
    """Create a sink from an address: a ``kafka://`` topic, ``console[:rows|:all]``, or otherwise a folder path."""
    if console_match := re.fullmatch(r"console(?::(\d+|all))?", address):
        return ConsoleSink(
            transcript,
            (
                None
                if console_match[1] == "all"
                else int(console_match[1] or DEFAULT_CONSOLE_ROWS)
            ),
        )
    if address.startswith(KAFKA_SCHEME):
        return KafkaSink(KafkaTopic.at(address, kafka_options))
    return FolderSink(address)

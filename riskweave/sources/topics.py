"""Kafka-backed and file-backed topics that share the same message schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from riskweave.sources.small_files import repartition_small_file
from riskweave.storage.files import Files

KAFKA_SCHEME = "kafka://"
# The connector reads each Kafka partition in a single task unless configured to split large offset ranges.
KAFKA_MESSAGES_PER_TASK = 1_000_000


class Topic(Protocol):
    """A message log that supports streaming and batch reads."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset. An existing checkpoint overrides the starting position."""

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options``, such as security settings and rate limits, are passed to Spark's connector."""

    connector: ClassVar[str] = "kafka"

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, address: str, options: Mapping[str, str] | None = None) -> Self:
        """Parse a ``kafka://host:port[,host:port]/name`` address into a topic."""
        brokers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not (address.startswith(KAFKA_SCHEME) and brokers and name):
            raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
        return cls(brokers, name, options or {})

    def stream(self, spark: SparkSession) -> DataFrame:
        return _from_kafka_rows(
            spark.readStream.load(format=self.connector, **self._read_options())
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        batch_options = self._read_options() | {"startingOffsets": "earliest"}
        return _from_kafka_rows(spark.read.load(format=self.connector, **batch_options))

    def connection(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def _read_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(KAFKA_MESSAGES_PER_TASK),
            **self.connection(),
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, where each new file adds a batch of messages.

    Files are processed oldest first. For a job with a lateness threshold, set ``files_per_batch`` only if file
    order matches message arrival order.
    """

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not Files(spark).is_file(self.path):
            return reader.parquet(self.path)
        # The streaming file source accepts only folders and glob patterns, so match a single file with a glob.
        folder, separator, name = self.path.rpartition("/")
        return repartition_small_file(
            reader.parquet(f"{folder}{separator}{{{name}}}"),
            self.path,
            MESSAGE_ID_COLUMNS,
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def deliver(self, messages_df: DataFrame) -> None:
        """Append messages to the topic."""
        messages_df.write.mode("append").parquet(self.path)


def open_topic(
    address: str,
    kafka_options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://`` address, or a ``FolderTopic`` for any other path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic.at(address, kafka_options)
    return FolderTopic(address, files_per_batch)


def _from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )

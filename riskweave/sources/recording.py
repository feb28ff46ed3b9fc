"""Readers for a folder of Parquet tables holding the recorded topics, the customer export and the archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskweave.schemas import (
    ARCHIVE_LINE_SCHEMA,
    ARRIVAL_SCHEMA,
    EXPORT_SCHEMA,
    LINE_ID_COLUMNS,
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
)
from riskweave.sources.small_files import repartition_small_file
from riskweave.sources.text_files import read_numbered_lines
from riskweave.sources.topics import FolderTopic
from riskweave.storage.files import Files


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer records exported from the store."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Recording:
    """Recorded tables stored at ``<folder>/<name>.parquet``. Each may be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    @property
    def risk_topic(self) -> FolderTopic:
        """The risk event topic."""
        return FolderTopic(self._path("risk_topic"))

    @property
    def store_topic(self) -> FolderTopic:
        """The store's change feed topic."""
        return FolderTopic(self._path("store_topic"))

    @property
    def risk(self) -> DataFrame:
        """Raw messages from the risk topic."""
        return self._messages(self.risk_topic)

    @property
    def store(self) -> DataFrame:
        """Raw messages from the store topic."""
        return self._messages(self.store_topic)

    @property
    def positions(self) -> list[DataFrame]:
        """Timestamp, partition and offset of the risk and store messages, for jobs that do not parse payloads."""
        return [
            topic.backlog(self.spark).select(*LOG_ORDER)
            for topic in (self.risk_topic, self.store_topic)
        ]

    @property
    def arrival_logs(self) -> list[DataFrame]:
        """Broker arrival times of the risk and store messages. A missing log is treated as empty."""
        paths = map(self._path, ["risk_arrivals", "store_arrivals"])
        fs = Files(self.spark)
        return [
            self.spark.read.schema(ARRIVAL_SCHEMA).parquet(*filter(fs.exists, [path]))
            for path in paths
        ]

    @property
    def results(self) -> DataFrame:
        """Messages published by the result feed."""
        return FolderTopic(self._path("result_topic")).backlog(self.spark)

    @property
    def export_path(self) -> str:
        """Path to the customer export."""
        return self._path("customer_export")

    @property
    def export(self) -> DataFrame:
        """Customer snapshot exported before the topics started."""
        return read_export(self.spark, self.export_path)

    @property
    def archive(self) -> DataFrame:
        """Lines of the archived risk files, from the Parquet table if present, else the ``risk_archive`` folder."""
        table_path = self._path("risk_archive")
        if Files(self.spark).exists(table_path):
            return repartition_small_file(
                self.spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(table_path),
                table_path,
                LINE_ID_COLUMNS,
            )
        return read_numbered_lines(self.spark, table_path.removesuffix(".parquet"))

    def _messages(self, topic: FolderTopic) -> DataFrame:
        return repartition_small_file(
            topic.backlog(self.spark), topic.path, MESSAGE_ID_COLUMNS
        )

    def _path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

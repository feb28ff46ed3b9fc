"""Append-only output for jobs that write their own micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.storage.files import Files, OwnFolder


class BatchFolder:
    """A Parquet folder with one ``batch=<id>`` subfolder per batch, published atomically and exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = Files(spark)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless a previous attempt already published it.

        The batch is evaluated even on a retry, because a stateful stream only commits its state on evaluation.
        """
        staging_folder = OwnFolder(self.spark, self.path, "_draft")
        df.to(self.schema).write.parquet(staging_folder.path)
        self.adopt(staging_folder.path, batch_id)
        staging_folder.remove()

    def adopt(self, source_path: str, batch_id: int) -> None:
        """Move a fully written folder into place as the batch, unless a previous attempt already published it."""
        target_path = f"{self.path}/batch={batch_id}"
        if not self._files.exists(target_path):
            self._files.publish(source_path, target_path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        paths = [self.path] if self._files.exists(self.path) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

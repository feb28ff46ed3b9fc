"""Output publishing for jobs that fully recompute their result on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.storage.files import SUPERSEDED_MARKER, Files, OwnFolder
from riskweave.storage.workspace import allocate_temp_folder

_PUBLISHED_MARKER = "_published.json"


def publish(
    df: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet output at ``path`` (a new temporary folder if omitted) with ``df`` and read it back.

    The previous run's output is moved to ``_superseded`` once the new output is fully written. Raises
    ``FileExistsError`` if the folder is not empty and was not published by a job.
    """
    spark = df.sparkSession
    files = Files(df.sparkSession)
    path = (path or allocate_temp_folder(spark, "output")).rstrip("/")
    existing_names = files.names(path)
    if not files.exists(f"{path}/{_PUBLISHED_MARKER}"):
        if existing_names:
            raise FileExistsError(f"{path} holds files that no job has published")
        files.create_json(f"{path}/{_PUBLISHED_MARKER}", df.schema.jsonValue())

    # Rebalancing avoids small files while still splitting partitions that are too large for one task.
    writer = (
        df.hint("rebalance", *partition_by) if partition_by else df
    ).write.partitionBy(*partition_by)
    if existing_names:
        staging = OwnFolder(spark, path, "_draft")
        archive = OwnFolder(spark, f"{path}/{SUPERSEDED_MARKER}", "output")
        writer.parquet(staging.path)
        for name in existing_names:
            files.publish(f"{path}/{name}", f"{archive.path}/{name}")
        for name in files.names(staging.path):
            files.publish(f"{staging.path}/{name}", f"{path}/{name}")
        staging.remove()
    else:
        writer.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

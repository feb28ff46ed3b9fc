"""Read JSON Lines files with line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.timeline import Timeline


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files in a folder as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are still read in parallel splits. Within a split, the generated IDs increase in line order.
    """
    lines_df = spark.read.text(folder).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )
    timeline = Timeline.of(lines_df, ["file_name"], ["file_block_start", "line_id"])
    numbered_df = timeline.with_sum_before(lines_before=F.lit(1)).rows
    return numbered_df.select(
        "file_name", (F.col("lines_before") + 1).alias("line_no"), "line_text"
    )

"""Top-N rows per group, without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 64


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in column ``place``.

    ``order_by`` must define a total order. Spark applies the limit within each input partition before the
    shuffle. The remaining rows are ranked per salt bucket, and only each bucket's top rows enter the final ranking.
    """

    def select_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", rank).filter(F.col("place") <= n)

    salted_df = df.withColumn("_heat", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return select_top_n(
        select_top_n(salted_df, *group_cols, "_heat").drop("_heat", "place"),
        *group_cols
    )

"""Exact tracking of the messages that have been loaded into a table."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.skew import skew_aware_join
from riskweave.schemas import MESSAGE_ID_COLUMNS
from riskweave.storage.files import OwnFolder
from riskweave.storage.table import Table


class LoadedMessageIndex:
    """A bitmap index with one bit per partition and offset, so recordings may overlap or interleave arbitrarily.

    A load's bitmaps only take effect once a table commit references them, so rows and index update atomically.
    """

    def __init__(self, table: Table):
        self._table = table

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Return the messages that have not been loaded yet.

        Only bitmaps within the messages' offset range are joined, so a long history adds no shuffle for new messages.
        """
        if not self._names:
            return messages
        reader = self._table.spark.read.schema(
            "partition_id bigint, word bigint, bits bigint"
        )
        bitmaps = reader.parquet(
            *(f"{self._table.path}/{name}" for name in self._names)
        )
        indexed_df = messages.select("*", _word_index())
        word_ranges = indexed_df.groupBy("partition_id").agg(
            F.min("word").alias("first"), F.max("word").alias("last")
        )
        in_range = skew_aware_join(bitmaps, word_ranges, "partition_id").filter(
            F.col("word").between(F.col("first"), F.col("last"))
        )
        merged_bitmaps = in_range.groupBy("partition_id", "word").agg(
            F.bit_or("bits").alias("bits")
        )
        joined_df = skew_aware_join(
            indexed_df,
            merged_bitmaps,
            "partition_id",
            "word",
            how="left",
            row_id=MESSAGE_ID_COLUMNS,
        )
        return joined_df.filter(
            F.zeroifnull("bits").bitwiseAND(_bit_mask()) == 0
        ).select(*messages.columns)

    def notes_with(self, bitmaps: DataFrame) -> dict[str, Any]:
        """Write the output of :func:`build_message_bitmaps` and return the metadata to commit with the loaded rows."""
        folder = OwnFolder(self._table.spark, self._table.path, "_loaded")
        bitmaps.select("partition_id", "word", "bits").write.parquet(folder.path)
        return {"loaded": [*self._names, folder.name]}

    @property
    def _names(self) -> list[str]:
        return self._table.notes.get("loaded", [])


def build_message_bitmaps(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Encode message offsets as 64-bit bitmap words, grouped by ``group_cols`` and partition."""
    return messages.groupBy(*group_cols, "partition_id", _word_index()).agg(
        F.bit_or(_bit_mask()).alias("bits")
    )


def _word_index() -> Column:
    return F.shiftright("msg_offset", 6).alias("word")


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(msg_offset & 63))")

"""Find all pairs of strings at edit distance 1 using an equi-join on blocking keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.skew import skew_aware_join
from riskweave.session import get_shuffle_partitions
from riskweave.storage.workspace import StagedData, stage

NUM_WIDE_MASKS = 4
# A wide mask is split into narrow masks if more than this many intended strings share its blocking key.
MAX_TEXTS_PER_MASK = 16
# Strings up to this length get one narrow mask per character. Longer ones are capped here, so work stays linear.
MAX_MASKS = 64


def find_one_edit_pairs(typed_df: DataFrame, intended_df: DataFrame) -> DataFrame:
    """Return pairs from two single-column tables that differ by one inserted, deleted or substituted code point.

    Each intended string is indexed by the prefix and suffix around a masked range, for masks that together cover
    it. A single edit falls within one mask and leaves that prefix and suffix intact, so the typed string produces
    the same blocking key when it is masked as if it had the intended length.

    A few wide masks distinguish most strings, which keeps the shuffle small. Where many strings differ only within
    a wide mask, as numbered accounts do, both sides split it into narrow masks so a typed string is never compared
    with that whole block. Finding these oversized blocks takes an extra pass, so the inputs should be materialized.
    """
    (typed_col,), (intended_col,) = typed_df.columns, intended_df.columns
    length = F.length(typed_col)
    typed_masks_df = _generate_wide_masks(
        typed_df,
        typed_col,
        F.explode(F.sequence(F.greatest(length - 1, F.lit(0)), length + 1)),
    )
    intended_masks_df = _generate_wide_masks(
        intended_df, intended_col, F.length(intended_col)
    )
    block_sizes_df = intended_masks_df.groupBy("wide_key").agg(
        F.count("*").alias("crowd")
    )
    oversized_blocks = stage(block_sizes_df.filter(F.col("crowd") > MAX_TEXTS_PER_MASK))
    typed_keys_df = _generate_blocking_keys(typed_masks_df, typed_col, oversized_blocks)
    intended_keys_df = _generate_blocking_keys(
        intended_masks_df, intended_col, oversized_blocks
    )
    # Size estimates ignore the many keys per string, so hint a sort-merge join to prevent a broadcast.
    candidates_df = typed_keys_df.hint("merge").join(intended_keys_df, "hole_key")
    is_one_edit = F.levenshtein(typed_col, intended_col, 1) == 1
    return candidates_df.filter(is_one_edit).select(typed_col, intended_col).distinct()


def _generate_wide_masks(df: DataFrame, text_col: str, length: Column) -> DataFrame:
    """Return one row per string, assumed ``length`` and wide mask, which spans narrow masks ``first`` to ``last``."""
    first = F.col("first")
    max_index = _num_narrow_masks() - 1
    mask_width = F.ceil(_num_narrow_masks() / NUM_WIDE_MASKS)
    # Each string fans out to many keys, so repartitioning pays off even for a single-partition input.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), text_col)
        .withColumn("length", length)
        .withColumn("first", F.explode(F.sequence(F.lit(0), max_index, mask_width)))
        .withColumn("last", F.least(first + mask_width - 1, max_index))
        .withColumn("wide_key", _masked_key(text_col, first, F.col("last")))
    )


def _generate_blocking_keys(
    wide_masks_df: DataFrame, text_col: str, oversized_blocks: StagedData
) -> DataFrame:
    """Return the blocking key of each wide mask, or the keys of its narrow masks if its block is oversized."""
    mask_index = F.col("hole")
    narrow_masks = F.when(F.col("crowd").isNotNull(), F.sequence("first", "last"))
    blocking_key = F.when(mask_index.isNull(), F.col("wide_key")).otherwise(
        _masked_key(text_col, mask_index, mask_index)
    )
    flagged_df = skew_aware_join(
        wide_masks_df, oversized_blocks, "wide_key", how="left", row_id=[text_col]
    )
    return flagged_df.withColumn("hole", F.explode_outer(narrow_masks)).select(
        text_col, blocking_key.alias("hole_key")
    )


def _masked_key(text_col: str, first: Column, last: Column) -> Column:
    length = F.col("length").cast("bigint")
    prefix_length = F.floor(first * length / _num_narrow_masks()).cast("int")
    suffix_length = (length - F.floor((last + 1) * length / _num_narrow_masks())).cast(
        "int"
    )
    return F.xxhash64(
        length,
        first,
        last,
        F.left(text_col, prefix_length),
        F.right(text_col, suffix_length),
    )


def _num_narrow_masks() -> Column:
    """Return the number of narrow masks that cover a string of ``length``."""
    return F.greatest(F.least("length", F.lit(MAX_MASKS)), F.lit(1))

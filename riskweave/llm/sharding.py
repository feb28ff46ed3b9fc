"""Sharding by vector bin packing, which balances bytes, tokens and rows simultaneously.

Groups are assigned, largest first, to the bin whose residual capacity has the highest dot product with their load
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011). The heuristic is sequential, so it
is applied hierarchically: bounded partitions (``lane``) pack their groups into intermediate bins (``parcel``), which
are packed recursively until a single partition remains, whose bins are the shards. Row offsets are propagated back
down the same tree, so no task has to number the rows of an entire shard.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    hint_shuffle_hash,
    text_or_empty,
    unique_column_name,
    word_count,
)
from riskweave.storage.workspace import stage

ROW_OVERHEAD_BYTES = 16
# Load dimensions and their dot product weights, which set the priority when they cannot all be balanced.
BALANCE_WEIGHTS = {"bytes": 32.0, "tokens": 4.0, "rows": 1.0}
ITEMS_PER_LANE = 8192
MIN_ITEMS_PER_SHARD = 64
SLICES_PER_GROUP = 1024
# Intermediate bins are stratified by text length, so the next level can still trade off one dimension for another.
PARCEL_KINDS = 8


def row_size_bytes(text: Column) -> Column:
    """Return a row's size in bytes: its text plus a fixed overhead."""
    return F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    lane_items: int = ITEMS_PER_LANE,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous 0-based position within the shard.

    Rows with the same ``group`` (by default, the same text) get adjacent slots in one shard. A group is split into
    slices if it would skew the shards, that is, if its bytes exceed the per-shard average, or its rows exceed both
    the per-shard average and ``SLICES_PER_GROUP``. ``tokens`` defaults to the word count.

    The result does not depend on input partitioning. A null text or group is treated as an empty string, and a null
    token count as zero. Rows with a null or duplicate ``doc_id`` get slots like any other row. If there are fewer
    groups than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = text_or_empty("text")
    group = text if group is None else F.coalesce(group.cast("string"), F.lit(""))
    tokens = word_count(text) if tokens is None else F.zeroifnull(tokens).cast("long")
    digest_col = unique_column_name(docs, "digest")
    slice_col = unique_column_name(docs, "slice")
    keyed = docs.withColumns(
        {
            digest_col: F.unhex(F.md5(group)),
            slice_col: F.pmod(F.xxhash64("doc_id"), F.lit(SLICES_PER_GROUP)),
        }
    )
    loads = keyed.select(
        digest_col, slice_col, row_size_bytes(text), tokens, F.lit(1)
    ).toDF("group", "slice", *BALANCE_WEIGHTS)
    loads = stage(loads, bytes=F.zeroifnull(F.sum("bytes")))
    packer = _BinPacker(
        loads.measures["bytes"] / num_shards,
        max(loads.count / num_shards, SLICES_PER_GROUP),
    )
    start_slots = _assign_shard_slots(
        loads.rows,
        loads.count,
        packer,
        num_shards,
        max(lane_items, MIN_ITEMS_PER_SHARD * num_shards),
    )

    start_slots = hint_shuffle_hash(
        replace(loads, rows=start_slots.toDF(digest_col, slice_col, "shard", "slot"))
    )
    joined = keyed.drop("shard", "slot").join(start_slots, [digest_col, slice_col])
    offset_in_slice = (
        F.row_number().over(Window.partitionBy(digest_col, slice_col).orderBy("doc_id"))
        - 1
    )
    return joined.withColumn("slot", F.col("slot") + offset_in_slice).drop(
        digest_col, slice_col
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to new ``shard=N`` partitions. Reading a shard's files in name order gives slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _BinPacker:
    """Packs all slices of a group as one item, unless the group exceeds ``most_bytes`` or ``most_rows``."""

    most_bytes: float
    most_rows: float

    def pack(
        self, slices: pd.DataFrame, num_bins: int, num_strata: int
    ) -> pd.DataFrame:
        """Assign each slice in one partition a ``bin`` and an ``inset``, its row offset within that bin."""
        group_totals = slices.groupby("group")[["bytes", "rows"]].transform("sum")
        within_limits = (group_totals["bytes"] <= self.most_bytes) & (
            group_totals["rows"] <= self.most_rows
        )
        slices = slices.assign(
            item=slices.groupby(
                ["group", slices["slice"].mask(within_limits, 0)]
            ).ngroup()
        )
        items = slices.groupby("item")[list(BALANCE_WEIGHTS)].sum()
        length_order = np.argsort(
            items["bytes"].values / items["rows"].values, kind="stable"
        )
        cumulative_bytes = items["bytes"].values[length_order].cumsum()
        bin_ids = np.zeros(len(items), np.int64)
        stratum_ends = np.searchsorted(
            cumulative_bytes,
            cumulative_bytes[-1] / num_strata * np.arange(1, num_strata),
        )
        for stratum, item_indices in enumerate(np.split(length_order, stratum_ends)):
            bin_ids[item_indices] = stratum + num_strata * _pack_by_dot_product(
                items.values[item_indices], num_bins // num_strata
            )
        slices = slices.assign(bin=bin_ids[slices["item"]]).sort_values(
            ["item", "slice"]
        )
        return slices.assign(
            inset=slices.groupby("bin")["rows"].cumsum() - slices["rows"]
        ).drop(columns="item")


def _pack_by_dot_product(loads: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each item's bin index. Every bin's capacity is an equal share of each load dimension."""
    demands = loads / np.maximum(loads.sum(axis=0), 1) * num_bins
    weighted_demands = demands * list(BALANCE_WEIGHTS.values())
    residual = np.ones((num_bins, len(BALANCE_WEIGHTS)))
    bin_ids = np.zeros(len(loads), np.int64)
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable"):
        bin_ids[item] = (residual @ weighted_demands[item]).argmax()
        residual[bin_ids[item]] -= demands[item]
    return bin_ids


def _assign_shard_slots(
    loads: DataFrame,
    max_slices: int,
    packer: _BinPacker,
    num_shards: int,
    lane_items: int,
) -> DataFrame:
    """Return the ``shard`` and first ``slot`` of each (``group``, ``slice``) pair, given at most ``max_slices`` pairs."""
    num_partitions = max(1, math.ceil(max_slices / lane_items))
    # Keep intermediate bins as small as the next level allows, since the last level only balances to within one bin.
    num_bins = (
        num_shards
        if num_partitions == 1
        else lane_items // min(num_partitions, MIN_ITEMS_PER_SHARD)
    )
    num_strata = 1 if num_partitions == 1 else min(PARCEL_KINDS, num_bins)
    slices = loads.groupBy("group", "slice").agg(
        *(F.sum(dimension).alias(dimension) for dimension in BALANCE_WEIGHTS)
    )
    slices = slices.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(num_partitions))
    )
    schema = slices.schema.toNullable().add("bin", "integer").add("inset", "long")
    packed = slices.groupBy("lane").applyInPandas(
        lambda pdf: packer.pack(pdf, num_bins, num_strata), schema
    )
    if num_partitions == 1:
        return packed.select(
            "group", "slice", F.col("bin").alias("shard"), F.col("inset").alias("slot")
        )

    packed = stage(
        packed.withColumn("parcel", F.col("lane") * num_bins + F.col("bin"))
    ).rows
    intermediate_bins = packed.select(
        F.col("parcel").alias("group"), F.lit(0).alias("slice"), *BALANCE_WEIGHTS
    )
    intermediate_bins = (
        _assign_shard_slots(
            intermediate_bins, num_partitions * num_bins, packer, num_shards, lane_items
        )
        .drop("slice")
        .toDF("parcel", "shard", "start")
    )
    slot = (F.col("start") + F.col("inset")).alias("slot")
    return packed.join(intermediate_bins, "parcel").select(
        "group", "slice", "shard", slot
    )

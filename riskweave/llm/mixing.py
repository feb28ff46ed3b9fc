"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

If a source is sampled for 1.4 epochs, each document gets one copy plus a second with probability 0.4. The pivotal
method (Deville and Tillé, 1998) rounds these probabilities pairwise: expected word count is randomly transferred
between two documents until one has probability 0 or 1. This preserves both the inclusion probabilities and the total
word count, so each source is within one document of its target. With independent sampling, the error would grow with
the square root of the number of documents.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    join_null_safe,
    text_or_empty,
    unique_column_name,
    word_count,
)
from riskweave.operators.skew import skew_aware_join
from riskweave.operators.timeline import Timeline
from riskweave.storage.workspace import StagedData, stage

FAN_IN = 1024

# Decimal sums are order-independent, which keeps the targets independent of partitioning.
_WEIGHT_TYPE = "decimal(38,18)"


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last.

    Sources can have high cardinality (e.g. web hosts), so they are numbered by range rather than in a single task.
    """
    sort_keys = {"is_null": F.isnull("source"), "name": text_or_empty("source")}
    sources_df = (
        docs_df.select("source")
        .distinct()
        .withColumns({"corpus": F.lit(0), **sort_keys})
    )
    numbered_df = (
        Timeline.of(sources_df, ["corpus"], list(sort_keys))
        .with_sum_before(place=F.lit(1))
        .rows
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("place") % len(weight_cycle)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(
    docs_df: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources according to ``weights``, which has
    ``source`` and ``weight`` columns. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``,
    ``target`` and ``copies``.

    Sampling runs as a tree reduction per source, with about ``fan_in`` documents per node. Each node passes one
    undecided document to its parent, so larger sources add nodes rather than skew. Node assignments and random draws
    are hashes of the seed and document, so the result is deterministic across partitionings and task retries.

    A null source is treated like any other, and sources without a positive weight are not sampled. A null or wordless
    text has size 0 and no copies. Rows with the same source and ``doc_id``, including nulls, count as one document
    with their sizes summed. Weights are rounded to 18 decimal places. Other columns are ignored, and empty input
    gives empty output.
    """
    if fan_in < 2 or budget < 0 or max_epochs <= 0:
        raise ValueError("A mix needs fan_in >= 2, budget >= 0 and max_epochs > 0.")
    sizes_df = docs_df.groupBy("doc_id", "source").agg(
        F.sum(word_count(text_or_empty("text"))).alias("size")
    )
    sizes_df = stage(sizes_df.withColumn("source_key", _source_key())).rows
    targets = _compute_source_targets(sizes_df, weights, budget, max_epochs)

    epochs = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(max_epochs)),
    )
    epochs = F.coalesce(epochs, F.lit(0.0))
    df = skew_aware_join(sizes_df, targets, "source_key", row_id=["doc_id"])
    df = df.withColumns({"copies": F.floor(epochs), "chance": epochs - F.floor(epochs)})

    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs, docs_per_node = [], 1
    while docs_per_node < (targets.measures["most_docs"] or 0):
        docs_per_node *= fan_in
        decided_dfs.append(df.filter(~is_undecided))
        leaf_index = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("n_docs"))
        undecided_df = df.filter(is_undecided).withColumns(
            {
                "node": F.floor(leaf_index / docs_per_node),
                "coin": _uniform_hash(seed, level=len(decided_dfs)),
            }
        )
        df = stage(
            undecided_df.groupBy("source_key", "node").applyInArrow(
                _run_pivotal_sampling, df.schema.toNullable()
            )
        ).rows

    # Only the document remaining at the root of each source's tree can still have a fractional probability.
    copies = F.col("copies") + (_uniform_hash(seed, level=0) < F.col("chance")).cast(
        "long"
    )
    plan_df = reduce(DataFrame.unionByName, decided_dfs, df)
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix(
    docs_df: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Emit each row as many times as :func:`plan_mix` specifies, preserving all columns."""
    copies_col = unique_column_name(docs_df, "copies")
    plan_df = plan_mix(docs_df, weights, budget, max_epochs, seed).filter(
        F.col("copies") > 0
    )
    copy_counts = stage(
        plan_df.select("doc_id", "source", F.col("copies").alias(copies_col))
    )
    sampled_df = join_null_safe(
        docs_df,
        copy_counts,
        {"doc_id": F.col("doc_id"), "source": F.col("source")},
        how="inner",
    )
    return sampled_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _uniform_hash(seed: int, level: int) -> Column:
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(level), "source_key", "doc_id"), 11
        )
        / 2.0**53
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> StagedData:
    """Compute ``source_size``, ``n_docs`` and ``target`` per ``source_key``, plus the ``most_docs`` measure."""
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast(_WEIGHT_TYPE).alias("weight")
    )
    sources = sizes_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = stage(
        sources.join(
            weights.filter(F.col("weight") > 0).hint("merge"), "source_key", "left"
        ),
        words=F.zeroifnull(F.sum("source_size")),
        most_docs=F.max("n_docs"),
    )
    level = _solve_water_filling(
        sources.rows, budget * sources.measures["words"], max_epochs
    )
    target = F.least(
        F.col("source_size") * float(max_epochs), F.zeroifnull(F.col("weight") * level)
    )
    return replace(
        sources, rows=sources.rows.withColumn("target", target).drop("weight")
    )


def _solve_water_filling(
    sources_df: DataFrame, words: float, max_epochs: float
) -> float:
    """Find the level, in words per unit of weight, at which the targets sum to ``words`` or every source is capped.

    Each iteration redistributes the excess from capped to uncapped sources, which needs only two sums. This is Newton's
    method on a concave, piecewise linear function, so it converges to the exact level from below in a few iterations.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = size * float(max_epochs) <= weight * level
        capped_size, uncapped_weight = sources_df.select(
            F.sum(F.when(is_capped, size)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (words - (capped_size or 0) * max_epochs) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _run_pivotal_sampling(node: pa.Table) -> pa.Table:
    """Round all but one of a node's inclusion probabilities to 0 or 1.

    Documents are processed largest first, so the one left undecided tends to be small.
    """
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes, probs, draws = (
        node[name].to_pylist() for name in ("size", "chance", "coin")
    )
    pivot = 0
    for candidate in range(1, len(sizes)):
        pivot_mass = probs[pivot] * sizes[pivot]
        total_mass = pivot_mass + probs[candidate] * sizes[candidate]
        max_mass = min(total_mass, sizes[pivot])
        min_mass = max(0.0, total_mass - sizes[candidate])
        pivot_wins = draws[candidate] * (max_mass - min_mass) < pivot_mass - min_mass
        winner, loser = (pivot, candidate) if pivot_wins else (candidate, pivot)
        if total_mass >= sizes[winner]:
            probs[winner], pivot, total_mass = 1.0, loser, total_mass - sizes[winner]
        else:
            probs[loser], pivot = 0.0, winner
        probs[pivot] = min(1.0, total_mass / sizes[pivot])
    rounded = node.set_column(
        node.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
    )
    return rounded.drop_columns(["node", "coin"])

"""Exact statistics for large groups, computed from frequency tables.

A frequency table has a group column, ``value`` and ``weight`` (the value's count within the group). These
tables are built with map-side aggregation, and nothing here shuffles a whole group into a single task. The
group column must have low cardinality, such as year or age band, because one row per group is broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.numbers import square, weighted_mean
from riskweave.operators.timeline import Timeline
from riskweave.storage.workspace import stage

# Prevents rounding error from clipping a value that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-12


def exact_percentiles(
    freq_df: DataFrame, group_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``total`` weight and named interpolated percentiles from a materialized frequency table."""

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col("value").cast("double")))

    def interpolate_percentile(fraction: float) -> Column:
        position = (F.col("total") - 1) * fraction
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    percentiles = (
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return (
        _with_cumulative_weight(freq_df, group_col)
        .groupBy(group_col, "total")
        .agg(*percentiles)
    )


def nearest_rank_percentiles(
    freq_df: DataFrame, group_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute each group's named nearest-rank percentiles from a materialized frequency table.

    Each is the smallest value with at least that percentage of the weight at or below it.
    """
    scaled_cum_weight = 100 * (F.col("below") + F.col("weight"))
    percentiles = (
        F.min(F.when(scaled_cum_weight >= pct * F.col("total"), F.col("value"))).alias(
            name
        )
        for name, pct in percents.items()
    )
    return (
        _with_cumulative_weight(freq_df, group_col).groupBy(group_col).agg(*percentiles)
    )


def _with_cumulative_weight(freq_df: DataFrame, group_col: str) -> DataFrame:
    """Add the cumulative weight ``below`` each value and the ``total`` weight of its group."""
    timeline = Timeline.of_stored(freq_df, [group_col], ["value"])
    totals_df = timeline.rows.groupBy(group_col).agg(F.sum("weight").alias("total"))
    return timeline.with_sum_before(below=F.col("weight")).rows.join(
        F.broadcast(totals_df), group_col
    )


def sigma_clipped_moments(
    freq_df: DataFrame, group_col: str, num_sigmas: float
) -> DataFrame:
    """Iteratively drop values more than ``num_sigmas`` standard deviations from their group's mean until convergence.

    Returns, per group, the ``total`` and ``kept`` weight, the number of ``passes`` that dropped values, and
    the ``mean`` and population standard deviation ``sd`` of the retained values. These always form an
    interval, so each pass needs only two bounds per group.
    """
    value = F.col("value")
    weight = F.col("weight")
    kept_weight = F.col("kept")
    prev_mean = F.col("centre")
    values_df = stage(freq_df).rows
    initial_columns = {
        "total": kept_weight,
        "passes": F.lit(0),
        "sd": F.lit(None).cast("double"),
    }
    stats_df = (
        values_df.groupBy(group_col)
        .agg(*_retained_aggregates())
        .withColumns(initial_columns)
    )

    # One aggregation computes the new mean and the squared deviations from the previous one. A mean shift of more than
    # one standard deviation risks catastrophic cancellation, so `sd` stays null and is recomputed before clipping.
    squared_shift = square(F.col("mean") - prev_mean)
    variance = F.col("mean_square") - squared_shift
    dropped_any = kept_weight < F.col("kept_before")
    threshold = F.col("sd") * (num_sigmas * (1 + _ROUNDING_TOLERANCE))
    is_inlier = value.between(F.col("low"), F.col("high")) & (
        threshold.isNull() | (F.abs(value - prev_mean) <= threshold)
    )
    while True:
        prev_stats_df = stats_df.withColumnsRenamed(
            {"mean": "centre", "kept": "kept_before"}
        )
        staged_stats = stage(
            values_df.join(F.broadcast(prev_stats_df), group_col)
            .filter(is_inlier)
            .groupBy(
                group_col,
                "total",
                "passes",
                "kept_before",
                "centre",
                threshold.isNull().alias("only_measured"),
            )
            .agg(
                *_retained_aggregates(),
                weighted_mean(square(value - prev_mean), weight).alias("mean_square")
            )
            .withColumn("sd", F.when(squared_shift <= variance, F.sqrt(variance)))
            .withColumn("passes", F.col("passes") + dropped_any.cast("int")),
            unsettled=F.count_if(
                dropped_any | F.col("only_measured") | F.col("sd").isNull()
            ),
        )
        stats_df = staged_stats.rows.select(*stats_df.columns)
        if not staged_stats.measures["unsettled"]:
            return stats_df.select(group_col, "total", "kept", "passes", "mean", "sd")


def _retained_aggregates() -> list[Column]:
    value, weight = F.col("value"), F.col("weight")
    return [
        F.sum(weight).alias("kept"),
        weighted_mean(value, weight).alias("mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]

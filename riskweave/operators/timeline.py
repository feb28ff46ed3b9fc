"""Window functions over keys with too many rows for a single task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. A timeline range-partitions large keys
into consecutive segments, evaluates the window per segment, and carries over only the state that the next
segment needs: the last few rows or a running aggregate. The results match those of the unsegmented window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskweave.operators import skew
from riskweave.session import get_shuffle_partitions
from riskweave.storage.workspace import StagedData, stage

SEGMENT_COLUMN = "_segment"
MIN_SEGMENT_ROWS = 5_000
SEGMENTS_PER_TASK = 16


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted ascending by ``order``.

    Key and order columns must be non-null and together uniquely identify a row. ``rows`` has the extra column
    ``SEGMENT_COLUMN``, which is null for the many keys that are not split. ``segments`` lists the key and
    segment number of all other segments, and is ``None`` if no key was split.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    segments: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Materialize the rows and split them into segments."""
        staged = stage(rows)
        return cls._cut(staged.rows, staged.count, key, order)

    @classmethod
    def of_stored(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Segment rows that are read directly from files and are therefore cheap to scan repeatedly."""
        return cls._cut(rows, rows.count(), key, order)

    @classmethod
    def of_probed(
        cls,
        rows: DataFrame,
        sample: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
    ) -> Self:
        """Segment rows without materializing them, using a ``sample`` drawn upstream by :func:`skew.sample_for_skew`.

        Use this when few rows have a value to carry across a segment boundary, since only those are computed twice.
        """
        staged_sample = stage(sample.select(*key, *order))
        return cls._cut(
            rows, staged_sample.count / skew.PROBE_FRACTION, key, order, staged_sample
        )

    @classmethod
    def _cut(
        cls,
        rows: DataFrame,
        count: float,
        key: Sequence[str],
        order: Sequence[str],
        sample: StagedData | None = None,
    ) -> Self:
        """Split keys at randomly sampled boundary rows, so each key is split in proportion to its size.

        The boundary count scales with the shuffle partitions rather than the data, which bounds every broadcast.
        """
        unsegmented = cls(
            rows.withColumn(SEGMENT_COLUMN, F.lit(None).cast("int")), key, order
        )
        rows_per_segment = max(
            MIN_SEGMENT_ROWS,
            count / (SEGMENTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
        )
        if count <= rows_per_segment:
            return unsegmented
        candidates_df, num_candidates = (
            (sample.rows, sample.count) if sample else (rows, count)
        )
        boundary_rows_df = candidates_df.sample(
            min(1.0, count / rows_per_segment / num_candidates), seed=1
        )
        boundaries = stage(
            boundary_rows_df.groupBy(*key).agg(
                F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts")
            ),
            most=F.max(F.size("_cuts")),
        )
        if not boundaries.count:
            return unsegmented
        segmented_df = _assign_segments(
            rows.join(F.broadcast(boundaries.rows), list(key), "left"),
            order,
            boundaries.measures["most"],
        )
        segments_df = boundaries.rows.select(
            *key, F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias(SEGMENT_COLUMN)
        )
        return cls(segmented_df, key, order, segments_df)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single segment."""
        return Window.partitionBy(*self.key, SEGMENT_COLUMN).orderBy(*self.order)

    def place_from_end(self) -> Column:
        """Return the descending row number within each segment, where the last row is 1."""
        return F.row_number().over(self.window.orderBy(*map(F.desc, self.order)))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace ordinary columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_previous(self, name: str, value: Column, depth: int) -> Self:
        """Add an array of ``value`` lagged by 1 to ``depth`` rows, with nulls where there is no such row."""
        # Each segment has at least one row, so a row needs to be copied at most `depth` segments ahead.
        overlap_df = (
            self._cut_rows()
            .withColumn("_place", self.place_from_end())
            .filter(F.col("_place") <= depth)
            .withColumn(
                SEGMENT_COLUMN,
                F.explode(
                    F.sequence(F.col(SEGMENT_COLUMN) + 1, F.col(SEGMENT_COLUMN) + depth)
                ),
            )
        )
        lagged_values = F.array(
            *(F.lag(value, offset).over(self.window) for offset in range(1, depth + 1))
        )
        extended_df = self.rows.unionByName(
            overlap_df, allowMissingColumns=True
        ).withColumn(name, lagged_values)
        return replace(
            self, rows=extended_df.filter(F.col("_place").isNull()).drop("_place")
        )

    def with_max_before(self, **values: Column) -> Self:
        """Add the running maximum of each value over the key's preceding rows, or null if there are none."""
        return self._with_running(F.max, F.greatest, values)

    def with_sum_before(self, **values: Column) -> Self:
        """Add the running sum of each value over the key's preceding rows, or zero if there are none."""
        return self._with_running(
            F.sum,
            lambda segment_sum, carry: F.zeroifnull(segment_sum) + F.zeroifnull(carry),
            values,
        )

    def _with_running(
        self,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        values: dict[str, Column],
    ) -> Self:
        carry_cols = {name: f"_carried_{name}" for name in values}
        preceding_frame = (Window.unboundedPreceding, -1)
        preceding_rows = self.window.rowsBetween(*preceding_frame)
        preceding_segments = (
            Window.partitionBy(*self.key)
            .orderBy(SEGMENT_COLUMN)
            .rowsBetween(*preceding_frame)
        )
        values_df = self._cut_rows().select(
            *self.key,
            SEGMENT_COLUMN,
            *(values[name].alias(carry_cols[name]) for name in values),
        )
        if self.segments is not None:
            # All-null rows do not affect the aggregate, so replace them with one placeholder row per segment.
            non_null_df = values_df.dropna(how="all", subset=list(carry_cols.values()))
            values_df = non_null_df.unionByName(self.segments, allowMissingColumns=True)
        carry_df = (
            values_df.groupBy(*self.key, SEGMENT_COLUMN)
            .agg(
                *(aggregate(F.col(carry)).alias(carry) for carry in carry_cols.values())
            )
            .withColumns(
                {
                    carry: aggregate(F.col(carry)).over(preceding_segments)
                    for carry in carry_cols.values()
                }
            )
        )
        rows = (
            self.rows.withColumns(
                {
                    name: aggregate(value).over(preceding_rows)
                    for name, value in values.items()
                }
            )
            .join(F.broadcast(carry_df), [*self.key, SEGMENT_COLUMN], "left")
            .withColumns(
                {
                    name: combine(F.col(name), F.col(carry))
                    for name, carry in carry_cols.items()
                }
            )
        )
        return replace(self, rows=rows.drop(*carry_cols.values()))

    def _cut_rows(self) -> DataFrame:
        return self.rows.filter(F.col(SEGMENT_COLUMN).isNotNull())


def _assign_segments(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Count the boundaries at or before each row, using a binary search unrolled into one projection per step."""
    sort_key = F.struct(*order)
    segment_index = F.col("_passed")
    rows = rows.withColumn("_passed", F.when(F.col("_cuts").isNotNull(), 0))
    for power in reversed(range(max_boundaries.bit_length())):
        step = 2**power
        reached_boundary = F.get("_cuts", segment_index + step - 1) <= sort_key
        rows = rows.withColumn(
            "_passed", segment_index + F.when(reached_boundary, step).otherwise(0)
        )
    # The generator blocks predicate pushdown, which would double a filter's size at each step.
    return rows.withColumn(SEGMENT_COLUMN, F.explode(F.array(segment_index))).drop(
        "_cuts", "_passed"
    )

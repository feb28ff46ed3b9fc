"""A keyed merge-on-read table for streaming jobs, where each batch appends only its changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.skew import prefilter_by_keys
from riskweave.storage.table import ValuePartitioning, Load, Table

MOST_RECENT_PARTS = 64

_BASE, _RECENT = "tier=0", "tier=1"


class MergeOnReadTable:
    """A table whose rows are reduced to one state per ``key`` by ``combine``, which must be associative.

    Changes are appended and merged at read time. The base tier is compacted only once the appended changes
    reach its row count, so the amortized number of writes per change is constant.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._table = Table(
            spark, path, f"{schema}, tier int", ValuePartitioning("tier")
        )
        self._key, self._combine = key, combine

    def has_loaded(self, load: Load) -> bool:
        """Return whether the load has already been applied."""
        return self._table.has_loaded(load)

    def read(self) -> DataFrame:
        """Return the current state of all keys."""
        return self._combine(self._stored())

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Return the current state of at least the keys in ``rows``. Other keys are shuffled only if ``rows`` has many."""
        return self._combine(prefilter_by_keys(self._stored(), rows, self._key))

    def add(self, changes: DataFrame, load: Load) -> None:
        """Append changes, pre-aggregated to a few rows per key, unless ``load`` has already been applied."""
        if self.has_loaded(load):
            return
        counts = {"base": 0, "recent": 0, "parts": 0, **self._table.notes}
        if counts["parts"] and counts["recent"] >= counts["base"]:
            counts = self._compact(
                [_BASE, _RECENT], lambda rows: {"base": rows, "recent": 0, "parts": 0}
            )
        elif counts["parts"] >= MOST_RECENT_PARTS:
            counts = self._compact(
                [_RECENT], lambda rows: {**counts, "recent": rows, "parts": 1}
            )

        def get_updated_counts(rows: int) -> dict[str, int]:
            if not counts["base"]:
                return {**counts, "base": rows}
            return {
                **counts,
                "recent": counts["recent"] + rows,
                "parts": counts["parts"] + bool(rows),
            }

        self._table.rewrite(
            (),
            self._in_tier(changes, bool(counts["base"])),
            load,
            get_updated_counts,
            shuffle=False,
        )

    def _compact(
        self, tiers: list[str], get_counts: Callable[[int], dict[str, int]]
    ) -> dict[str, int]:
        compacted_df = self._in_tier(
            self._combine(self._stored(tiers)), _BASE not in tiers
        )
        self._table.rewrite(tiers, compacted_df, notes=get_counts, shuffle=False)
        return dict(self._table.notes)

    def _stored(self, tiers: list[str] | None = None) -> DataFrame:
        return self._table.read(tiers).drop("tier")

    def _in_tier(self, rows: DataFrame, is_recent: bool) -> DataFrame:
        """Add the tier column and sort by key, so that selective reads can skip most Parquet pages."""
        return rows.withColumn("tier", F.lit(int(is_recent))).sortWithinPartitions(
            "tier", self._key
        )

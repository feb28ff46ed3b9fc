"""Skew-aware joins for data in which one key, such as a shared kiosk account, holds many of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import get_shuffle_partitions
from riskweave.storage.workspace import StagedData, stage

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
PROBE_FRACTION = 0.01
MIN_SAMPLE_ROWS = 20
SALT_BUCKETS_PER_TASK = 4
COPIES_PER_STEP = 4096
HASH_TABLE_BYTES = 32 * 1024 * 1024
# Up to this many keys are pushed down to the Parquet reader as an IN filter.
MOST_LISTED_KEYS = 1000
# The Bloom filter is stored as 64-bit words. Capping its size only sends more false positives to the exact join.
FILTER_BITS_PER_KEY = 3
KEYS_PER_FILTER_WORD = 4
MOST_FILTER_WORDS = 2**20

_SALT_COLUMN = "_share"


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Draw the sample used to build a :class:`SaltingPlan`."""
    return rows.sample(PROBE_FRACTION, seed=0)


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets for each join key.

    One side of a join assigns each row to one bucket of its key and the other side replicates each row to all
    of them, so every matching pair is still produced exactly once. ``hot`` maps a bucket count to the hashes
    of the keys that use it; all other keys have ``base`` buckets.
    """

    key: Sequence[str]
    hot: Mapping[int, Sequence[int]] = field(default_factory=dict)
    base: int = 1

    @classmethod
    def measure(
        cls,
        sample: DataFrame,
        key: Sequence[str],
        base: int = 1,
        least_slots: int = 1,
        least_shares: int = 1,
    ) -> Self:
        """Build a plan that salts keys so that no bucket exceeds one slot, a fraction of an average task's rows.

        A key is hot if it fills more than ``least_slots`` slots, so there are fewer hot keys than slots.
        Each hot key gets at least ``least_shares`` salt buckets.
        """
        num_slots = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(sample.sparkSession)
        key_counts_df = (
            sample.select(F.xxhash64(*key).alias("key_hash")).rollup("key_hash").count()
        )
        top_counts = dict(
            key_counts_df.orderBy(F.desc("count")).limit(num_slots + 1).collect()
        )
        total = top_counts.pop(None, 0)
        hashes_by_bucket_count: dict[int, list[int]] = {}
        for key_hash, count in top_counts.items():
            slots_filled = count * num_slots / total
            if slots_filled > max(base, least_slots) and count >= MIN_SAMPLE_ROWS:
                # Round up to a power of two to limit the number of key sets each row is tested against.
                num_buckets = max(2 ** math.ceil(math.log2(slots_filled)), least_shares)
                hashes_by_bucket_count.setdefault(num_buckets, []).append(key_hash)
        return cls(key, hashes_by_bucket_count, base)

    def with_hot(self, spark: SparkSession, values: Sequence[str]) -> Self:
        """Mark these values of a single-column key as hot, with a salt bucket for every shuffle partition."""
        if not values:
            return self
        hashes = (
            spark.range(1)
            .select(F.transform(F.lit(list(values)), lambda value: F.xxhash64(value)))
            .first()[0]
        )
        num_buckets = max(get_shuffle_partitions(spark), self.base)
        other_hot_keys = {
            count: [key for key in keys if key not in hashes]
            for count, keys in self.hot.items()
        }
        return replace(
            self,
            hot={
                **other_hot_keys,
                num_buckets: [*other_hot_keys.get(num_buckets, []), *hashes],
            },
        )

    def one_share(self, *row_id: Column | str) -> Column:
        """Return a row's salt bucket. ``row_id`` must be deterministic across task retries."""
        return F.pmod(F.hash(*row_id), self._shares())

    def with_every_share(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key, with the salt in column ``name``."""
        return rows.withColumn(
            name, F.explode(F.sequence(F.lit(0), self._shares() - 1))
        )

    def join(
        self, facts_df: DataFrame, lookup: StagedData, how: str, row_id: Sequence[str]
    ) -> DataFrame:
        """Run an inner or left (outer, semi, anti) join, salting the facts and replicating the lookup rows.

        Uses a shuffle hash join, or a sort-merge join if a task's lookup partition is too large to hold in memory.
        """
        bytes_per_task = (
            lookup.size_bytes
            * self.base
            / get_shuffle_partitions(facts_df.sparkSession)
        )
        strategy = "shuffle_hash" if bytes_per_task <= HASH_TABLE_BYTES else "merge"
        salted_df = facts_df.withColumn(_SALT_COLUMN, self.one_share(*row_id))
        replicated_df = self.with_every_share(lookup.rows, _SALT_COLUMN).hint(strategy)
        return salted_df.join(replicated_df, [*self.key, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    def _shares(self) -> Column:
        key_hash = F.xxhash64(*self.key)
        hot_bucket_counts = (
            F.when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in self.hot.items()
        )
        return F.coalesce(*hot_bucket_counts, F.lit(self.base))


def skew_aware_join(
    facts_df: DataFrame,
    lookup: DataFrame | StagedData,
    *key: str,
    how: str = "inner",
    row_id: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join facts that may have hot keys to a lookup table with few rows per key.

    The lookup table is staged first to measure its size. If it fits the session's broadcast threshold, it is
    broadcast and the facts are not shuffled. Otherwise, hot keys are salted by hashing the ``row_id`` columns
    (all columns by default), which must distinguish the rows of a key. If the facts are expensive to compute,
    pass a ``sample`` of their keys drawn with :func:`sample_for_skew` before the expensive step.
    """
    if isinstance(lookup, DataFrame):
        lookup = stage(lookup)
    if lookup.fits_broadcast:
        return facts_df.join(F.broadcast(lookup.rows), list(key), how)
    salting_plan = SaltingPlan.measure(
        sample_for_skew(facts_df) if sample is None else sample, key
    )
    return salting_plan.join(facts_df, lookup, how, row_id or facts_df.columns)


def bloom_filter_join(
    facts_df: DataFrame, lookup_df: DataFrame, *key: str
) -> DataFrame:
    """Left join wide facts without hot keys to a lookup table that matches few of them. Both must be materialized.

    A size-bounded Bloom filter on the lookup keys rules out most facts without a shuffle. Only the remaining
    candidates are joined, and the join is staged so it runs once however often the result is read. The lookup
    table therefore need not fit in a broadcast. Join keys are hashed, so their types must match on both sides.
    """
    num_words = min(lookup_df.count() // KEYS_PER_FILTER_WORD + 1, MOST_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(*key), F.lit(num_words))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.pmod(F.hash(*key, F.lit(seed)), F.lit(64))
        for seed in range(FILTER_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_df = stage(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    ).rows

    probed_df = facts_df.join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    return stage(candidates_df.join(lookup_df, list(key), "left")).rows.unionByName(
        unmatched_df, allowMissingColumns=True
    )


def prefilter_by_keys(table_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a table to the keys present in ``rows`` without shuffling it. Both inputs must be materialized.

    If there are too many distinct keys to broadcast, the table is returned unfiltered.
    """
    staged_keys = stage(rows.select(key).distinct())
    if not staged_keys.fits_broadcast:
        return table_df
    if staged_keys.count <= MOST_LISTED_KEYS:
        return table_df.filter(
            F.col(key).isin([value for (value,) in staged_keys.rows.collect()])
        )
    return table_df.join(F.broadcast(staged_keys.rows), key, "left_semi")


def replicate_rows(rows: DataFrame, copies: str, max_copies: int) -> DataFrame:
    """Replicate each row by the count in column ``copies``, which must be between 1 and ``max_copies``."""
    return replicate_rows_with_index(rows, copies, max_copies).drop(copies)


def replicate_rows_with_index(
    rows: DataFrame, copies: str, max_copies: int
) -> DataFrame:
    """Like :func:`replicate_rows`, but replace ``copies`` with each copy's zero-based index.

    Very large counts are first split into chunks and repartitioned, so no single task explodes all copies of a row.
    """
    remaining = F.col("_left")
    rows = rows.withColumnRenamed(copies, "_left")
    if max_copies > COPIES_PER_STEP:
        chunks_df = rows.withColumn(
            "_left", F.explode(F.sequence(remaining, F.lit(1), F.lit(-COPIES_PER_STEP)))
        )
        rows = chunks_df.repartition(get_shuffle_partitions(rows.sparkSession))
    copy_indices = F.sequence(
        F.greatest(remaining - COPIES_PER_STEP, F.lit(0)), remaining - 1
    )
    return rows.withColumn(copies, F.explode(copy_indices)).drop("_left")

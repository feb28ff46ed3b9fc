"""Shared helpers for the two vector searches: validation, sampling, and searching in bounded-size blocks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import get_shuffle_partitions

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8192
MAX_BATCH_ROWS = 512
K_MEANS_ITERATIONS = 8

BlockSearch = Callable[[pa.Table, pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Vectors:
    """Rows of ``vec_id`` and ``embedding`` whose embeddings are all finite and have the same dimension."""

    rows: DataFrame
    count: int
    length: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Keep rows with an id and a finite vector of the most common dimension. Ties go to the larger dimension."""
        valid_df = _filter_valid_vectors(df)
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        count, length = length_counts.select(
            F.max(F.struct("count", "length"))
        ).first()[0] or (0, 0)
        return cls(valid_df.filter(F.size("embedding") == length), count, length)

    def comparable(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries of matching dimension, deduplicated by id by keeping the minimum embedding."""
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.length
        )
        return valid_queries.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )


def sample(df: DataFrame, row_count: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` of ``row_count`` rows by id hash. Pre-filtering limits what tasks send back."""
    sample_key = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / 2.0**53
    sort_keys = [sample_key, "embedding"]
    sampled = (
        df.filter(sample_key <= 2 * max_rows / max(row_count, 1))
        .orderBy(*sort_keys)
        .limit(max_rows)
        .toArrow()
    )
    return sampled if sampled.num_rows else df.orderBy(*sort_keys).limit(1).toArrow()


def to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dtype: type = np.float64
) -> np.ndarray:
    """Convert the ``embedding`` column to a 2-D array. The input must not be empty."""
    column = rows["embedding"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        column.flatten().to_numpy().astype(dtype, copy=False).reshape(len(column), -1)
    )


def iter_small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches so that their distance matrix against a block or codebook fits in memory."""
    return (
        batch.slice(start, MAX_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), MAX_BATCH_ROWS)
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between points and centroids."""
    squared_norms = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, initialised from the first distinct points."""
    distinct_points = {point.tobytes(): point for point in points}
    centroids = np.array(list(distinct_points.values())[:k])
    batches = np.array_split(points, len(points) // MAX_BATCH_ROWS + 1)
    for _ in range(K_MEANS_ITERATIONS):
        labels = np.concatenate(
            [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def argmin_k(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest costs. Ties go to the lower index."""
    if len(costs) <= k:
        return np.arange(len(costs))
    candidates = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
    return candidates[np.argsort(costs[candidates], kind="stable")[:k]]


def hash_to_buckets(ids: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Hash each id to a bucket in ``[0, num_buckets)``."""
    hashes = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(20)).astype(np.int64) % num_buckets


class BlockLayout:
    """Packs consecutive cells into fixed-size blocks, so small cells share a block and a hot cell spans several."""

    def __init__(self, sizes: np.ndarray, block_rows: int):
        self.sizes, self._block_rows = sizes, block_rows
        self._starts = np.cumsum(sizes) - sizes

    def block_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the block assigned to each row."""
        return (
            self._starts[cells] + hash_to_buckets(ids, np.maximum(self.sizes[cells], 1))
        ) // self._block_rows

    def blocks_with(self, cells: np.ndarray) -> dict[int, np.ndarray]:
        """Group the given non-empty cells by block. A cell is listed under every block that it overlaps."""
        cells = np.sort(cells)
        first_block = self._starts[cells] // self._block_rows
        spans = (
            (self._starts[cells] + self.sizes[cells] - 1) // self._block_rows
            - first_block
            + 1
        )
        blocks = np.repeat(first_block - np.cumsum(spans) + spans, spans) + np.arange(
            spans.sum()
        )
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        return dict(
            zip(
                blocks[starts].tolist(),
                np.split(np.repeat(cells, spans), starts[1:]),
                strict=True,
            )
        )


def search_blocks(
    entries: DataFrame, probes: DataFrame, search_fn: BlockSearch, output_schema: str
) -> DataFrame:
    """Apply ``search_fn`` to the entries and probes of each ``block``, returning rows with ``output_schema``.

    Each task buffers one block's entries, sorted by id, and streams the probes, so their number is not limited.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, entry_batches = None, []
        for batch in batches:
            keys = 2 * batch["block"].to_numpy() + batch["is_probe"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
            ):
                block, is_probe = divmod(keys[start], 2)
                if block != current_block:
                    current_block, entry_batches = block, []
                if not is_probe:
                    entry_batches.append(batch[start:end])
                elif entry_batches:
                    block_entries = pa.Table.from_batches(
                        entry_batches
                    ).combine_chunks()
                    yield from (
                        search_fn(block_entries, chunk)
                        for chunk in iter_small_batches([batch[start:end]])
                    )

    tagged_dfs = [
        df.withColumn("is_probe", F.lit(flag))
        for flag, df in enumerate([entries, probes])
    ]
    union_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    shuffled_df = union_df.repartition(
        get_shuffle_partitions(union_df.sparkSession), "block"
    )
    return shuffled_df.sortWithinPartitions("block", "is_probe", "vec_id").mapInArrow(
        search_partition, output_schema
    )


def top_k_per_query(hits: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``.

    Ties go to the smaller id. Tasks prune their hits before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), *hits.columns[1:]).filter(
        F.col("rank") <= k
    )


def is_finite(number: Column) -> Column:
    """Return a boolean column that is false for null, NaN and infinite values."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", is_finite)
    )

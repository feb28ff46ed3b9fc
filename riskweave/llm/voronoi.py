"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate lifts all rows onto a sphere, which reduces maximum inner product search to nearest-neighbour
search. Rows and queries are then assigned to the cell of their nearest pivot. Per-cell statistics bound the distance
from any query in a cell to its k-th neighbour, so a row is replicated only to the query groups it is a candidate for.

Pruning is effective on clustered vectors. On uniformly distributed vectors nothing can be pruned, and the join
degrades to a blockwise cross join of queries and rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.vectors import (
    BLOCK_ROWS,
    SAMPLE_ROWS,
    BlockLayout,
    Vectors,
    top_k_per_query,
    iter_small_batches,
    is_finite,
    fit_k_means,
    argmin_k,
    to_embedding_matrix,
    sample,
    hash_to_buckets,
    search_blocks,
    squared_distances,
)
from riskweave.storage.workspace import stage

MAX_PIVOTS = 1024
QUERIES_PER_GROUP = 1024
MAX_GROUPS = 4096
# Bounds are widened by this fraction of the largest vector norm, which far exceeds any floating-point error.
DISTANCE_TOLERANCE = 1e-5

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantise_embedding(embedding: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it to an integer. Non-finite components become null."""
    return F.transform(
        embedding, lambda x: F.when(is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    table: DataFrame,
    count: int,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
    group_queries: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return each query's top ``count`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding`` (see :func:`quantise_embedding`); other columns are
    ignored. Scores are exact but clamped to the 64-bit range. Ties go to the smaller id, and a query never matches
    its own id. Pivots are fitted on at most ``sample_rows`` rows and affect only performance.

    Rows with a null id are dropped, as are vectors that are null, empty, contain a null, or do not have the table's
    most common dimension. Queries are deduplicated, but duplicate table rows can each be returned. If either input
    is empty, so is the result.
    """
    corpus = Vectors.of(table)
    staged_queries = stage(corpus.comparable(queries))
    if not staged_queries.count:
        return table.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    group_queries = max(group_queries, math.ceil(staged_queries.count / MAX_GROUPS))
    entries, probes = partition(
        staged_queries.rows, corpus, count, sample_rows, block_rows, group_queries
    )
    hits = search_blocks(
        entries,
        probes,
        lambda block, batch: _search_block(block, batch, count),
        _HITS_SCHEMA,
    )
    return top_k_per_query(hits, count, F.desc("score"))


def partition(
    queries: DataFrame,
    corpus: Vectors,
    count: int,
    sample_rows: int,
    block_rows: int,
    group_queries: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows and queries, keyed by ``block``, so that each query is co-located with its candidate rows.

    Queries in neighbouring cells form a group, and a hot cell spans several groups. A group's candidate rows are
    hashed into blocks of about ``block_rows`` rows, and its queries are replicated to each of those blocks.
    """
    diagram = _fit_diagram(queries, corpus, sample_rows)
    assigned_df = stage(
        _locate(corpus.rows, diagram, lifted=True).drop("embedding")
    ).rows
    queries = stage(_locate(queries, diagram, lifted=False)).rows
    sizes, radii = _compute_cell_stats(assigned_df, diagram)
    query_sizes, query_radii = _compute_cell_stats(queries, diagram)

    pivot_distances = diagram.distances(diagram.pivots)
    knn_bounds = (
        query_radii
        + _compute_knn_bounds(assigned_df, pivot_distances, count + 1)
        + diagram.slack
    )
    search_radii = knn_bounds + query_radii
    layout = BlockLayout(query_sizes, group_queries)
    groups = list(layout.blocks_with(np.flatnonzero(query_sizes)).values())
    candidate_cells = pivot_distances - radii <= search_radii[:, None]
    num_blocks = np.array(
        [
            sizes[candidate_cells[cells].any(axis=0)].sum() // block_rows + 1
            for cells in groups
        ]
    )
    first_block = np.cumsum(num_blocks) - num_blocks

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_small_batches(batches):
            distances = diagram.distances(
                diagram.extend(to_embedding_matrix(batch), lifted=True)
            )
            # Hyperplane pruning: a row is at least as far from a query as from the plane bisecting their pivots.
            plane_margin = distances**2 - distances.min(axis=1, keepdims=True) ** 2
            near_plane = (
                plane_margin
                <= 2
                * (pivot_distances[distances.argmin(axis=1)] + diagram.slack)
                * knn_bounds
            )
            is_candidate = (distances <= search_radii) & near_plane
            for group, cells in enumerate(groups):
                candidates = batch.filter(is_candidate[:, cells].any(axis=1))
                block = first_block[group] + hash_to_buckets(
                    candidates["vec_id"].to_numpy(), num_blocks[group]
                )
                yield candidates.append_column("block", pa.array(block))

    def replicate_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = layout.block_of(
                batch["cell"].to_numpy(), batch["vec_id"].to_numpy()
            )
            for i in range(num_blocks[group].max(initial=0)):
                replica = batch.select(["vec_id", "embedding"]).append_column(
                    "block", pa.array(first_block[group] + i)
                )
                yield replica.filter(i < num_blocks[group])

    def build_schema(df: DataFrame) -> str:
        return f"{df.select('vec_id', 'embedding').schema.toNullable().toDDL()}, block long"

    return corpus.rows.mapInArrow(
        replicate_rows, build_schema(corpus.rows)
    ), queries.mapInArrow(replicate_queries, build_schema(queries))


@dataclass(frozen=True)
class _VoronoiDiagram:
    pivots: np.ndarray
    squared_radius: float
    slack: float

    def extend(self, points: np.ndarray, lifted: bool) -> np.ndarray:
        """Append the coordinate that lifts a row onto the sphere. It is 0 for queries."""
        return _lift_to_sphere(points, self.squared_radius if lifted else 0)

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(points, self.pivots))


def _lift_to_sphere(points: np.ndarray, squared_radius: float) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.maximum(squared_radius - (points**2).sum(axis=1), 0))]
    )


def _fit_diagram(
    queries: DataFrame, corpus: Vectors, sample_rows: int
) -> _VoronoiDiagram:
    """Fit the pivots and order them by a nearest-neighbour tour, so that consecutive cells are close together."""
    sq_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    row_sq_norm, query_sq_norm = (
        df.select(F.max(sq_norm)).first()[0] for df in (corpus.rows, queries)
    )
    points = _lift_to_sphere(
        to_embedding_matrix(sample(corpus.rows, corpus.count, sample_rows)), row_sq_norm
    )
    pivots = fit_k_means(points, min(MAX_PIVOTS, math.isqrt(corpus.count)))
    sq_distances = squared_distances(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        sq_distances[:, tour[-1]] = np.inf
        tour.append(sq_distances[tour[-1]].argmin())
    return _VoronoiDiagram(
        pivots[tour],
        row_sq_norm,
        DISTANCE_TOLERANCE * math.sqrt(max(row_sq_norm, query_sq_norm, 1)),
    )


def _locate(df: DataFrame, diagram: _VoronoiDiagram, lifted: bool) -> DataFrame:
    """Add each row's Voronoi ``cell`` and its ``distance`` to that cell's pivot."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_small_batches(batches):
            distances = diagram.distances(
                diagram.extend(to_embedding_matrix(batch), lifted)
            )
            batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    return df.mapInArrow(
        assign_cells,
        df.schema.toNullable().add("cell", "long").add("distance", "double"),
    )


def _compute_cell_stats(
    assigned_df: DataFrame, diagram: _VoronoiDiagram
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    sizes = np.zeros(len(diagram.pivots), np.int64)
    radii = np.zeros(len(diagram.pivots))
    for cell, size, radius in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return sizes, radii


def _compute_knn_bounds(
    assigned_df: DataFrame, pivot_distances: np.ndarray, count: int
) -> np.ndarray:
    """Return a radius per pivot that covers ``count`` distinct ids, based on each cell's ``count`` nearest rows."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = (
        assigned_df.withColumn("place", rank).filter(F.col("place") <= count).toArrow()
    )
    nearest = nearest.take(
        np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    )
    if len(nearest) < count:
        return np.full(len(pivot_distances), np.inf)
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(to_pivots[cells] + distances, count - 1)[count - 1]
            for to_pivots in pivot_distances
        ]
    )


def _search_block(
    entries: pa.Table, probes: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    ids = entries["vec_id"].to_numpy()
    dot_products = _exact_dot_products(
        to_embedding_matrix(probes, np.int64), to_embedding_matrix(entries, np.int64)
    )
    hits = []
    for query_id, scores in zip(probes["vec_id"].to_numpy(), dot_products, strict=True):
        candidates = np.flatnonzero(ids != query_id)
        top_k = candidates[argmin_k(-scores[candidates], count)]
        hits.append(
            (np.full(len(top_k), query_id), ids[top_k], scores[top_k].astype(np.int64))
        )
    columns = [np.concatenate(column) for column in zip(*hits, strict=True)]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _exact_dot_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute dot products in float64 if every partial sum is exact, otherwise in arbitrary-precision integers."""
    left = queries.astype(np.float64)
    right = rows.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**52:
        return left @ right.T
    int64_max = np.iinfo(np.int64).max
    return np.clip(
        queries.astype(object) @ rows.astype(object).T, -int64_max, int64_max
    ).astype(np.int64)

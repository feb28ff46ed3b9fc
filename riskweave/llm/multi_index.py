"""Approximate nearest neighbour search using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. A
query probes cells in order of summed distance, and their entries are reranked by exact distance. The probe depth is
tuned against brute-force search so that the target recall is met regardless of the data distribution.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.vectors import (
    BLOCK_ROWS,
    SAMPLE_ROWS,
    BlockLayout,
    Vectors,
    top_k_per_query,
    iter_small_batches,
    fit_k_means,
    argmin_k,
    to_embedding_matrix,
    sample,
    search_blocks,
    squared_distances,
)
from riskweave.storage.workspace import StagedData, stage

ROWS_PER_CELL = 8
MAX_CENTROIDS = 1024
TUNING_QUERIES = 256

_HITS_SCHEMA = "query_id long, vec_id long, score double, cell long"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Cell ``i * len(back) + j`` pairs ``front[i]`` with ``back[j]``."""

    front: np.ndarray
    back: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each point."""
        front_dists, back_dists = self._distances(points)
        return front_dists.argmin(axis=1) * len(self.back) + back_dists.argmin(axis=1)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the frontier of the two sorted lists."""
        half_dists = [distances[0] for distances in self._distances(query[None])]
        front_order, back_order = (
            np.argsort(dists, kind="stable").tolist() for dists in half_dists
        )
        front_dists, back_dists = (np.sort(dists).tolist() for dists in half_dists)
        frontier = [(front_dists[0] + back_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield front_order[i] * len(back_dists) + back_order[j]
            if j == 0 and i + 1 < len(front_dists):
                heapq.heappush(frontier, (front_dists[i + 1] + back_dists[0], i + 1, 0))
            if j + 1 < len(back_dists):
                heapq.heappush(frontier, (front_dists[i] + back_dists[j + 1], i, j + 1))

    def _distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.hsplit(points, [self.front.shape[1]])
        return squared_distances(front, self.front), squared_distances(back, self.back)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: the vectors with their ``cell``, staged in shared storage, and the size of each cell."""

    entries: DataFrame
    codebooks: Codebooks
    layout: BlockLayout

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        sample_rows: int = SAMPLE_ROWS,
        block_rows: int = BLOCK_ROWS,
    ) -> Self:
        """Fit the codebooks on at most ``sample_rows`` vectors, then index all vectors."""
        points = to_embedding_matrix(sample(vectors.rows, vectors.count, sample_rows))
        num_centroids = min(
            MAX_CENTROIDS, math.ceil(math.sqrt(vectors.count / ROWS_PER_CELL))
        )
        codebooks = Codebooks(
            *(
                fit_k_means(half, num_centroids)
                for half in np.array_split(points, 2, axis=1)
            )
        )

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "cell", pa.array(codebooks.cells(to_embedding_matrix(batch)))
                )
                for batch in iter_small_batches(batches)
            )

        entries_df = stage(
            vectors.rows.mapInArrow(
                quantise, vectors.rows.schema.toNullable().add("cell", "long")
            )
        ).rows
        cell_counts = entries_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries_df, codebooks, BlockLayout(cell_sizes, block_rows))

    def depth_for(
        self,
        queries: StagedData,
        count: int,
        recall: float,
        num_tuning_queries: int = TUNING_QUERIES,
    ) -> int:
        """Estimate how many cells to probe to reach the target ``recall``, using a sample of the queries."""
        query_sample = sample(queries.rows, queries.count, num_tuning_queries)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _rerank(batch.sort_by("vec_id"), query_sample, count)
                for batch in batches
            )

        ground_truth_df = top_k_per_query(
            self.entries.mapInArrow(search_brute_force, _HITS_SCHEMA),
            count,
            F.asc("score"),
        )
        true_cells_by_query = dict(
            ground_truth_df.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        depths = []
        for query_id, query in zip(
            query_sample["vec_id"].to_pylist(),
            to_embedding_matrix(query_sample),
            strict=True,
        ):
            true_cells = true_cells_by_query.get(query_id, [])
            matches = (
                (cell, depth)
                for depth, cell in enumerate(self.codebooks.walk(query), 1)
                if cell in true_cells
            )
            depth_by_cell = dict(next(matches) for _ in set(true_cells))
            depths += [depth_by_cell[cell] for cell in true_cells]
        return int(np.quantile(depths, recall, method="higher")) if depths else 1

    def search(self, queries: DataFrame, count: int, depth: int) -> DataFrame:
        """Find the ``count`` nearest entries in each query's first ``depth`` cells, probing more if they hold too few."""
        codebooks, layout = self.codebooks, self.layout

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = layout.block_of(
                    batch["cell"].to_numpy(), batch["vec_id"].to_numpy()
                )
                yield batch.append_column("block", pa.array(blocks))

        def select_probe_cells(query: np.ndarray) -> dict[int, np.ndarray]:
            cells, num_candidates = [], 0
            for num_probed, cell in enumerate(codebooks.walk(query), 1):
                if size := layout.sizes[cell]:
                    cells.append(cell)
                    num_candidates += size
                if num_probed >= depth and num_candidates > count:
                    break
            return layout.blocks_with(np.array(cells))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_small_batches(batches):
                for row_index, query in enumerate(to_embedding_matrix(batch)):
                    cells_by_block = select_probe_cells(query)
                    replicas = batch.take(
                        [row_index] * len(cells_by_block)
                    ).append_column("block", pa.array(list(cells_by_block)))
                    yield replicas.append_column(
                        "cells",
                        pa.array(list(cells_by_block.values()), pa.list_(pa.int64())),
                    )

        entries_df = self.entries.mapInArrow(
            assign_blocks, self.entries.schema.toNullable().add("block", "long")
        )
        probes_df = queries.mapInArrow(
            route_queries,
            f"{queries.schema.toNullable().toDDL()}, block long, cells array<long>",
        )
        hits_df = search_blocks(
            entries_df,
            probes_df,
            lambda entries, probes: _rerank(entries, probes, count),
            _HITS_SCHEMA,
        )
        return top_k_per_query(hits_df.drop("cell"), count, F.asc("score"))


def nearest_neighbours(
    queries: DataFrame,
    table: DataFrame,
    count: int,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean distance
    in double precision, ties go to the smaller ID, and a query never matches its own ID.

    Rows with a null ID are excluded, as are vectors that are null, all zero, contain a null or non-finite value, or
    differ from the table's most common dimension. Duplicate queries are searched once, but duplicate table rows can
    each be returned. The result is empty if either input is empty.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors = Vectors.of(table.filter(is_nonzero))
    valid_queries = stage(vectors.comparable(queries.filter(is_nonzero)))
    if not valid_queries.count:
        return table.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    index = MultiIndex.build(vectors, sample_rows, block_rows)
    return index.search(
        valid_queries.rows, count, index.depth_for(valid_queries, count, recall)
    )


def _rerank(
    entries: pa.Table | pa.RecordBatch, probes: pa.Table | pa.RecordBatch, count: int
) -> pa.RecordBatch:
    """Return each probe's ``count`` nearest entries by exact distance, limited to its ``cells`` if that column exists."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    points = to_embedding_matrix(entries)
    hits = []
    for row_index, (query_id, query) in enumerate(
        zip(probes["vec_id"].to_numpy(), to_embedding_matrix(probes), strict=True)
    ):
        is_candidate = ids != query_id
        if "cells" in probes.column_names:
            is_candidate &= np.isin(cells, probes["cells"][row_index].values.to_numpy())
        candidates = np.flatnonzero(is_candidate)
        diffs = points[candidates]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = argmin_k(distances, count)
        hits.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                distances[top_k],
                cells[candidates[top_k]],
            )
        )
    columns = [np.concatenate(column) for column in zip(*hits, strict=True)]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score", "cell"])

"""Test approximate and exact vector search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import queries, voronoi
from riskweave.llm.frames import read_table
from riskweave.llm.multi_index import Codebooks, MultiIndex, nearest_neighbours
from riskweave.llm.vectors import BlockLayout, Vectors
from riskweave.llm.voronoi import quantise_embedding, top_inner_products
from riskweave.storage.workspace import stage
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import make_df, with_conflicting_columns

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [math.inf, 1.0]),
    (94, [1.0]),
    (95, []),
]


def generate_clustered_points(
    count: int, spread: float, length: int = 12
) -> np.ndarray:
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(16, length))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(16, size=count)] + spread * rng.normal(
        size=(count, length)
    )


def make_embeddings_df(spark, points: np.ndarray):
    element_type = "double" if points.dtype.kind == "f" else "long"
    return make_df(
        spark,
        enumerate(points.tolist()),
        f"vec_id long, embedding array<{element_type}>",
    )


def compute_recall(results, points: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, counting ties in distance as correct. Also assert that scores and ranking are valid."""
    true_positives = 0
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        hits = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in hits] == list(range(1, k + 1))
        assert (
            hits == sorted(hits, key=lambda hit: (hit[2], hit[1]))
            and len({hit[1] for hit in hits}) == k
        )
        assert all(
            vec_id != query_id and score == pytest.approx(distances[vec_id], 1e-12)
            for _, vec_id, score in hits
        )
        true_positives += sum(
            score <= np.sort(distances)[k] + 1e-12 for _, _, score in hits
        )
    return true_positives / (k * len(query_ids))


def test_walk_yields_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*front, *back] for front in codebooks.front for back in codebooks.back]
    )
    assert (
        list(codebooks.walk(query))
        == np.argsort(((centroids - query) ** 2).sum(axis=1)).tolist()
    )


def test_skewed_cell_is_split_evenly_across_blocks():
    sizes = np.array([5, 0, 30_000, 7, 1])
    layout = BlockLayout(sizes, 1000)
    cells = np.repeat(np.arange(5), sizes)
    blocks = layout.block_of(cells, np.arange(len(cells)) * 100)
    assert np.bincount(blocks).max() < 1200
    cells_by_block = layout.blocks_with(np.flatnonzero(sizes))
    assert all(
        cell in cells_by_block[block]
        for block, cell in set(zip(blocks, cells, strict=True))
    )


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_recall_on_clustered_and_unclustered_vectors_with_duplicates(spark, spread):
    points = generate_clustered_points(3000, spread, length=13)
    points[::3] = points[0]
    embeddings_df = make_embeddings_df(spark, points)
    results = nearest_neighbours(
        embeddings_df.filter("vec_id % 7 = 0"),
        embeddings_df,
        10,
        sample_rows=500,
        block_rows=200,
    ).collect()
    assert compute_recall(results, points, range(0, 3000, 7), 10) >= 0.93


def test_probes_few_cells_on_clustered_vectors(spark):
    embeddings_df = make_embeddings_df(spark, generate_clustered_points(3000, 0.05))
    index = MultiIndex.build(Vectors.of(embeddings_df))
    assert index.layout.sizes.sum() == 3000
    assert (
        index.depth_for(stage(embeddings_df.filter("vec_id % 50 = 0")), 10, recall=0.97)
        < len(index.layout.sizes) / 10
    )


def test_approximate_query_meets_recall_target(spark, recorded_dir):
    rows = read_table(spark, recorded_dir, "embeddings").orderBy("vec_id").collect()
    results = queries.approximate_neighbours(spark, recorded_dir).collect()
    assert (
        compute_recall(
            results,
            np.array([row.embedding for row in rows]),
            range(0, len(rows), 100),
            10,
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(
            spark,
            valid_vectors + INVALID_VECTORS,
            "vec_id long, embedding array<float>",
        ),
        "cell",
        "score",
    )
    queries_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 90")
    assert sorted(nearest_neighbours(queries_df, embeddings_df, 5).collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
    ]
    queries_df, embeddings_df = (
        df.withColumn("embedding", quantise_embedding("embedding", 2))
        for df in (queries_df, embeddings_df)
    )
    assert sorted(top_inner_products(queries_df, embeddings_df, 5).collect()) == [
        (0, 1, 1, 4),
        (0, 2, 2, 4),
        (0, 3, 3, 0),
    ]


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_search_without_queries_or_candidates_returns_empty(spark, search):
    embeddings_df = make_embeddings_df(spark, np.array([[3]]))
    for queries_df, candidates_df in [
        (embeddings_df, embeddings_df),
        (embeddings_df.limit(0), embeddings_df),
        (embeddings_df, embeddings_df.limit(0)),
    ]:
        assert search(queries_df, candidates_df, 3).collect() == []


@pytest.mark.parametrize(
    ("spread", "scale"), [(0.03, 100), (0.3, 3), (5.0, 1), (0.1, 10**9)]
)
def test_voronoi_join_matches_brute_force(spark, spread, scale):
    points = np.floor(
        generate_clustered_points(900, spread)
        * np.linspace(0.7, 1, 900)[:, None]
        * scale
    ).astype(np.int64)
    points[::3] = points[0]
    embeddings_df = make_embeddings_df(spark, points)
    expected = []
    for query_id in range(0, 900, 5):
        scores = points @ points[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:6]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    results_df = top_inner_products(
        embeddings_df.filter("vec_id % 5 = 0"),
        embeddings_df,
        6,
        block_rows=100,
        group_queries=8,
    )
    assert sorted(results_df.collect()) == expected


def test_partitioning_clustered_vectors_limits_replication_and_block_size(spark):
    embeddings_df = make_embeddings_df(
        spark, np.floor(generate_clustered_points(3000, 0.01) * 1000).astype(np.int64)
    )
    entries, _ = voronoi.partition(
        embeddings_df.filter("vec_id % 10 = 0"),
        Vectors.of(embeddings_df),
        5,
        3000,
        100,
        group_queries=15,
    )
    assert entries.count() < 3000 * 20 / 4
    assert entries.groupBy("block").count().agg(F.max("count")).first()[0] < 150


def test_exact_query_matches_sql(spark, recorded_dir):
    expected = run_sql(queries.statement("exact_top_products"), recorded_dir)
    assert_same_rows(queries.exact_top_products(spark, recorded_dir), expected)

"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pytest

from riskweave.llm import graph, near_duplicates, queries
from riskweave.llm.forest import MAX_TREE_DEPTH, LSHForest, compute_minhash_signature
from riskweave.llm.near_duplicates import drop_near_duplicates
from riskweave.llm.shingles import ShingleSimilarity
from riskweave.storage.workspace import stage
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents,
    make_df,
    measure_peak_bytes,
    with_conflicting_columns,
    words,
)


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int = 5
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    component_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low != high
                else component_ids
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return edited


def collect_near_duplicates(spark, texts, **options) -> list[tuple]:
    return sorted(
        near_duplicates.find_near_duplicates(
            make_documents(spark, enumerate(texts)), **options
        ).collect()
    )


def test_query_matches_reference_sql(spark, recorded_dir):
    expected = run_sql(queries.statement("near_duplicate_components"), recorded_dir)
    assert_same_rows(queries.near_duplicate_components(spark, recorded_dir), expected)


def test_matches_brute_force_on_borderline_pairs_and_transitive_chain(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng, texts = random.Random(6), []
    for prefix_length in [84, 83] * 100:
        tokens = words(rng, 104)
        texts += [tokens, tokens[:prefix_length]]
    texts += itertools.accumulate(
        range(60),
        lambda tokens, _: apply_random_edits(rng, tokens, 2),
        initial=words(rng, 120),
    )
    texts = [" ".join(tokens) for tokens in rng.sample(texts, len(texts))]
    assert collect_near_duplicates(spark, texts) == brute_force_near_duplicates(texts)


def test_matches_brute_force_on_large_clusters_of_exact_near_and_templated_duplicates(
    spark, as_if_large
):
    rng = random.Random(7)
    page, template = words(rng, 100), words(rng, 80)
    edited_page = apply_random_edits(rng, page, 4)
    texts = [page] * 150 + [
        apply_random_edits(
            rng, rng.choice([page, page, edited_page]), rng.randint(1, 4)
        )
        for _ in range(400)
    ]
    templated = [template + words(rng, rng.randint(8, 40)) for _ in range(300)]
    texts += templated + [
        apply_random_edits(rng, tokens, 1) for tokens in templated[:30] + texts[-30:]
    ]
    texts = [" ".join(tokens) for tokens in rng.sample(texts, len(texts))]
    assert collect_near_duplicates(
        spark, texts, block_bytes=500_000
    ) == brute_force_near_duplicates(texts)


def test_documents_sharing_only_a_template_avoid_pairwise_block_comparison(
    spark, monkeypatch
):
    rng, block_dfs = random.Random(8), []
    template = words(rng, 80)
    resolve_blocks = near_duplicates._resolve_blocks
    monkeypatch.setattr(
        near_duplicates,
        "_resolve_blocks",
        lambda df, how: block_dfs.append(df) or resolve_blocks(df, how),
    )
    texts = [" ".join(template + words(rng, 15)) for _ in range(1000)]
    assert all(
        is_kept
        for *_, is_kept in collect_near_duplicates(spark, texts, block_bytes=200_000)
    )
    assert 1000 <= sum(df.count() for df in block_dfs) < 1100


def test_handles_short_empty_and_very_long_texts(spark):
    long_tokens = words(random.Random(9), 200_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "A b",
        "a\x0b\tB ",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "a " * 5,
        "a " * 9,
        "a " * 4,
    ]
    texts += [
        " ".join(long_tokens),
        " ".join(long_tokens[:170_000]),
        " ".join(long_tokens[:100_000]),
    ]
    assert collect_near_duplicates(spark, texts) == brute_force_near_duplicates(texts)


def test_shingling_peak_memory_is_bounded_for_long_text():
    text = " ".join(words(random.Random(11), 1000) * 500).encode()
    assert measure_peak_bytes(lambda: ShingleSimilarity().shingles(text)) < 6 * len(
        text
    )


def test_drop_near_duplicates_preserves_full_rows_with_null_and_duplicate_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (2, "A B"), (None, "a b"), (3, None)]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "kept", "root", "digest", "_their_doc_id"
    )
    assert_same_rows(drop_near_duplicates(docs_df), docs_df.filter("NOT doc_id <=> 2"))
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_minhash_collision_rate_matches_jaccard_similarity():
    rng = np.random.default_rng(1)
    permutations = LSHForest().permutations()
    pairs = (
        (shingles[:90], shingles[10:])
        for shingles in rng.integers(0, 2**64, (300, 100), np.uint64)
    )
    signatures = np.array(
        [
            [
                compute_minhash_signature(shingle_set, permutations)[0].view(np.uint8)
                for shingle_set in pair
            ]
            for pair in pairs
        ]
    )
    collisions = (signatures[:, 0] == signatures[:, 1]).reshape(-1, MAX_TREE_DEPTH)
    assert (collisions.mean(), collisions.all(axis=1).mean()) == pytest.approx(
        (0.8, 0.8**MAX_TREE_DEPTH), abs=0.015
    )


def test_similarity_threshold_is_inclusive():
    is_similar = ShingleSimilarity(words=1).among(
        [b"a b c d e", b"a b c d", b"a b c f"]
    )
    assert is_similar.tolist() == [
        [True, True, False],
        [True, True, False],
        [False, False, True],
    ]


@pytest.mark.parametrize("links_per_task", [0, graph.LINKS_PER_TASK])
def test_component_root_is_smallest_id_at_any_graph_size(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(10).sample(range(-20, 40), 60)
    edges_df = make_df(
        spark,
        [*itertools.pairwise(chain), (51, 50), (52, 51), (60, 60)],
        "doc_id long, root long",
    )
    roots = dict(graph.compute_component_roots(stage(edges_df)).collect())
    assert roots == dict.fromkeys(chain, -20) | dict.fromkeys([50, 51, 52], 50)

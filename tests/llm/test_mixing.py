"""Tests for source mixing against a reference water-filling implementation and the guarantees of pivotal rounding."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm import mixing, queries
from riskweave.llm.frames import read_table
from riskweave.llm.mixing import assign_cyclic_weights, mix, plan_mix
from riskweave.storage.workspace import stage
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_df, with_conflicting_columns


def compute_water_filling_targets(
    source_sizes: dict, budget: float = 1.5, max_epochs: float = 2
) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while uncapped := {
        source: weight
        for source, weight in weights.items()
        if source not in capped_targets
    }:
        level = (
            budget * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped.values())
        newly_capped = {
            source: max_epochs * source_sizes[source]
            for source in uncapped
            if level * uncapped[source] > max_epochs * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped_targets |= newly_capped
    return capped_targets


def assert_targets_are_met(rows) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_water_filling_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source]
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )


def uneven_documents(spark):
    rng = random.Random(2)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "", None, "z", "z", "y", "x"]
    rows = [
        (doc_id, "w " * rng.randrange(40), "en", rng.choice(sources))
        for doc_id in range(1500)
    ]
    edge_cases = [
        (-1, None, None, "a"),
        (-2, " \t", "en", "wordless"),
        (None, "a b", "en", "a"),
        (2**62 + 1, "a", "en", "a"),
    ]
    return make_documents(spark, [*rows, *edge_cases, rows[0]])


def test_deep_tree_meets_targets_within_one_document_regardless_of_partitioning(
    spark, as_if_large
):
    docs_df = uneven_documents(spark)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_df, repartitioned_plan_df = (
        plan_mix(df, weights_df, 1.5, 2, fan_in=9)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert plan_df.count() == 1504
    assert_targets_are_met(plan_df.collect())
    assert_same_rows(plan_df, repartitioned_plan_df)


def test_many_sources_meet_targets_without_single_partition_shuffle(
    spark, as_if_large, monkeypatch
):
    rng, staged_dfs = random.Random(3), []
    monkeypatch.setattr(
        mixing,
        "stage",
        lambda df, **metrics: staged_dfs.append(df) or stage(df, **metrics),
    )
    sources = [None, "", *(f"{rng.choice('aZé😀')}{i}.example" for i in range(2000))]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1.5)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_documents(spark, rows)
    assert_targets_are_met(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), 1.5, 2).collect()
    )
    assert not any(
        "SinglePartition" in df._jdf.queryExecution().executedPlan().toString()
        for df in staged_dfs
    )


def test_inclusion_probability_is_independent_of_document_size(spark):
    sizes = [1, 2, 3, 10, 40]
    docs_df = make_documents(
        spark,
        [
            (size, "w " * size, "en", f"s{source}")
            for source in range(600)
            for size in sizes
        ],
    )
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=0.3, max_epochs=1, fan_in=3
    )
    sampling_rates = dict(plan_df.groupBy("size").agg(F.avg("copies")).collect())
    assert sampling_rates == pytest.approx(dict.fromkeys(sizes, 0.3), abs=0.06)


def test_mix_upsamples_full_rows_and_drops_unweighted_sources(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "long " * 300_000, "en", None),
            (2, "b", "en", "unweighted"),
            (3, None, "en", None),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "copies", "_copies", "size", "_our_source"
    )
    weights_df = make_df(
        spark, [(None, 1.0), ("absent", 9.0)], "source string, weight double"
    )
    assert (
        mix(docs_df, weights_df, budget=9, max_epochs=3).collect()
        == docs_df.filter("doc_id = 1").collect() * 3
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents(spark, [])
    assert mix(docs_df, assign_cyclic_weights(docs_df, [1]), 1.5, 2).isEmpty()


def test_source_mix_query_meets_targets(spark, recorded_dir):
    sources_df = read_table(spark, recorded_dir, "documents").select("doc_id", "source")
    rows = queries.source_mix(spark, recorded_dir).join(sources_df, "doc_id").collect()
    assert len(rows) == sources_df.count() and all(
        row.taken == row.size * row.copies for row in rows
    )
    assert_targets_are_met(rows)

"""Tests comparing the operators with brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskweave.functions.numbers import floor_to_even
from riskweave.operators import skew
from riskweave.operators.components import connected_components
from riskweave.operators.distributions import sigma_clipped_moments, exact_percentiles
from riskweave.operators.ranking import top_per_group
from riskweave.operators.skew import (
    SaltingPlan,
    prefilter_by_keys,
    skew_aware_join,
    replicate_rows_with_index,
    sample_for_skew,
    replicate_rows,
    bloom_filter_join,
)
from riskweave.operators.timeline import SEGMENT_COLUMN, Timeline
from riskweave.operators.typos import find_one_edit_pairs
from tests.compare import assert_same_rows, to_sorted_rows


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows share hot key 0 and the same time."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id), 200)) AS key",
        "if(id % 3 = 0, 0, pmod(hash(id, 1), 50)) AS time",
        "id",
        "nullif(pmod(hash(id, 2), 1000), 7) AS value",
    )


def test_timeline_matches_plain_window(spark, as_if_large):
    df = make_skewed_df(spark, 600)
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "id",
        F.array(*(F.lag(value, offset).over(window) for offset in range(1, 10))).alias(
            "previous"
        ),
        F.max(value).over(preceding_window).alias("most"),
        F.zeroifnull(F.sum(value).over(preceding_window)).alias("total"),
    )
    timeline = Timeline.of(df, ["key"], ["time", "id"])
    assert (
        timeline.rows.filter("key = 0").select(SEGMENT_COLUMN).distinct().count() > 20
    )
    actual = (
        timeline.with_previous("previous", value, 9)
        .with_max_before(most=value)
        .with_sum_before(total=value)
    )
    assert_same_rows(actual.rows.select(*expected.columns), expected)


def test_timeline_splits_hot_key_with_identical_timestamps(spark):
    timeline = Timeline.of(make_skewed_df(spark, 900_000), ["key"], ["time", "id"])
    assert (
        timeline.rows.groupBy("key", SEGMENT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 900_000 / 16
    )


def test_salting_plan_splits_only_hot_key(spark):
    df = make_skewed_df(spark, 900_000)
    salting_plan = SaltingPlan.measure(sample_for_skew(df), ["key"])
    assert sum(map(len, salting_plan.hot.values())) == 1
    assert (
        df.groupBy("key", salting_plan.one_share("id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 900_000 / 16
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hash_table_bytes", [0, skew.HASH_TABLE_BYTES])
def test_skew_aware_join_without_broadcast_matches_plain_join(
    spark, as_if_large, monkeypatch, how, hash_table_bytes
):
    monkeypatch.setattr(skew, "HASH_TABLE_BYTES", hash_table_bytes)
    facts_df = make_skewed_df(spark, 900).selectExpr(
        "if(id % 5 = 0, NULL, key) AS key", "time"
    )
    lookup_df = spark.range(150).selectExpr(
        "nullif(int(id % 100), 5) AS key", "id AS detail"
    )
    assert_same_rows(
        skew_aware_join(facts_df, lookup_df, "key", how=how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("filter_words", [1, skew.MOST_FILTER_WORDS])
def test_bloom_filter_join_matches_left_join_even_when_saturated(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "MOST_FILTER_WORDS", filter_words)
    facts_df = make_skewed_df(spark, 900).selectExpr(
        "time", "if(id % 5 = 0, NULL, key) AS key"
    )
    lookup_df = spark.range(60).selectExpr(
        "nullif(int(id % 40), 5) AS key", "id AS detail"
    )
    assert_same_rows(
        bloom_filter_join(facts_df, lookup_df, "key"),
        facts_df.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize("listed_keys", [0, skew.MOST_LISTED_KEYS])
def test_prefilter_by_keys_matches_semi_join(spark, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "MOST_LISTED_KEYS", listed_keys)
    df = make_skewed_df(spark, 900)
    keys_df = spark.range(40).selectExpr("nullif(int(id % 20), 5) AS key")
    assert_same_rows(
        prefilter_by_keys(df, keys_df, "key"), df.join(keys_df, "key", "left_semi")
    )


def test_replicate_rows_in_multiple_steps(spark, as_if_large):
    counts_df = spark.range(1, 9).withColumn("copies", F.col("id"))
    assert Counter(
        row.id for row in replicate_rows(counts_df, "copies", 8).collect()
    ) == {n: n for n in range(1, 9)}
    assert to_sorted_rows(replicate_rows_with_index(counts_df, "copies", 8)) == [
        (n, index) for n in range(1, 9) for index in range(n)
    ]


def test_top_per_group_matches_plain_window(spark):
    df = make_skewed_df(spark, 3000)
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        top_per_group(df, ["key"], ["value", "id"], 7), ranked_df.filter("place <= 7")
    )


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(1).sample(range(1000), 403)
    chain = nodes[:200]
    star = nodes[200:400]
    ring = nodes[400:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.permutations(ring, 2),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "a int, b int")
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in groups) == sorted(
        map(sorted, [chain, star, ring])
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def test_one_edit_pairs_of_short_and_long_strings(spark):
    rng = random.Random(2)
    texts = {
        "".join(letters)
        for length in range(4)
        for letters in itertools.product("aé😀", repeat=length)
    }
    for length in (63, 64, 65, 700):
        text = "".join(rng.choices("ab😀", k=length))
        for position in (0, 1, length // 2, length - 1, length):
            prefix, suffix = text[:position], text[position:]
            texts |= {
                text,
                f"{prefix}x{suffix}",
                f"{prefix}x{suffix[1:]}",
                prefix + suffix[1:],
                f"{prefix}xy{suffix[2:]}",
            }
    df = spark.createDataFrame([(text,) for text in texts], "typed string")
    actual = Counter(map(tuple, find_one_edit_pairs(df, df.toDF("intended")).collect()))
    assert actual == Counter(
        pair for pair in itertools.permutations(texts, 2) if is_one_edit_apart(*pair)
    )


def make_text_df(spark, column_name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{column_name} string")


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_one_edit_pairs_with_dense_clusters_and_null_empty_and_duplicate_strings(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, texts = random.Random(4), ["", " ", "a"]
    for length in (3, 13, 30, 64, 150):
        text = "".join(rng.choices("abé😀", k=length))
        for position, count in (
            (0, 90),
            (length // 4, 12),
            (length // 2 + 1, 90),
            (length - 3, 90),
        ):
            replacements = (
                "".join(rng.choices("abé😀", k=rng.choice([2, 3, 3, 4])))
                for _ in range(count)
            )
            texts += [
                text[:position] + replacement + text[position + 3 :]
                for replacement in replacements
            ]
    typed_df = make_text_df(spark, "typed", [None, *texts[::2]])
    intended_df = make_text_df(spark, "intended", [None] * 20 + texts)
    actual = Counter(map(tuple, find_one_edit_pairs(typed_df, intended_df).collect()))
    assert actual == Counter(
        pair
        for pair in itertools.product(set(texts[::2]), set(texts))
        if is_one_edit_apart(*pair)
    )


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


@pytest.mark.parametrize(
    ("name", "least", "most"),
    [("md5(string(id))", 4, 6), ("lpad(string(id), 32, '0')", 14, 18)],
)
def test_one_edit_pairs_shuffles_per_character_keys_only_for_dense_clusters(
    spark, name, least, most
):
    # The email addresses are synthetic.
    intended_df = spark.range(1000).selectExpr(
        f"concat({name}, '@x.example') AS intended"
    )
    pairs_df = find_one_edit_pairs(
        make_text_df(spark, "typed", [f"{intended_df.first()[0]}s"]), intended_df
    )
    assert len(pairs_df.collect()) == 1
    assert (
        least
        <= count_shuffled_rows(pairs_df._jdf.queryExecution().executedPlan()) / 1000
        <= most
    )


def make_weighted_values_df(spark, groups):
    rows = [
        (name, float(value), weight)
        for name, values in groups.items()
        for value, weight in Counter(values).items()
    ]
    return spark.createDataFrame(rows, "name string, value double, weight bigint")


def test_exact_percentiles_match_numpy(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "one": [4],
        "two": [1, 2],
        "tied": [3] * 50 + [9],
        "many": [rng.randrange(99) for _ in range(500)],
    }
    fractions = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    actual = exact_percentiles(
        make_weighted_values_df(spark, groups), "name", fractions
    ).collect()
    assert {row.name: list(row[1:]) for row in actual} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(fractions.values()))]
        )
        for name, values in groups.items()
    }


def test_sigma_clipping_keeps_boundary_values_and_handles_extreme_outliers(spark):
    inliers = [1.0, 2.0] * 10
    groups = {
        "equal": [0.1] * 7,
        "on the limit": [0.1] * 9 + [0.7],
        "layered": [*inliers, 1e2, 1e5, -1e12, 3e38],
    }
    actual = {
        row.name: row
        for row in sigma_clipped_moments(
            make_weighted_values_df(spark, groups), "name", 3
        ).collect()
    }
    assert {
        name: (row.total, row.kept, row.passes) for name, row in actual.items()
    } == {
        "equal": (7, 7, 0),
        "on the limit": (10, 10, 0),
        "layered": (24, 20, 4),
    }
    assert (actual["layered"].mean, actual["layered"].sd) == (
        statistics.mean(inliers),
        statistics.pstdev(inliers),
    )


def test_floor_to_even_handles_extreme_values(spark):
    expected = [
        (-1e-30, -2.0),
        (-0.5, -2.0),
        (1.999, 0.0),
        (2.0, 2.0),
        (3e38, 3e38),
        (-3e38, -3e38),
    ]
    df = spark.createDataFrame(expected, "value double, bin double")
    assert (
        to_sorted_rows(df.filter(floor_to_even(F.col("value")) != F.col("bin"))) == []
    )

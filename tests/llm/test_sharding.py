"""Test that sharding balances every size metric, co-locates groups and assigns contiguous slots."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskweave.llm import queries
from riskweave.llm.frames import read_table
from riskweave.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, with_conflicting_columns


def assert_contiguous_slots(assignments) -> None:
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def generate_varied_texts(count: int) -> list[str]:
    """Generate texts whose byte size is a poor predictor of their word count."""
    rng = random.Random(3)
    return [
        f"{n} " + ("x" * rng.choice([1, 30]) + " ") * int(rng.expovariate(1 / 20))
        for n in range(count)
    ]


@pytest.mark.parametrize("lane_items", [1, 100_000])
def test_balances_all_metrics_without_splitting_groups(spark, as_if_large, lane_items):
    texts = generate_varied_texts(3000)
    docs = make_documents(spark, enumerate([*texts, *texts[:200], *[texts[7]] * 60]))
    assigned_df, reassigned_df = (
        assign_shards(df, 7, lane_items=lane_items)
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(assigned_df, reassigned_df)

    assignments = assigned_df.toPandas()
    loads = assignments.assign(
        bytes=assignments.n_chars + 16,
        tokens=assignments.text.str.split().str.len(),
        rows=1,
    )
    loads = loads.groupby("shard")[["bytes", "tokens", "rows"]].sum()
    assert list(loads.index) == list(range(7))
    assert ((loads / loads.mean() - 1).abs().max() < [0.02, 0.03, 0.06]).all()
    assert (assignments.groupby("text").shard.nunique() == 1).all()
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize("text", ["hot " * 100, None])
def test_skewed_group_is_split_across_shards(spark, text):
    assignments = assign_shards(
        make_documents(
            spark, enumerate([*generate_varied_texts(2400), *[text] * 1200])
        ),
        10,
    ).toPandas()
    for load in (
        assignments.groupby("shard").size(),
        (assignments.n_chars.fillna(0) + 16).groupby(assignments.shard).sum(),
    ):
        assert load.max() < 1.05 * load.mean()
    assert_contiguous_slots(assignments)


def test_edge_case_rows_get_slots_and_preserve_columns(spark):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "b"),
        (3, "c"),
        (4, "long " * 300_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, edge_case_rows),
        "shard",
        "slot",
        "_digest",
        "bytes",
        "item",
    )
    assigned_df = assign_shards(docs, 3)
    assert_same_rows(assigned_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_contiguous_slots(assigned_df.toPandas())
    assert assign_shards(docs.limit(0), 3).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs = make_documents(spark, enumerate(generate_varied_texts(90)))
    write_shards(
        assign_shards(docs, 3, group=F.col("doc_id") % 30, tokens=F.lit(1)),
        str(tmp_path / "out"),
    )
    files_by_shard = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    ]
    slots_by_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 90 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_query_produces_forty_balanced_shards(spark, recorded_dir):
    assignments = (
        queries.balanced_shards(spark, recorded_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    docs = (
        read_table(spark, recorded_dir, "documents")
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    texts = docs.text.str.encode("utf-8")
    assert list(assignments["size"]) == list(texts.map(len) + 16) and list(
        assignments.text_crc32
    ) == list(texts.map(zlib.crc32))
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and (sizes / sizes.mean() - 1).abs().max() < 0.05
    assert_contiguous_slots(assignments)

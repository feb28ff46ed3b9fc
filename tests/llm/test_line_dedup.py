"""Tests for line deduplication against reference SQL, and for compaction and cleanup of the index's sorted runs."""

import random

import pyarrow.parquet as pq
import pytest

from riskweave.llm import queries
from riskweave.llm.line_dedup import LineIndex, LineDedupRule, dedup_lines
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.llm.corpus import make_documents, uses_python_udf, with_conflicting_columns

TWO_DOC_RULE = LineDedupRule(least_chars=1, least_docs=2)


def test_query_matches_reference_sql_on_recorded_data(spark, recorded_dir):
    expected = run_sql(queries.statement("deduplicated_lines"), recorded_dir)
    assert_same_rows(queries.deduplicated_lines(spark, recorded_dir), expected)


def test_query_matches_reference_sql_on_edge_cases(spark, as_if_large, tmp_path):
    rng = random.Random(13)
    keys = [
        f"{i:03}{char * length}"
        for i in range(40)
        for char in "aé😀"
        for length in (36, 37)
    ]

    def random_line() -> str:
        key = rng.choice(
            ["", "a line that a third of all the documents have", *rng.sample(keys, 8)]
        )
        return (
            rng.choice(["", "", " \t", "\xa0"])
            + rng.choice([key, key.upper()])
            + rng.choice(["", "\r\x0b"])
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(12))) for _ in range(500)
    ]
    texts = ["\n".join(random_line() for _ in range(50_000)), None, *texts]
    make_documents(spark, enumerate(texts, -3)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = run_sql(queries.statement("deduplicated_lines"), str(tmp_path))
    assert_same_rows(queries.deduplicated_lines(spark, str(tmp_path)), expected)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a\nn"),
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "b\na"),
        (2, "A\na"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_lines", "batch", "_lost", "text_hash"
    )
    deduped_df = dedup_lines(docs_df, TWO_DOC_RULE, batches=2)
    assert to_sorted_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        *[(1, "b", 2, 1)] * 3,
        (2, "A\na", 2, 0),
        (3, None, 1, 0),
        (None, "n", 2, 1),
    ]
    assert to_sorted_rows(
        deduped_df.select("batch", "_lost", "text_hash").distinct()
    ) == [("mine",) * 3]
    assert not uses_python_udf(deduped_df) and not uses_python_udf(
        TWO_DOC_RULE.occurrences(docs_df)
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()


def test_runs_are_sorted_compacted_by_level_and_omit_known_duplicates(spark, tmp_path):
    run_counts_by_batch = []
    for batch_id in range(5):
        docs_df = make_documents(spark, [(-batch_id, f"shared\nown {batch_id}")])
        for _ in range(1 + (batch_id == 2)):
            index = LineIndex(spark, str(tmp_path), TWO_DOC_RULE, runs_per_level=2)
            assert index.ingest(batch_id, docs_df).first().text == (
                f"own {batch_id}" if batch_id else "shared\nown 0"
            )
        run_counts_by_batch.append([len(level) for level in index.levels])
    assert run_counts_by_batch == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    def read_hashes(run_name: str) -> list[list[bytes]]:
        return [
            pq.read_table(file)["line_hash"].to_pylist()
            for file in (tmp_path / run_name).glob("*.parquet")
        ]

    assert [
        sum(map(len, read_hashes(level[0]))) for level in index.levels if level
    ] == [1, 5]
    assert all(bucket == sorted(bucket) for bucket in read_hashes(index.levels[2][0]))
    with pytest.raises(ValueError, match="comes after"):
        index.ingest(1, docs_df)
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path))


def test_index_deletes_only_compacted_runs_it_wrote(spark, tmp_path):
    line = "This line is made up and is long enough to be counted."
    previous_index = LineIndex(spark, str(tmp_path), runs_per_level=2)
    previous_index.add(
        0,
        LineDedupRule().occurrences(
            make_documents(spark, [(9, line), (8, line), (7, line)])
        ),
    )
    index = LineIndex(spark, str(tmp_path), runs_per_level=2)
    index.add(10, LineDedupRule().occurrences(make_documents(spark, [(6, line)])))
    assert index.ingest(20, make_documents(spark, [(5, line)])).first().n_dropped == 1
    referenced_runs = {
        name for level in [*previous_index.levels, *index.levels] for name in level
    }
    assert {run.name for run in tmp_path.glob("run-*")} == referenced_runs and len(
        referenced_runs
    ) == 3
    assert LineIndex(spark, str(tmp_path)).last_batch == 20

"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from riskweave.storage.workspace import stage
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, with_conflicting_columns, words

FOOTER = "This footer is made up and stands under many of the documents."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(14)
    texts = [
        " ".join(words(rng, 80)) + f"\n{FOOTER}" * (doc_id < 10) for doc_id in range(60)
    ]
    texts += [texts[20], texts[21] + " more", None, "", "1234 !!"]
    return make_documents(
        spark,
        [
            (doc_id, text, "en", f"source{doc_id % 3}")
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_stage_transforms_input_and_run_matches_chained_stages(
    spark, docs, tmp_path
):
    stage_outputs, df = [], docs
    for _, transform in corpus_pipeline.STAGES:
        df = stage(
            transform(
                spark,
                with_conflicting_columns(df, "score", "n_dropped", "copies"),
                str(tmp_path),
            )
        ).rows
        stage_outputs.append(df)
    assert all(output_df.dtypes == docs.dtypes for output_df in stage_outputs[:-1])
    language_filtered, line_deduped, doc_deduped, mixed, tokenized = (
        sorted(output_df.collect()) for output_df in stage_outputs
    )

    assert [row.doc_id for row in language_filtered] == list(range(62))
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [9]
    assert len(line_deduped) == 62 and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert doc_deduped == line_deduped[:60]
    assert set(mixed) < set(doc_deduped) and len(mixed) == pytest.approx(90, abs=3)
    assert [row.doc_id for row in tokenized] == [row.doc_id for row in mixed]
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in tokenized)

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), stage_outputs[-1])


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)] * 2 + [(None, "a b", "en", None)] * 2]
)
def test_handles_empty_input_and_null_fields(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not rows)

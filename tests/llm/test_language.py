"""Tests for language identification on held-out and mixed-language texts. The three toy languages are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from riskweave.llm import language, queries
from riskweave.llm.frames import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    measure_peak_bytes,
    with_conflicting_columns,
    words,
)

SYLLABLES = {
    "ka": "ka lo mi nu pe ra",
    "sch": "sch ün ge ber tz ei",
    "ou": "ou é que ai ç lo",
}


def generate_text(lang: str, word_count: int, seed: int = 0) -> str:
    return " ".join(words(random.Random(seed), word_count, SYLLABLES[lang])) + ". "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 20)
    ]
    return language.train_language_model(
        make_documents(
            spark, [*rows, (None, None, "unspoken"), (None, "unlabelled", None)]
        )
    )


def test_identifies_language_of_held_out_texts(spark, recorded_dir):
    docs_df = read_table(spark, recorded_dir, "documents")
    rows = (
        queries.language_predictions(spark, recorded_dir)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, recorded_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    corrupted_cols = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    read_table(spark, recorded_dir, "documents").withColumns(
        corrupted_cols
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        *(
            queries.language_predictions(spark, data_dir)
            for data_dir in (recorded_dir, str(tmp_path))
        )
    )


@pytest.mark.parametrize(
    "counts",
    [{"ka": 3}, {"ou": 5000}, {"ka": 70, "sch": 30}, {"ka": 40, "sch": 90, "ou": 200}],
)
def test_detects_languages_and_their_proportions(model, counts):
    segments = {
        lang: generate_text(lang, count).encode() for lang, count in counts.items()
    }
    text = b"".join(segments.values())
    top_lang, score, proportions = model.guess(text)
    assert dict(proportions) == pytest.approx(
        {lang: len(segment) / len(text) for lang, segment in segments.items()}, abs=0.04
    )
    assert (top_lang, score) == proportions[0] and top_lang == max(
        segments, key=lambda lang: len(segments[lang])
    )


def test_long_text_is_not_truncated(model):
    assert (
        model.guess(
            (generate_text("ka", 50_000) + generate_text("sch", 150_000)).encode()
        )[0]
        == "sch"
    )


def test_peak_memory_is_bounded_for_long_text(model):
    text = generate_text("ka", 1000).encode() * 1000
    assert measure_peak_bytes(lambda: model.guess(text)) < 5 * len(text)


@pytest.mark.parametrize("window_bytes", [1, 3, 100])
def test_counts_ngrams_across_window_boundaries(model, monkeypatch, window_bytes):
    text = (generate_text("ka", 40) + " \n\n" + generate_text("sch", 30)).encode()
    expected = model.guess(text)
    monkeypatch.setattr(language, "WINDOW_BYTES", window_bytes)
    assert model.guess(text) == expected


def test_filters_out_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "Это совсем другой язык, и модель его не знает. " * 5,
        generate_text("ou", 2),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text("ka", 9)),
        (None, generate_text("ka", 9)),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "score", "_guess", "lang_pred"
    )
    predictions = language.identify_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert predictions[3].lang_pred in SYLLABLES and predictions[3].score < 0.1
    assert (
        language.filter_by_language_score(docs_df, model).collect()
        == docs_df.collect()[4:]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = language.train_language_model(make_documents(spark, []))
    assert empty_model.guess(b"words") == ("und", 0, [])
    assert language.identify_languages(make_documents(spark, []), empty_model).isEmpty()


def test_training_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 3"):
        language.train_language_model(
            make_documents(spark, [(doc_id, "a", str(doc_id)) for doc_id in range(9)]),
            most_languages=3,
        )

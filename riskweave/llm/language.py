"""Language identification for multilingual texts using a mixture model.

Each language is a distribution over hashed byte n-grams, estimated from all labelled texts. Expectation-maximisation
(EM) estimates the mixture proportions of a text, and a language is selected only if it improves the log-likelihood
by more than a penalty (after Lui, Lau and Baldwin, 2014). A uniform background component absorbs the share of a
text that matches no known language.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    map_bytes,
    iter_bounded_slices,
    unique_column_name,
    expand_struct,
)
from riskweave.storage.workspace import stage

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 16
MAX_LANGUAGES = 512
MIN_SMOOTHING = 1e-3
# Log-likelihood gain required to add a language, on top of the Bayesian information criterion (BIC) penalty.
LANGUAGE_PENALTY = 8.0
# EM stops once no proportion changes by more than the tolerance. Candidates below the minimum share are skipped.
CONVERGENCE_TOLERANCE = 2e-3
MIN_LANGUAGE_SHARE = 0.02
# N-grams are extracted in windows of this many bytes to bound memory use on long texts.
WINDOW_BYTES = 1 << 16

_NUM_BUCKETS = 1 << BUCKET_BITS
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_REPEATED_SPACES = re.compile(b"  +")
_LANGUAGE_SHARES_TYPE = pa.list_(
    pa.struct({"lang": pa.string(), "share": pa.float64()})
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": _LANGUAGE_SHARES_TYPE,
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram probabilities with one row per bucket and one column per language, plus a final background column."""

    languages: tuple[str, ...]
    probabilities: np.ndarray

    def guess(self, text: bytes) -> tuple[str, float, list[tuple[str, float]]]:
        """Predict the dominant language, its share, and all selected languages in descending order of share."""
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0, []
        buckets, counts = _count_buckets(text)
        # Each position starts one n-gram of every order, so scale the counts to count each position once.
        weights = counts.astype(np.float32) / len(NGRAM_ORDERS)
        shares = _select_languages(
            np.ascontiguousarray(self.probabilities.take(buckets, axis=0).T), weights
        )
        detected = [
            (self.languages[index], share)
            for index, share in shares.items()
            if index < len(self.languages)
        ]
        detected.sort(key=lambda pair: (-pair[1], pair[0]))
        return *detected[0], detected


def train_language_model(
    labelled_df: DataFrame, most_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text`` by ``lang``, ignoring rows where either is null.

    Counts are pre-aggregated within each task, so a dominant language does not become a hot key. Model size depends
    only on the number of languages, which must not exceed ``most_languages``.
    """
    examples_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    ).dropna()
    partial_counts_df = examples_df.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    ).rows
    languages = sorted(
        row.lang
        for row in counts_df.select("lang")
        .distinct()
        .limit(most_languages + 1)
        .collect()
    )
    if len(languages) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages.")

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    bucket, language, count = (
        column.to_numpy()
        for column in counts_df.select("bucket", lang_index, "count").toArrow()
    )
    counts = np.zeros((_NUM_BUCKETS, len(languages) + 1), np.float32)
    counts[bucket, language], counts[:, -1] = count, 1
    # Witten-Bell smoothing: languages with more distinct n-grams reserve more probability mass for unseen ones.
    totals = counts.sum(axis=0, dtype=np.float64)
    num_distinct = np.count_nonzero(counts, axis=0)
    unseen_mass = np.maximum(num_distinct / (num_distinct + totals), MIN_SMOOTHING)
    counts *= (1 - unseen_mass) / totals
    counts += unseen_mass / _NUM_BUCKETS
    return LanguageModel(tuple(languages), counts)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its share as ``score``, and ``languages``, an array of ``lang`` and ``share`` structs.

    Predictions use only the full ``text`` and need no shuffle. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties go to the first language in code point order.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    return expand_struct(
        docs_df, map_bytes("text", lambda: model.guess, _PREDICTION_TYPE)
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep the rows whose dominant language has a share greater than ``min_score``, leaving their columns unchanged."""
    prediction_col = unique_column_name(docs_df, "guess")
    predictions_df = docs_df.withColumn(
        prediction_col, map_bytes("text", lambda: model.guess, _PREDICTION_TYPE)
    )
    return predictions_df.filter(F.col(prediction_col)["score"] > min_score).drop(
        prediction_col
    )


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams, one window at a time.

    ASCII letters are lowercased, and each run of other ASCII characters is collapsed to a single space.
    """
    data = _REPEATED_SPACES.sub(b" ", b" %b " % text.translate(_NORMALIZATION_TABLE))
    four_grams = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=1)
    for start in range(0, len(data), WINDOW_BYTES):
        window, remaining = (
            four_grams[start : start + WINDOW_BYTES].copy(),
            len(data) - start,
        )
        ngrams = np.concatenate(
            [
                window[: max(remaining - order + 1, 0)] << np.uint32(32 - 8 * order)
                for order in NGRAM_ORDERS
            ]
        )
        yield (ngrams ^ (ngrams >> 15)) * np.uint32(0x9E3779B1) >> np.uint32(
            32 - BUCKET_BITS
        )


def _count_buckets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's non-empty n-gram buckets and their counts. Sort-based counting is faster only for short texts."""
    if len(text) < WINDOW_BYTES:
        return np.unique(
            np.concatenate(list(_iter_ngram_buckets(text))), return_counts=True
        )
    counts = sum(
        np.bincount(buckets, minlength=_NUM_BUCKETS)
        for buckets in _iter_ngram_buckets(text)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )

    for batch in batches:
        for chunk in iter_bounded_slices(batch["text"]):
            for example in batch[chunk].to_pylist():
                for buckets in _iter_ngram_buckets(example["text"]):
                    np.add.at(counts_by_lang[example["lang"]], buckets, 1)
                if len(counts_by_lang) > MAX_LANGUAGES // 2:
                    yield from flush_counts()
    yield from flush_counts()


def _select_languages(likelihoods: np.ndarray, weights: np.ndarray) -> dict[int, float]:
    """Select languages by greedy forward selection, starting from the most likely single language.

    Candidates are tried in descending order of their share in the full mixture, and added if the log-likelihood gain
    exceeds the penalty.
    """
    monolingual_scores = np.log(likelihoods[:-1]) @ weights
    selected = [int(monolingual_scores.argmax())]
    shares = np.ones(1)
    best_score = monolingual_scores.max()
    penalty = LANGUAGE_PENALTY + math.log(max(weights.sum(), 1)) / 2
    full_mixture_shares = _estimate_proportions(likelihoods, weights)
    for candidate in np.argsort(-full_mixture_shares, kind="stable").tolist():
        if candidate in selected or full_mixture_shares[candidate] < MIN_LANGUAGE_SHARE:
            continue
        trial_likelihoods = likelihoods[[*selected, candidate]]
        trial_shares = _estimate_proportions(trial_likelihoods, weights)
        trial_score = np.log(trial_shares @ trial_likelihoods) @ weights
        if trial_score - penalty > best_score:
            selected = [*selected, candidate]
            shares = trial_shares
            best_score = trial_score
    return dict(zip(selected, np.minimum(shares, 1).tolist(), strict=True))


def _estimate_proportions(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate mixture proportions with EM, updating each share to its mean responsibility over the n-grams."""
    weights = weights / weights.sum()
    shares = np.full(len(likelihoods), 1 / len(likelihoods), np.float32)
    while True:
        prev_shares = shares
        shares = shares * (likelihoods @ (weights / (shares @ likelihoods)))
        if np.abs(shares - prev_shares).max() <= CONVERGENCE_TOLERANCE:
            return shares

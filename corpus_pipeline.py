"""Corpus preprocessing pipeline: language filtering, line and near-duplicate removal, source mixing, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the document schema, so any
stage can be run on its own or skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import language, mixing
from riskweave.llm.frames import read_table
from riskweave.llm.line_dedup import dedup_lines
from riskweave.llm.near_duplicates import drop_near_duplicates
from riskweave.llm.queries import (
    MIX_BUDGET,
    MIX_EPOCHS,
    SOURCE_WEIGHTS,
    with_token_digests,
)
from riskweave.storage.files import OwnFolder
from riskweave.storage.workspace import allocate_temp_folder, scratch, stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labels and drop texts that are null, have no letters or match no language."""
    return language.filter_by_language_score(
        docs.select(DOCUMENT_COLUMNS), language.train_language_model(docs)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line in only one document. Retains all rows and updates ``n_chars`` if shortened."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similarity on 5-word shingles). Texts with no words are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, dropping those with no words. Repeated documents share their id."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix(docs.select(DOCUMENT_COLUMNS), weights, MIX_BUDGET, MIX_EPOCHS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add digests of the token ids and the decoded text. Null texts produce no tokens."""
    tokenized_df = with_token_digests(docs.select(DOCUMENT_COLUMNS))
    return tokenized_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, passing data between them as Parquet in the shared folder.

    A stage's input and temporary files are deleted once its output is written, so at most two copies of the
    corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = None
    *intermediate_stages, (_, final_stage_fn) = STAGES
    for name, stage_fn in intermediate_stages:
        input_folder = output_folder
        output_folder = OwnFolder(spark, allocate_temp_folder(spark, "pipeline"), name)
        with scratch(spark):
            docs = stage(stage_fn(spark, docs, sf_dir), output_folder.path).rows
        if input_folder:
            input_folder.remove()
    return final_stage_fn(spark, docs, sf_dir)

"""Queries that run each operator on its full table with production settings, as functions of ``(spark, data_dir)``.

When an operator returns text, its query returns counts and digests instead, which are easier to compare.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import language, mixing, secret_scan, sharding, tokenizing, voronoi
from riskweave.llm.frames import join_null_safe, text_or_empty, read_table
from riskweave.llm.line_dedup import dedup_lines
from riskweave.llm.multi_index import nearest_neighbours
from riskweave.llm.near_duplicates import find_near_duplicates
from riskweave.llm.shingles import ShingleSimilarity
from riskweave.storage.workspace import stage

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
NUM_SHARDS = 40
VOCABULARY_FILE = "word_bpe_49k.json"


def statement(name: str) -> str:
    """Return the reference DuckDB SQL for the named query. Only queries expressible in plain SQL have one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    text = text_or_empty("text")
    metrics = {"size": sharding.row_size_bytes(text), "text_crc32": F.crc32(text)}
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents").withColumns(metrics), NUM_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select("doc_id", *metrics, strategy, "shard", "slot", grown_shard)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours from the multi-index for every hundredth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, count=10
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty inner products for every twentieth id, on vectors quantised to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", voronoi.quantise_embedding("embedding", 64)
    )
    return voronoi.top_inner_products(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, count=20
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base detector matches, plus single-owner credentials as kind ``live``.

    The table has no repository column, so ``doc_id`` is used as the repository and ``source`` as the owner. Every
    row gets the spans of its own text, even if its id is null or duplicated.
    """
    scanned = secret_scan.scan_texts(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    kinds = [*base_kinds, "live"]

    def build_span(kind: Column, start_col: str) -> Column:
        kind_order = F.array_position(F.lit(kinds), kind)
        return F.struct(
            F.col(start_col).alias("start"),
            kind_order.alias("place"),
            "end",
            kind.alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            F.sort_array(spans),
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_matches(condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct("kind", "start")))).cast(
            "long"
        )

    base_spans = F.collect_set(
        F.when(F.col("kind").isin(base_kinds), build_span(F.col("kind"), "start"))
    )
    live_spans = F.collect_set(
        F.when(F.col("verdict") == "live", build_span(F.lit("live"), "value_start"))
    )
    kind_counts = {
        f"n_{kind}": count_matches(F.col("kind") == kind) for kind in base_kinds
    }
    verdict_counts = {
        "n_live": F.size(live_spans).cast("long"),
        "n_example": count_matches(F.col("verdict") == "example"),
    }
    aggs = {
        **kind_counts,
        **verdict_counts,
        "base": format_spans(base_spans),
        "spans": format_spans(F.concat(base_spans, live_spans)),
    }
    join_keys = {name: F.col(name) for name in ("doc_id", "text_hash")}
    findings = secret_scan.classify_matches(scanned)
    per_text = findings.groupBy(*join_keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    joined = join_null_safe(
        scanned.select(*join_keys), stage(per_text), join_keys
    ).fillna(0, [*kind_counts, *verdict_counts])
    digest = F.sha2(text_or_empty("base"), 256).alias("base_sha256")
    return joined.select(
        "doc_id",
        *kind_counts,
        digest,
        text_or_empty("spans").alias("spans"),
        *verdict_counts,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), ShingleSimilarity(words=4, percent=80)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return with_token_digests(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Round-trip the documents through the tokenizer and add ``ids_sha256`` and ``decoded_sha256``."""
    encoded = tokenizing.encode(
        docs,
        tokenizing.read_vocabulary(docs.sparkSession, VOCABULARY_FILE),
        round_trip=True,
    )
    return encoded.withColumns(
        {
            "ids_sha256": F.sha2("token_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs.select("doc_id", "text"),
        language.train_language_model(docs.filter(~held_out)),
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )

"""Jobs over the archived risk files: ingestion, merging with the live topic, and backfilling results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.dates import month_start
from riskweave.functions.text import sha256_digest
from riskweave.operators import decode, encode
from riskweave.operators.skew import skew_aware_join, sample_for_skew, replicate_rows
from riskweave.plans.matching import join_all_records, sample_event_keys
from riskweave.schemas import (
    ARCHIVE_LINE_SCHEMA,
    LINE_ID_COLUMNS,
    MESSAGE_ID_COLUMNS,
    RISK_EVENT_FIELDS,
    to_ddl,
)
from riskweave.sources.recording import Recording
from riskweave.storage.outputs import publish
from riskweave.storage.table import ValuePartitioning, Table
from riskweave.storage.workspace import allocate_temp_folder, scratch, stage

_LEDGER_SCHEMA = (
    "file_name string, line_count bigint, corrupt bigint, incomplete bigint, loaded bigint, "
    "first_date date, last_date date"
)


class ArchiveLoader:
    """Loads archive files into the ``readings``, ``quarantine`` and ``ledger`` tables under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        load_partitioning = ValuePartitioning("load_no")
        readings_schema = f"file_name string, line_no bigint, {to_ddl(RISK_EVENT_FIELDS)}, load_no int"
        self.readings = Table(
            spark, f"{folder}/readings", readings_schema, load_partitioning
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            f"{ARCHIVE_LINE_SCHEMA}, reason string, load_no int",
            load_partitioning,
        )
        self.ledger = Table(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def load(self, archive: DataFrame) -> None:
        """Load the files not yet recorded in the ledger, deduplicating their lines.

        The ledger is written last, which makes retries idempotent: a load that fails before then is rerun with
        the same load number and overwrites any partial output.
        """
        load_no = self.ledger.version + 1
        reason = F.col("reason")
        is_valid = reason.isNull()
        is_corrupt = reason.isin("empty", "not_object")
        with scratch(self.spark):
            if self.ledger.version:
                loaded_files_df = self.ledger.read().select("file_name")
                archive = skew_aware_join(
                    archive,
                    loaded_files_df,
                    "file_name",
                    how="left_anti",
                    row_id=LINE_ID_COLUMNS,
                )
            validated_df = decode.validate_events(
                decode.archive_to_messages(archive.distinct())
            ).drop("msg_value")
            audit_columns = {
                "line_text": F.when(~is_valid, F.col("line_text")),
                "load_no": F.lit(load_no),
            }
            staged_lines = stage(validated_df.withColumns(audit_columns))
            if not staged_lines.count:
                return
            self.readings.rewrite(
                [f"load_no={load_no}"],
                staged_lines.rows.filter(is_valid),
                shuffle=False,
            )
            self.quarantine.rewrite(
                [f"load_no={load_no}"],
                staged_lines.rows.filter(~is_valid),
                shuffle=False,
            )
            self.ledger.append(
                staged_lines.rows.groupBy("file_name").agg(
                    F.count("*").alias("line_count"),
                    F.count_if(is_corrupt).alias("corrupt"),
                    F.count_if(~is_corrupt).alias("incomplete"),
                    F.count_if(is_valid).alias("loaded"),
                    F.min(F.when(is_valid, F.col("riskDate"))).alias("first_date"),
                    F.max(F.when(is_valid, F.col("riskDate"))).alias("last_date"),
                )
            )


def archive_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archive and return the ledger, which accounts for every line of every file."""
    loader = ArchiveLoader(spark, output or allocate_temp_folder(spark, "archive"))
    loader.load(Recording(spark, data_dir).archive)
    return loader.ledger.read()


def get_history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table of all distinct readings, partitioned by month."""
    schema = f"digest binary, {to_ddl(RISK_EVENT_FIELDS)}, origin string"
    return Table(
        spark, path, schema, ValuePartitioning("risk_month", month_start("riskDate"))
    )


def insert_new_payloads(history: Table, messages_df: DataFrame, origin: str) -> None:
    """Append the readings not yet in the history table, deduplicating on the raw payload bytes."""
    new_readings_df = _find_new_payloads(
        decode.readings(messages_df), history.read().select("digest")
    )
    history.append(new_readings_df.withColumn("origin", F.lit(origin)))


def risk_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Populate the history table from the archive, merge in the live topic, and return the result."""
    recording = Recording(spark, data_dir)
    history = get_history_table(spark, output or allocate_temp_folder(spark, "history"))
    insert_new_payloads(
        history, decode.archive_to_messages(recording.archive), "archive"
    )
    insert_new_payloads(history, recording.risk, "topic")
    return history.read().drop("digest")


def build_all_result_messages(
    archive: DataFrame, risk_df: DataFrame, store_df: DataFrame
) -> DataFrame:
    """Build the result messages, with their ``riskDate``, for the topic and for archive lines missing from it."""
    archived_df = decode.parse_customer_events(
        decode.archive_to_messages(archive.distinct()), "score", "riskDate"
    )
    topic_digests_df = risk_df.select(
        sha256_digest(F.col("msg_value")).alias("digest")
    ).distinct()
    archive_only = stage(
        _find_new_payloads(archived_df, topic_digests_df), most=F.max("copies")
    )
    live_df = decode.parse_customer_events(risk_df, "score", "riskDate").select(
        *RISK_EVENT_FIELDS, F.xxhash64(*MESSAGE_ID_COLUMNS), F.lit(1)
    )
    events_df = archive_only.rows.select(
        *RISK_EVENT_FIELDS, F.xxhash64("digest").alias("id"), "copies"
    ).union(live_df)
    sample_df = (
        sample_for_skew(archive_only.rows)
        .select("customer")
        .union(sample_event_keys(risk_df).select("customer"))
    )
    joined_df = replicate_rows(
        join_all_records(events_df, store_df, sample_df, ["id"]),
        "copies",
        archive_only.measures["most"] or 1,
    )
    return joined_df.select("riskDate", *encode.encode_result_message())


def risk_result_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill and return all result messages, partitioned by date, overwriting any previous output."""
    recording = Recording(spark, data_dir)
    messages_df = build_all_result_messages(
        recording.archive, recording.risk, recording.store
    )
    return publish(messages_df, output, ["riskDate"])


def _find_new_payloads(events_df: DataFrame, known_digests_df: DataFrame) -> DataFrame:
    """Return one row per distinct payload not in ``known_digests_df``, with its occurrence count in ``copies``.

    Duplicates are combined map-side before the shuffle, and the anti join reuses that shuffle.
    """
    return (
        events_df.groupBy(sha256_digest(F.col("msg_value")).alias("digest"))
        .agg(
            *(F.first(name).alias(name) for name in RISK_EVENT_FIELDS),
            F.count("*").alias("copies"),
        )
        .join(known_digests_df, "digest", "left_anti")
    )

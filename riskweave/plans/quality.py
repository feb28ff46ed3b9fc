"""Data quality checks on the risk and store feeds: malformed, incomplete, conflicting and skewed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import latest_by_log_position
from riskweave.functions.text import from_base64, is_json_object
from riskweave.operators import decode
from riskweave.operators.customers import extract_non_null_birth_years
from riskweave.operators.skew import skew_aware_join
from riskweave.schemas import (
    CUSTOMER_FIELDS,
    MESSAGE_ID_COLUMNS,
    RISK_EVENT_FIELDS,
    STORE_CHANGE_FIELDS,
    Fields,
)
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import stage

HEAVY_HITTER_FRACTION = 0.002

# Maps Spark variant type names to JSON types. Any type not listed here is numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def count_decode_outcomes(store_df: DataFrame) -> DataFrame:
    """Count store messages by key prefix and by the outcome of decoding them into a customer record."""
    decoded_df = decode.parse_first_members(store_df)
    element = decode.first_element()
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in CUSTOMER_FIELDS
    )
    is_object = F.col("key").isNotNull() | is_json_object(decode.payload_text())
    outcome = (
        F.when(
            F.col("zSetEntries").isNull(),
            F.when(is_object, "no_entries").otherwise("not_object"),
        )
        .when(non_null_count == len(CUSTOMER_FIELDS), "complete")
        .when(non_null_count > 0, "partial")
        .when(element.isNull(), "no_element")
        .when(from_base64(element).isNull(), "bad_base64")
        .otherwise("not_customer")
    )
    key_prefix = F.coalesce(F.substring_index(decode.set_name(), ":", 1), F.lit(""))
    return decoded_df.groupBy(
        key_prefix.alias("key_family"), outcome.alias("outcome")
    ).agg(F.count("*").alias("messages"))


def store_decode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decode outcome counts covering every store message."""
    return count_decode_outcomes(Recording(spark, data_dir).store)


def profile_json_fields(risk_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Count every top-level field name and JSON type in events, store messages and first members."""
    member_json = from_base64(decode.first_element())
    return (
        _count_field_types(
            risk_df.withColumn("text", decode.payload_text()), "risk", RISK_EVENT_FIELDS
        )
        .union(
            _count_field_types(
                store_df.withColumn("text", decode.payload_text()),
                "change",
                STORE_CHANGE_FIELDS,
            )
        )
        .union(
            _count_field_types(
                decode.parse_keyed_changes(store_df).withColumn("text", member_json),
                "member",
                CUSTOMER_FIELDS,
            )
        )
    )


def _count_field_types(
    json_df: DataFrame, source: str, declared_fields: Fields
) -> DataFrame:
    objects_df = json_df.select(
        "msg_ts", F.explode(F.array("text")).alias("text")
    ).filter(F.col("text").rlike(r"^\s*\{"))
    fields_df = objects_df.lateralJoin(
        json_df.sparkSession.tvf.variant_explode(
            F.try_parse_json(F.col("text").outer())
        )
    )
    spark_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_types = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return (
        fields_df.groupBy(
            F.lit(source).alias("source"),
            F.col("key").alias("field_name"),
            F.coalesce(json_types[spark_type], F.lit("number")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*declared_fields))
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields that producers send and whether the declared schemas include them."""
    recording = Recording(spark, data_dir)
    return profile_json_fields(recording.risk, recording.store)


def find_entry_list_mismatches(store_df: DataFrame) -> DataFrame:
    """Return messages whose ``zSetEntries`` and its case variant ``zsetEntries`` list different elements."""
    list_fields = {
        "zSetEntries": decode.ELEMENT_LIST_TYPE,
        "zsetEntries": decode.ELEMENT_LIST_TYPE,
    }
    primary = F.col("read.element")
    alternate = F.col("twin.element")
    mismatch_type = (
        F.when(alternate.isNull(), "twin_missing")
        .when(primary.isNull(), "twin_only")
        .otherwise("different")
    )
    return (
        decode.with_json_fields(
            store_df, decode.payload_text(), list_fields, names=["read", "twin"]
        )
        .filter(~primary.eqNullSafe(alternate))
        .select(
            *MESSAGE_ID_COLUMNS,
            mismatch_type.alias("kind"),
            F.array_size(primary).alias("read_entries"),
            F.array_size(alternate).alias("twin_entries"),
        )
    )


def entry_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store messages whose result depends on which of the two entry lists is parsed."""
    return find_entry_list_mismatches(Recording(spark, data_dir).store)


def find_incomplete_records(store_df: DataFrame) -> DataFrame:
    """Return incomplete records with their missing field names and whether the email ever had a complete record."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in CUSTOMER_FIELDS)
    )
    records_df = stage(
        decode.parse_records(store_df).select(
            *MESSAGE_ID_COLUMNS, "email", missing_fields.alias("missing_fields")
        )
    ).rows
    is_complete = F.col("missing_fields") == ""
    complete_df = (
        records_df.filter(is_complete)
        .select("email", F.lit(True).alias("ever_complete"))
        .distinct()
    )
    incomplete_df = skew_aware_join(
        records_df.filter(~is_complete), complete_df, "email", how="left"
    )
    return incomplete_df.select(*records_df.columns, "ever_complete").fillna(
        {"ever_complete": False}
    )


def incomplete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete records that the result feed uses but the birth-year feed drops."""
    return find_incomplete_records(Recording(spark, data_dir).store)


def find_birth_year_conflicts(risk_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return emails with multiple birth years, along with the latest year and the number of affected events."""
    conflicts_df = (
        extract_non_null_birth_years(store_df)
        .groupBy("customer")
        .agg(
            F.sort_array(F.collect_set("birthYear")).alias("birth_years"),
            latest_by_log_position("birthYear").alias("current_year"),
        )
        .filter(F.size("birth_years") > 1)
    )
    event_counts_df = decode.parse_customer_events(risk_df).groupBy("customer").count()
    return conflicts_df.join(event_counts_df, "customer", "left").select(
        F.col("customer").alias("email"),
        "birth_years",
        "current_year",
        F.zeroifnull("count").alias("affected_events"),
    )


def conflicting_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who appear under more than one birth year in the risk graph."""
    recording = Recording(spark, data_dir)
    return find_birth_year_conflicts(recording.risk, recording.store)


def find_heavy_hitters(
    risk_df: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return customers with at least ``min_fraction`` of all events that have a customer. Counts are exact."""
    staged_counts = stage(
        decode.parse_customer_events(risk_df)
        .groupBy("customer")
        .agg(F.count("*").alias("est_events")),
        total=F.sum("est_events"),
    )
    total_events = F.lit(staged_counts.measures["total"]).cast("bigint")
    return staged_counts.rows.filter(
        F.col("est_events") / total_events >= min_fraction
    ).withColumn("total_events", total_events)


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts, often shared ones, with enough events to skew the risk graph."""
    return find_heavy_hitters(Recording(spark, data_dir).risk)

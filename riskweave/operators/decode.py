"""Decode raw messages into events and customer records, for both batch and streaming DataFrames.

Every function preserves its input columns and appends new ones; Spark prunes those a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.numbers import is_finite
from riskweave.functions.text import from_base64, is_json_object
from riskweave.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMER_SET,
    RISK_EVENT_FIELDS,
    STORE_CHANGE_FIELDS,
    Fields,
    to_ddl,
    select_fields,
)

ELEMENT_LIST_TYPE = "array<struct<element: string>>"
KEY_AND_ELEMENT_FIELDS: Fields = {"key": "string", "zSetEntries": ELEMENT_LIST_TYPE}

_JSON_TEXT_COLUMN = "_json_text"
_CORRUPT_RECORD_COLUMN = "_flawed_text"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # The fallback would parse a string such as "123" as a number of days.
    "enableDateTimeParsingFallback": "false",
}


def payload_text() -> Column:
    """Cast the message payload to a string for Spark's JSON functions, which read invalid UTF-8 as U+FFFD."""
    return F.col("msg_value").cast("string")


def with_json_fields(
    df: DataFrame, json_text: Column, fields: Fields, names: Sequence[str] | None = None
) -> DataFrame:
    """Add the fields of a JSON object as columns, aliased to ``names`` if given.

    A missing or mistyped field is null and does not affect the others. If the input is not a well-formed
    JSON object, all fields are null.

    Parsing runs inside a generator to block predicate pushdown. In a projection, the parse expression would
    be inlined into every downstream filter, once per referenced field.
    """
    # The parser throws on plain text, which is far more expensive than checking for a brace first.
    candidate = F.when(F.col(_JSON_TEXT_COLUMN).contains("{"), F.col(_JSON_TEXT_COLUMN))
    parsed = F.from_json(
        candidate, to_ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}), _PARSER_OPTIONS
    )
    # The parser may return fields that precede a syntax error, so revalidate records it flags as corrupt.
    well_formed = F.filter(
        F.array(parsed),
        lambda record: record[_CORRUPT_RECORD_COLUMN].isNull()
        | is_json_object(record[_CORRUPT_RECORD_COLUMN]),
    )
    columns = F.inline_outer(well_formed).alias(
        *(names or fields), _CORRUPT_RECORD_COLUMN
    )
    return (
        df.withColumn(_JSON_TEXT_COLUMN, json_text)
        .select("*", columns)
        .drop(_JSON_TEXT_COLUMN, _CORRUPT_RECORD_COLUMN)
    )


def events(risk_df: DataFrame, *fields: str) -> DataFrame:
    """Parse the given payload fields (all three by default) of every risk message. Fewer fields parse faster."""
    return with_json_fields(
        risk_df, payload_text(), select_fields(RISK_EVENT_FIELDS, *fields)
    )


def parse_customer_events(risk_df: DataFrame, *fields: str) -> DataFrame:
    """Parse ``customer`` and the given additional fields, dropping events with a null customer."""
    return events(risk_df, "customer", *fields).filter(F.col("customer").isNotNull())


def is_valid_reading() -> Column:
    """Return whether an event has a customer, a finite score and a date."""
    return (
        F.col("customer").isNotNull()
        & is_finite(F.col("score"))
        & F.col("riskDate").isNotNull()
    )


def readings(risk_df: DataFrame) -> DataFrame:
    """Return the events that are valid readings."""
    return events(risk_df).filter(is_valid_reading())


def validate_events(risk_df: DataFrame) -> DataFrame:
    """Return every event with its first validation failure in ``reason``, which is null for valid readings."""
    missing_customer_reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~is_json_object(payload_text()), "not_object")
        .otherwise("no_customer")
    )
    reason = (
        F.when(F.col("customer").isNull(), missing_customer_reason)
        .when(F.col("score").isNull(), "no_score")
        .when(~is_finite(F.col("score")), "score_not_finite")
        .when(F.col("riskDate").isNull(), "no_date")
    )
    return events(risk_df).withColumn("reason", reason)


def archive_to_messages(archive_df: DataFrame) -> DataFrame:
    """Add each archive line's text as ``msg_value`` so it can be decoded like a message."""
    return archive_df.withColumn("msg_value", F.col("line_text").cast("binary"))


def parse_changes(
    store_df: DataFrame, fields: Fields = STORE_CHANGE_FIELDS
) -> DataFrame:
    """Parse the envelope fields of store messages, keeping those with a (possibly empty) sorted-set entry list."""
    return with_json_fields(store_df, payload_text(), fields).filter(
        F.col("zSetEntries").isNotNull()
    )


def parse_keyed_changes(store_df: DataFrame) -> DataFrame:
    """Parse only the key and entry elements of each change."""
    return parse_changes(store_df, KEY_AND_ELEMENT_FIELDS)


def set_name() -> Column:
    """Return the base64-decoded key of a store message."""
    return from_base64(F.col("key"))


def first_element() -> Column:
    """Return the base64-encoded member of a change's first entry, or null if the list is empty."""
    return F.get("zSetEntries", 0)["element"]


def with_customer_fields(df: DataFrame, element: Column) -> DataFrame:
    """Add the four customer fields parsed from a base64-encoded member."""
    return with_json_fields(df, from_base64(element), CUSTOMER_FIELDS)


def parse_first_members(store_df: DataFrame) -> DataFrame:
    """Return every store message, including non-changes, with the customer fields of its first entry, if any."""
    return with_customer_fields(
        with_json_fields(store_df, payload_text(), KEY_AND_ELEMENT_FIELDS),
        first_element(),
    )


def parse_customer_members(df: DataFrame, element: Column) -> DataFrame:
    """Parse the customer fields from a base64-encoded member, dropping rows where all of them are null."""
    return with_customer_fields(df, element).dropna(
        how="all", subset=list(CUSTOMER_FIELDS)
    )


def parse_records(store_df: DataFrame) -> DataFrame:
    """Parse the customer record in the first entry of each change, regardless of which set it was saved to."""
    return parse_customer_members(parse_keyed_changes(store_df), first_element())


def parse_records_with_email(store_df: DataFrame) -> DataFrame:
    """Return the records that have an email and can therefore be joined to events."""
    return parse_records(store_df).filter(F.col("email").isNotNull())


def parse_customer_saves(store_df: DataFrame) -> DataFrame:
    """Return the records that have an email and were saved to the customer set."""
    saves_df = parse_keyed_changes(store_df).filter(set_name() == CUSTOMER_SET)
    return with_customer_fields(saves_df, first_element()).filter(
        F.col("email").isNotNull()
    )


def union_topics(risk_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Union the messages of both topics, tagging each with its ``source``."""
    return risk_df.withColumn("source", F.lit("risk_topic")).unionByName(
        store_df.withColumn("source", F.lit("store_topic"))
    )

"""Tables for each decoding step from raw message to customer record, for inspection and ad-hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import from_base64
from riskweave.operators import decode
from riskweave.operators.customers import birth_year
from riskweave.schemas import (
    CUSTOMER_FIELDS,
    MESSAGE_ID_COLUMNS,
    RISK_EVENT_FIELDS,
    STORE_CHANGE_FIELDS,
)
from riskweave.sources.recording import Recording


def register_risk_view(risk: DataFrame) -> None:
    """Register all events as the ``CustomerRisk`` temp view. Accepts a batch or streaming DataFrame."""
    decode.events(risk).select(
        *MESSAGE_ID_COLUMNS, *RISK_EVENT_FIELDS
    ).createOrReplaceTempView("CustomerRisk")


def register_store_views(store: DataFrame) -> None:
    """Register the temp views ``SortedSetChanges`` (all changes) and ``CustomerRecords`` (their first members)."""
    decode_envelopes(store).createOrReplaceTempView("SortedSetChanges")
    decode_first_entry_customers(store).createOrReplaceTempView("CustomerRecords")


def customer_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all events and their dates from the ``CustomerRisk`` view."""
    register_risk_view(Recording(spark, data_dir).risk)
    return spark.sql(
        "SELECT e.partition_id, e.msg_offset, e.customer, e.score, e.riskDate FROM CustomerRisk AS e"
    )


def sorted_set_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, entries and entries the feeds skip in ``SortedSetChanges``, per key and ``existType``."""
    register_store_views(Recording(spark, data_dir).store)
    return spark.sql("""
        SELECT key, existType, count(*) AS changes, sum(size(zSetEntries)) AS entries,
            sum(greatest(size(zSetEntries) - 1, 0)) AS unread_entries,
            count_if(get(zSetEntries, 0).element IS NULL) AS without_element
        FROM SortedSetChanges
        GROUP BY key, existType
        """)


def decode_event_scores(risk: DataFrame) -> DataFrame:
    """Decode the customer and score of each risk message. Both are null for malformed payloads."""
    return decode.events(risk, "customer", "score").select("customer", "score")


def decode_envelopes(store: DataFrame) -> DataFrame:
    """Parse each change into its flags and entries, leaving the entries encoded."""
    return decode.parse_changes(store).select(*MESSAGE_ID_COLUMNS, *STORE_CHANGE_FIELDS)


def sorted_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store messages that change a sorted set."""
    return decode_envelopes(Recording(spark, data_dir).store)


def decode_first_entries(store: DataFrame) -> DataFrame:
    """Decode each change's set name and first member to text. Invalid base64 decodes to null."""
    return decode.parse_keyed_changes(store).select(
        *MESSAGE_ID_COLUMNS,
        decode.set_name().alias("set_name"),
        decode.first_element().alias("encodedCustomer"),
        from_base64(decode.first_element()).alias("customer_json"),
    )


def first_entry_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded payload of each change's first entry."""
    return decode_first_entries(Recording(spark, data_dir).store)


def decode_first_entry_customers(store: DataFrame) -> DataFrame:
    """Parse each change's first member as a customer record. All customer fields are null if it is not one."""
    members = decode.with_customer_fields(
        decode.parse_keyed_changes(store), decode.first_element()
    )
    return members.select(*MESSAGE_ID_COLUMNS, *CUSTOMER_FIELDS)


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer fields of every change, without filtering nulls."""
    return decode_first_entry_customers(Recording(spark, data_dir).store)


def decode_record_birth_years(store: DataFrame) -> DataFrame:
    """Decode the email and birth year of each record. Either may be null, and repeated saves are not deduplicated."""
    return decode.parse_records(store).select("email", birth_year())


def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer side of the join: email and birth year."""
    return decode_record_birth_years(Recording(spark, data_dir).store)


def decode_complete_birth_years(store: DataFrame) -> DataFrame:
    """Decode the email and birth year (as a four-digit string) of each record with no null customer fields."""
    complete_records = decode.parse_records(store).dropna(subset=list(CUSTOMER_FIELDS))
    return complete_records.select(
        "email", F.format_string("%04d", F.year("birthDay")).alias("birthYear")
    )


def decode_all_entry_customers(store: DataFrame) -> DataFrame:
    """Decode the customer in every entry of each change, with the entry's zero-based index."""
    entries = decode.parse_keyed_changes(store).select(
        *MESSAGE_ID_COLUMNS,
        F.posexplode("zSetEntries.element").alias("entry_no", "element"),
    )
    return decode.parse_customer_members(entries, F.col("element")).drop("element")


def all_entry_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers in the changes, including those missed by reading only the first entry."""
    return decode_all_entry_customers(Recording(spark, data_dir).store)

"""Extract customer attributes from the store and the export. Emails are aliased to ``customer`` to match events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.numbers import floor_to
from riskweave.functions.ordering import latest_by_log_position
from riskweave.operators import decode
from riskweave.schemas import LOG_ORDER


def birth_year() -> Column:
    """Return the year of ``birthDay`` as ``birthYear``."""
    return F.year("birthDay").alias("birthYear")


def birth_decade() -> Column:
    """Return the decade of ``birthYear`` as ``birth_decade``."""
    return floor_to(F.col("birthYear"), 10).alias("birth_decade")


def extract_birth_years(store_df: DataFrame) -> DataFrame:
    """Return the log position, ``customer`` and nullable ``birthYear`` of every record with an email."""
    return decode.parse_records_with_email(store_df).select(
        *LOG_ORDER, F.col("email").alias("customer"), birth_year()
    )


def extract_non_null_birth_years(store_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_birth_years` with a non-null ``birthYear``."""
    return extract_birth_years(store_df).filter(F.col("birthYear").isNotNull())


def get_latest_birth_years(store_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``birthYear`` for each customer."""
    return (
        extract_non_null_birth_years(store_df)
        .groupBy("customer")
        .agg(latest_by_log_position("birthYear").alias("birthYear"))
    )


def get_known_customers(store_df: DataFrame) -> DataFrame:
    """Return the distinct customer emails in the store."""
    return extract_birth_years(store_df).select("customer").distinct()


def get_latest_export_records(export_df: DataFrame) -> DataFrame:
    """Return the latest export row for each email, with columns renamed to match the store record schema."""
    details = F.struct(
        F.col("customer_name").alias("customerName"),
        "phone",
        F.col("birth_day").alias("birthDay"),
    )
    return (
        export_df.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max_by(details, "member_id").alias("details"))
        .select("email", "details.*")
    )


def get_exported_birth_years(export_df: DataFrame) -> DataFrame:
    """Return one nullable ``birthYear`` for each customer in the export."""
    return get_latest_export_records(export_df).select(
        F.col("email").alias("customer"), birth_year()
    )

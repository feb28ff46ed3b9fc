"""Serialize the messages that the jobs publish."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.numbers import is_finite, format_shortest_scientific
from riskweave.functions.text import compact_json, to_base64
from riskweave.schemas import CUSTOMER_FIELDS, CUSTOMER_SET


def encode_result_message() -> list[Column]:
    """Build the ``key`` and ``value`` columns of the risk graph message for a joined event."""
    value = compact_json(
        "customer", "score", F.col("customer").alias("email"), "birthYear"
    )
    score = F.col("score")
    has_exponent = (
        is_finite(score)
        & (score != 0)
        & ((F.abs(score) < 1e-3) | (F.abs(score) >= 1e7))
    )
    # Quotes inside JSON strings are escaped, so the pattern can only match the score field.
    reformatted_value = F.regexp_replace(
        value, F.lit('(?<=,"score":)[^,]+'), format_shortest_scientific(score)
    )
    return [
        F.col("customer").alias("key"),
        F.when(has_exponent, reformatted_value).otherwise(value).alias("value"),
    ]


def encode_customer_change() -> Column:
    """Build the change payload that the store emits when this row's customer is saved."""
    member = compact_json(
        *(F.col(name).cast("string").alias(name) for name in CUSTOMER_FIELDS)
    )
    entry = F.struct(to_base64(member).alias("element"), F.lit(0.0).alias("score"))
    return compact_json(
        to_base64(F.lit(CUSTOMER_SET)).alias("key"),
        F.lit("NONE").alias("existType"),
        F.lit(False).alias("ch"),
        F.lit(False).alias("incr"),
        F.array(entry).alias("zSetEntries"),
    )

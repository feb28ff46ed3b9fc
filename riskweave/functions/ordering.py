"""Expressions for selecting the latest value in log order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.schemas import LOG_ORDER


def latest_by_log_position(value: Column | str) -> Column:
    """Aggregate function: return the value of the group's latest message. Unlike a window, it combines map-side."""
    return F.max_by(value, F.struct(*LOG_ORDER))


def with_log_position(value: Column) -> Column:
    """Return a struct of the message's log position and ``value``, or null if the value is null.

    The greatest struct holds the latest value. The structs can therefore be stored and merged with ``max``
    idempotently and in any order, and a late-arriving message never overwrites a newer one.
    """
    return F.when(value.isNotNull(), F.struct(*LOG_ORDER, value.alias("value")))


def positioned_value_type(value_type: str) -> str:
    """Return the DDL type string of :func:`with_log_position` for the given value type."""
    return f"struct<msg_ts: timestamp, partition_id: bigint, msg_offset: bigint, value: {value_type}>"

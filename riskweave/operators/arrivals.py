"""Derive the broker arrival time of each message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators import decode
from riskweave.operators.timeline import Timeline
from riskweave.schemas import LOG_ORDER, MESSAGE_ID_COLUMNS
from riskweave.sources.recording import Recording


def with_arrival_time(messages: DataFrame, arrival_log: DataFrame) -> DataFrame:
    """Add ``is_logged`` and ``arrival``: the broker's logged timestamp, falling back to the producer timestamp."""
    first_arrivals = arrival_log.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.min("arrived_ts").alias("arrival")
    )
    arrival_columns = {
        "is_logged": F.col("arrival").isNotNull(),
        "arrival": F.coalesce("arrival", "msg_ts"),
    }
    return messages.join(first_arrivals, list(MESSAGE_ID_COLUMNS), "left").withColumns(
        arrival_columns
    )


def get_arrival_order(recording: Recording) -> DataFrame:
    """Return the ``source``, log position and ``arrival`` of every message in both topics.

    A message missing from the arrival log uses its producer timestamp, clamped so that it does not precede earlier
    offsets in its partition. With no arrival log, the topics are therefore replayed in offset order.
    """
    topic_dfs = (
        with_arrival_time(*pair)
        for pair in zip(recording.positions, recording.arrival_logs, strict=True)
    )
    timeline = Timeline.of(
        decode.union_topics(*topic_dfs), ["source", "partition_id"], ["msg_offset"]
    )
    arrival = F.when(F.col("is_logged"), F.col("arrival")).otherwise(
        F.greatest("arrival", "ahead")
    )
    running_max_df = timeline.with_max_before(ahead=F.col("arrival")).rows
    return running_max_df.select("source", *LOG_ORDER, arrival.alias("arrival"))

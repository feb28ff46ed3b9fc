"""Message arrival analysis: offset gaps, late data, resends and streaming join state size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.dates import fixed_interval, utc_date
from riskweave.functions.text import sha256_digest
from riskweave.operators import decode
from riskweave.operators.arrivals import get_arrival_order
from riskweave.operators.skew import skew_aware_join
from riskweave.operators.timeline import Timeline
from riskweave.schemas import LOG_ORDER, MESSAGE_ID_COLUMNS
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import stage
from riskweave.streaming.job import (
    DEFAULT_LATENESS,
    WATERMARK_MARGIN,
    get_default_salt_buckets,
)
from riskweave.streaming.joins import TimeBoundedJoin

LATENESS_LIMITS = tuple(
    timedelta(minutes=minutes) for minutes in (0, 1, 10, 60, 360, 1_440, 4_320, 14_400)
)
# Uncompressed size of a join state row, excluding the email, which is stored in both the key and the value.
STATE_ROW_BYTES = 96

_MICROS_PER_HOUR = 3_600_000_000
_SOURCES = ("risk_topic", "store_topic")


def audit_offsets(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Summarise missing offsets and out-of-order timestamps for each recorded partition."""
    gap_size = F.zeroifnull(F.col("msg_offset") - F.col("previous_offset") - 1)
    by_partition = _with_offset_lag(risk, store).groupBy("source", "partition_id")
    return by_partition.agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        F.count_if(gap_size > 0).alias("gaps"),
        F.count_if(F.col("micros_behind") > 0).alias("behind"),
        F.expr("max(micros_behind) div 1000").alias("max_behind_ms"),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the topics are complete and how long jobs must wait for late messages."""
    return audit_offsets(*Recording(spark, data_dir).positions)


def count_late_messages_by_limit(
    arrivals: DataFrame, limits: Sequence[timedelta] = LATENESS_LIMITS
) -> DataFrame:
    """Count the messages from :func:`get_arrival_order` that arrive behind the watermark, per topic and limit.

    A topic's watermark tracks the maximum timestamp across its partitions. Simultaneous arrivals are ordered by
    partition and offset. A job that processes each message on arrival drops exactly these; larger batches drop fewer.
    """
    with_max_ts = (
        Timeline.of(arrivals, ["source"], ["arrival", *MESSAGE_ID_COLUMNS])
        .with_max_before(newest=F.col("msg_ts"))
        .rows
    )
    late_counts = F.array(
        *(
            F.count_if(F.col("msg_ts") <= _watermark(F.col("newest"), limit))
            for limit in limits
        )
    )
    limit_seconds = [int(limit.total_seconds()) for limit in limits]
    return (
        with_max_ts.groupBy("source")
        .agg(
            F.count("*").alias("messages"),
            F.map_from_arrays(F.lit(limit_seconds), late_counts).alias("late"),
        )
        .select(
            "source",
            F.explode("late").alias("limit_seconds", "late_messages"),
            "messages",
        )
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
    )


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a streaming job's worst-case message loss for lateness limits up to ten days, to help choose one."""
    return count_late_messages_by_limit(get_arrival_order(Recording(spark, data_dir)))


def find_late_messages(
    arrivals: DataFrame, lateness: timedelta, trigger_interval: timedelta
) -> DataFrame:
    """Return the messages from :func:`get_arrival_order` that a job reading both topics would drop as late.

    The job processes all available messages once per ``trigger_interval``. Each row includes the job's ``watermark``.
    """
    batch_id = F.floor(
        F.unix_micros("arrival") / max(trigger_interval // timedelta(microseconds=1), 1)
    )
    arrivals = stage(arrivals.withColumn("batch", batch_id)).rows
    batches = Timeline.of(
        arrivals.groupBy(F.lit("").alias("job"), "batch").agg(*_max_time_aggregates()),
        ["job"],
        ["batch"],
    )
    prior_max_times = batches.with_max_before(
        **{f"seen_{source}": F.col(source) for source in _SOURCES}
    ).rows
    watermark = _global_watermark(
        [F.col(f"seen_{source}") for source in _SOURCES], lateness
    ).alias("watermark")
    with_watermark = skew_aware_join(
        arrivals,
        prior_max_times.select("batch", watermark),
        "batch",
        row_id=MESSAGE_ID_COLUMNS,
    )
    return with_watermark.filter(F.col("msg_ts") <= F.col("watermark")).drop("batch")


def _max_time_aggregates() -> list[Column]:
    """Return aggregate expressions for each topic's maximum timestamp, aliased to the topic name."""
    return [
        F.max(F.when(F.col("source") == source, F.col("msg_ts"))).alias(source)
        for source in _SOURCES
    ]


def _watermark(max_ts: Column, lateness: timedelta) -> Column:
    """Compute the watermark for ``max_ts``, truncating to milliseconds as Spark does."""
    return F.timestamp_millis(F.unix_millis(max_ts)) - fixed_interval(
        lateness + WATERMARK_MARGIN
    )


def _global_watermark(max_timestamps: Sequence[Column], lateness: timedelta) -> Column:
    """Return the minimum of the two topics' watermarks, or null until both have received a message."""
    risk_ts, store_ts = max_timestamps
    return _watermark(
        F.when(risk_ts <= store_ts, risk_ts).when(store_ts < risk_ts, store_ts),
        lateness,
    )


def _with_offset_lag(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Add each message's ``previous_offset`` and ``micros_behind``, its lag behind the partition's prior max timestamp."""
    positions = decode.union_topics(risk, store).select("source", *LOG_ORDER)
    timeline = Timeline.of_stored(positions, ["source", "partition_id"], ["msg_offset"])
    with_previous = timeline.with_max_before(
        previous_offset=F.col("msg_offset"), newest_ts=F.col("msg_ts")
    ).rows
    return with_previous.withColumn(
        "micros_behind",
        F.greatest(F.unix_micros("newest_ts") - F.unix_micros("msg_ts"), F.lit(0)),
    )


def compute_send_delays(risk: DataFrame) -> DataFrame:
    """Count events by send date and days since measurement, with the cumulative share within each send date."""
    sent_date = utc_date("msg_ts")
    counts = (
        decode.events(risk, "riskDate")
        .filter(F.col("riskDate").isNotNull())
        .groupBy(
            sent_date.alias("sent_date"),
            F.datediff(sent_date, "riskDate").alias("delay_days"),
        )
        .agg(F.count("*").alias("events"))
    )
    day_window = Window.partitionBy("sent_date")
    cumulative_share = F.sum("events").over(day_window.orderBy("delay_days")) / F.sum(
        "events"
    ).over(day_window)
    return counts.withColumn("cumulative_share", cumulative_share)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long it takes for a day's data to be complete."""
    return compute_send_delays(Recording(spark, data_dir).risk)


def compute_resend_gaps(risk: DataFrame) -> DataFrame:
    """Count duplicated payloads that have a customer, by hours between the first and last copy (rounded up)."""
    sent_micros = F.unix_micros("msg_ts")
    return (
        decode.parse_customer_events(risk)
        .groupBy(sha256_digest(F.col("msg_value")))
        .agg(
            F.ceil((F.max(sent_micros) - F.min(sent_micros)) / _MICROS_PER_HOUR).alias(
                "gap_hours"
            ),
            (F.count("*") - 1).alias("resends"),
        )
        .filter(F.col("resends") > 0)
        .groupBy("gap_hours")
        .agg(F.count("*").alias("payloads"), F.sum("resends").alias("resends"))
    )


def resend_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long a risk topic consumer must retain payloads to deduplicate resends."""
    return compute_resend_gaps(Recording(spark, data_dir).risk)


def estimate_daily_join_state(
    risk: DataFrame, store: DataFrame, lateness: timedelta, event_shares: int
) -> DataFrame:
    """Estimate end-of-day join state per topic and send date, along with the number of messages that ``arrived``.

    ``held_for_ever`` counts the state rows of the result feed's unbounded join and ``held_in_range`` those of the
    time-bounded join, assuming both started on empty topics. Each record is replicated to all ``event_shares`` salt
    buckets. Byte sizes are estimates, before compression.
    """
    day = utc_date("msg_ts").alias("day")
    is_risk = F.col("source") == "risk_topic"
    events = decode.parse_customer_events(risk).select(
        "msg_ts", F.col("customer").alias("email")
    )
    state_rows = F.when(is_risk, 1).otherwise(event_shares).cast("long")
    state_bytes = state_rows * (STATE_ROW_BYTES + 2 * F.octet_length("email"))
    join_inputs = decode.union_topics(
        events, decode.parse_records_with_email(store).select(*events.columns)
    )
    join_inputs = stage(
        join_inputs.select(
            "source",
            day,
            "msg_ts",
            state_rows.alias("rows"),
            state_bytes.alias("bytes"),
        )
    ).rows
    size_aggregates = [F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")]
    daily_totals = stage(
        join_inputs.groupBy("source", "day").agg(
            F.count("*").alias("arrived"), *size_aggregates
        )
    ).rows

    # One eviction cutoff per topic and calendar day (two rows a day): the oldest timestamp the bounded join retains.
    daily_max_times = (
        decode.union_topics(risk, store)
        .groupBy(day.alias("sent_date"))
        .agg(*_max_time_aggregates())
    )
    running_window = Window.partitionBy("source").orderBy("sent_date")
    watermark = _global_watermark(
        [F.max(source).over(running_window) for source in _SOURCES], lateness
    )
    look_ahead = fixed_interval(TimeBoundedJoin.look_ahead)
    look_back = fixed_interval(TimeBoundedJoin.look_back)
    cutoff_ts = F.when(is_risk, watermark - look_ahead).otherwise(watermark - look_back)
    cutoffs = daily_max_times.withColumn("source", F.explode(F.lit(list(_SOURCES))))
    cutoffs = stage(
        cutoffs.select("source", "sent_date", cutoff_ts.alias("oldest"))
    ).rows

    is_fully_retained = (F.col("day") <= F.col("sent_date")) & ~(
        F.col("day") <= utc_date("oldest")
    ).eqNullSafe(True)
    retained_days = daily_totals.join(F.broadcast(cutoffs), "source").filter(
        is_fully_retained
    )
    cutoff_day_rows = join_inputs.join(
        F.broadcast(cutoffs.withColumn("day", utc_date("oldest"))), ["source", "day"]
    )
    bounded_state = (
        retained_days.unionByName(
            cutoff_day_rows.filter(F.col("msg_ts") >= F.col("oldest")),
            allowMissingColumns=True,
        )
        .groupBy("source", "sent_date")
        .agg(
            F.sum("rows").alias("held_in_range"), F.sum("bytes").alias("bytes_in_range")
        )
    )
    return (
        cutoffs.join(
            daily_totals.withColumnRenamed("day", "sent_date"),
            ["source", "sent_date"],
            "left",
        )
        .join(bounded_state, ["source", "sent_date"], "left")
        .withColumns(
            {
                "held_for_ever": F.sum("rows").over(running_window),
                "bytes_for_ever": F.sum("bytes").over(running_window),
            }
        )
        .select(
            "source",
            "sent_date",
            "arrived",
            "held_for_ever",
            "held_in_range",
            "bytes_for_ever",
            "bytes_in_range",
        )
        .fillna(0)
    )


def join_state_growth(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = DEFAULT_LATENESS,
    event_shares: int | None = None,
) -> DataFrame:
    """Report the state growth of the streaming joins, for executor sizing."""
    recording = Recording(spark, data_dir)
    return estimate_daily_join_state(
        recording.risk,
        recording.store,
        lateness,
        event_shares or get_default_salt_buckets(spark),
    )

"""Idempotent batch jobs that maintain the stored risk event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.dates import month_start, utc_date
from riskweave.functions.ordering import latest_by_log_position
from riskweave.operators import decode
from riskweave.operators.skew import skew_aware_join
from riskweave.schemas import (
    CUSTOMER_SET,
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    RISK_EVENT_FIELDS,
    to_ddl,
)
from riskweave.sources.recording import Recording
from riskweave.storage.loaded import LoadedMessageIndex, build_message_bitmaps
from riskweave.storage.table import HashPartitioning, ValuePartitioning, Table
from riskweave.storage.workspace import allocate_temp_folder, scratch, stage

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

_DAILY_TOTALS_SCHEMA = (
    "riskDate date, readings bigint, mean_score double, min_score float, max_score float, loads int, last_load date, "
    "late_readings bigint, score_sum double, months array<date>"
)


def open_daily_totals_table(spark: SparkSession, path: str) -> Table:
    """Open the score totals table, partitioned by ``riskDate``. ``months`` lists the loads merged into each row."""
    return Table(spark, path, _DAILY_TOTALS_SCHEMA, ValuePartitioning("riskDate"))


def load_monthly_increments(totals: Table, risk_df: DataFrame) -> None:
    """Merge new readings into the daily totals, one month of message timestamps at a time, oldest first.

    Messages are identified by partition and offset, so each is counted once even if recordings overlap.
    """
    sent_date = utc_date("msg_ts")
    loaded_index = LoadedMessageIndex(totals)
    with scratch(totals.spark):
        new_messages_df = loaded_index.unseen(risk_df).withColumn(
            "month", month_start(sent_date)
        )
        increments_df = stage(
            decode.readings(new_messages_df)
            .groupBy("riskDate", "month")
            .agg(
                F.count("*").alias("readings"),
                F.sum("score").alias("score_sum"),
                F.min("score").alias("min_score"),
                F.max("score").alias("max_score"),
                F.count_if(sent_date > F.col("riskDate")).alias("late_readings"),
            )
        ).rows
        bitmaps_df = stage(build_message_bitmaps(new_messages_df, "month")).rows
        for (month,) in sorted(increments_df.select("month").distinct().collect()):
            month_df = increments_df.filter(F.col("month") == month).withColumn(
                "months", F.array("month")
            )
            totals.merge(
                month_df,
                _aggregate_totals,
                notes=loaded_index.notes_with(
                    bitmaps_df.filter(F.col("month") == month)
                ),
            )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    months = F.array_distinct(F.flatten(F.collect_list("months")))
    return totals.groupBy("riskDate").agg(
        *(
            F.sum(name).alias(name)
            for name in ("readings", "late_readings", "score_sum")
        ),
        (F.sum("score_sum") / F.sum("readings")).alias("mean_score"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        F.size(months).alias("loads"),
        F.array_max(months).alias("last_load"),
        months.alias("months"),
    )


def daily_score_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the daily totals, restating dates affected by late-arriving readings."""
    totals = open_daily_totals_table(
        spark, output or allocate_temp_folder(spark, "daily-totals")
    )
    load_monthly_increments(totals, Recording(spark, data_dir).risk)
    totals.tidy()
    return totals.read().drop("score_sum", "months")


def compute_daily_activity(risk_df: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of customers for each send date."""
    # The sketch ignores empty strings, so hash first to count the empty email too.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), SKETCH_PRECISION)
    by_day = decode.parse_customer_events(risk_df).groupBy(
        utc_date("msg_ts").alias("sent_date")
    )
    return by_day.agg(F.count("*").alias("events"), sketch.alias("customers"))


def estimate_active_customers(
    activity_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct customers per day and over the trailing ``window_days``, using only the daily sketches."""
    is_same_day = F.col("days_on") == 0
    return (
        activity_df.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("sent_date", "days_on").alias("sent_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("customers"))).alias(
                "day_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("week_customers"),
        )
        .filter(F.col("events").isNotNull())
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new messages into the stored daily summaries and return active customer estimates for all days."""
    activity_table = Table(
        spark,
        output or allocate_temp_folder(spark, "activity"),
        "sent_date date, events bigint, customers binary",
    )
    loaded_index = LoadedMessageIndex(activity_table)
    with scratch(spark):
        new_messages_df = loaded_index.unseen(Recording(spark, data_dir).risk)
        by_day = (
            activity_table.read()
            .union(compute_daily_activity(new_messages_df))
            .groupBy("sent_date")
        )
        summaries_df = by_day.agg(
            F.sum("events").alias("events"),
            F.hll_union_agg("customers").alias("customers"),
        )
        activity_table.replace(
            summaries_df,
            notes=loaded_index.notes_with(build_message_bitmaps(new_messages_df)),
        )
    activity_table.tidy()
    return estimate_active_customers(activity_table.read())


def open_events_table(spark: SparkSession, path: str) -> Table:
    """Open the table of all parsed events, bucketed by customer to limit how much a purge rewrites."""
    schema = f"partition_id bigint, msg_offset bigint, msg_ts timestamp, {to_ddl(RISK_EVENT_FIELDS)}"
    return Table(spark, path, schema, HashPartitioning("customer"))


def get_removed_customers(store_df: DataFrame) -> DataFrame:
    """Return each ``customer`` whose latest store change is a removal, with its ``removed_at`` timestamp."""
    fields = {**decode.KEY_AND_ELEMENT_FIELDS, "members": "array<string>"}
    is_removal = F.col("zSetEntries").isNull()
    elements = F.when(~is_removal, F.array(decode.first_element())).when(
        decode.set_name() == CUSTOMER_SET, F.col("members")
    )
    changes_df = decode.with_json_fields(
        store_df, decode.payload_text(), fields
    ).select(
        *LOG_ORDER, is_removal.alias("is_removal"), F.explode(elements).alias("element")
    )
    return (
        decode.with_customer_fields(changes_df, F.col("element"))
        .filter(F.col("email").isNotNull())
        .groupBy(F.col("email").alias("customer"))
        .agg(
            F.max("msg_ts").alias("removed_at"),
            latest_by_log_position("is_removal").alias("is_gone"),
        )
        .filter("is_gone")
        .drop("is_gone")
    )


def purge_customers(events_table: Table, customers_df: DataFrame) -> DataFrame:
    """Delete the given customers' events and return each customer with a ``deleted_events`` count.

    ``customers_df`` must have one row per customer. Only buckets containing matching events are rewritten.
    Their old files are deleted if this run wrote them. Files from earlier runs are marked as superseded and
    hidden from readers, but remain in storage until they are erased; see
    :meth:`~riskweave.storage.table.Table.superseded_folders`.
    """
    staged_customers = stage(customers_df)
    to_delete_df = skew_aware_join(
        events_table.read(),
        staged_customers,
        "customer",
        how="left_semi",
        row_id=MESSAGE_ID_COLUMNS,
    )
    staged_counts = stage(
        to_delete_df.groupBy("customer").agg(F.count("*").alias("deleted_events")),
        buckets=F.collect_set(events_table.partition_name()),
    )
    if buckets := staged_counts.measures["buckets"]:
        with scratch(events_table.spark):
            retained_df = skew_aware_join(
                events_table.read(buckets),
                staged_customers,
                "customer",
                how="left_anti",
                row_id=MESSAGE_ID_COLUMNS,
            )
            events_table.rewrite(
                buckets, retained_df, shuffle=not staged_customers.fits_broadcast
            )
    events_table.tidy()
    return staged_customers.rows.join(staged_counts.rows, "customer", "left").fillna(
        {"deleted_events": 0}
    )


def removed_customer_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new events, purge removed customers and return the deletion counts.

    Purged events stay marked as loaded, so later runs do not re-ingest them.
    """
    recording = Recording(spark, data_dir)
    events_table = open_events_table(
        spark, output or allocate_temp_folder(spark, "events")
    )
    loaded_index = LoadedMessageIndex(events_table)
    with scratch(spark):
        new_messages_df = loaded_index.unseen(recording.risk)
        events_table.append(
            decode.events(new_messages_df),
            notes=loaded_index.notes_with(build_message_bitmaps(new_messages_df)),
        )
    return purge_customers(
        events_table, get_removed_customers(recording.store)
    ).withColumnRenamed("customer", "email")

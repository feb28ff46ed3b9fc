"""Streaming jobs that need event-time ordering of out-of-order messages.

Spark buffers messages in event-time windows and emits each window once the watermark has passed it. Each
micro-batch is therefore later in event time than all previous ones, and is processed incrementally from a small
persisted state per customer.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.dates import fixed_interval
from riskweave.functions.ordering import positioned_value_type, with_log_position
from riskweave.operators import decode
from riskweave.operators.skew import skew_aware_join
from riskweave.operators.timeline import SEGMENT_COLUMN, Timeline
from riskweave.schemas import LOG_ORDER, MESSAGE_ID_COLUMNS
from riskweave.storage.merged import MergeOnReadTable
from riskweave.storage.table import Load
from riskweave.storage.workspace import stage
from riskweave.streaming.job import Inputs, BatchTransformJob, TableJob
from riskweave.streaming.sinks import Sink

WINDOW_DURATION = "1 hour"
# Limits each state row to messages from 2^12 offsets of one partition, even for a hot key.
OFFSET_BITS = 12

_SENDER_SCHEMA = "partition_id bigint, msg_offset bigint, customer string"


def emit_on_window_close(
    df: DataFrame, key_cols: Sequence[str] = ("customer",)
) -> DataFrame:
    """Buffer each row until its event-time window closes. The stream must have a watermark on ``msg_ts``."""
    key_cols = [*key_cols, "partition_id"]
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(
        F.window("msg_ts", WINDOW_DURATION),
        *key_cols,
        F.shiftright("msg_offset", OFFSET_BITS),
    )
    return grouped.agg(F.collect_list(F.struct(*value_cols)).alias("held")).select(
        *key_cols, F.inline("held")
    )


class DeclineAlerts(BatchTransformJob):
    """Emits one alert per run of declining scores, on the third consecutive decline."""

    name = "stream_decline_alerts"
    columns = f"{_SENDER_SCHEMA}, msg_ts timestamp, from_score float, score float"
    holds_back = True
    falls = 3

    def __init__(
        self, spark: SparkSession, inputs: Inputs, folder: str, sink: Sink | None = None
    ):
        super().__init__(spark, inputs, folder, sink)
        reading_schema = f"{_SENDER_SCHEMA}, msg_ts timestamp, score float"
        self.recent = MergeOnReadTable(
            spark, f"{folder}/recent", reading_schema, "customer", self._most_recent
        )

    def build(self) -> DataFrame:
        return emit_on_window_close(
            decode.readings(self.on_time(self.risk)).select(
                *LOG_ORDER, "customer", "score"
            )
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        staged = stage(batch_df)
        if staged.count and not self.recent.has_loaded(load_id):
            flagged_df = stage(
                self._judged(staged.rows).filter(F.col("is_alert") | F.col("is_recent"))
            ).rows
            # Write alerts first: they are computed from the recent readings as they were before this batch.
            self.deliver(flagged_df.filter("is_alert"), load_id)
            self.recent.add(flagged_df.filter("is_recent"), load_id)

    def _judged(self, readings: DataFrame) -> DataFrame:
        """Flag the readings that trigger an alert and those that may be among their customer's most recent."""
        new_df = readings.withColumn("is_new", F.lit(True))
        combined_df = self.recent.read_for(readings).unionByName(
            new_df, allowMissingColumns=True
        )
        timeline = Timeline.of(combined_df, ["customer"], LOG_ORDER)
        lookback = self.falls + 1
        scores = [F.col("score"), *(F.col("previous")[n] for n in range(lookback))]
        *run_declines, prior_decline = (
            later < earlier for later, earlier in pairwise(scores)
        )
        derived_cols = {
            "is_alert": reduce(and_, run_declines) & ~prior_decline.eqNullSafe(True),
            "from_score": scores[self.falls],
            "is_recent": F.lead("score", lookback).over(timeline.window).isNull(),
        }
        return (
            timeline.with_previous("previous", F.col("score"), lookback)
            .rows.withColumns(derived_cols)
            .filter("is_new")
        )

    def _most_recent(self, readings: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy("customer").orderBy(*map(F.desc, LOG_ORDER))
        )
        return (
            readings.withColumn("place", row_num)
            .filter(F.col("place") <= self.falls + 1)
            .drop("place")
        )


def stream_decline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that mark a customer's third consecutive score decline."""
    return DeclineAlerts.replay(spark, data_dir)


class SmoothedScores(TableJob):
    """Maintains each customer's exponentially smoothed score.

    A segment of ``n`` readings maps a smoothed level ``x`` to ``retained ** n * x + added``. Segments can
    therefore be aggregated independently and then merged in order, with the stored row as one more segment.
    """

    name = "stream_smoothed_score"
    holds_back = True
    retained = 0.8

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        segment_schema = f"customer string, first {positioned_value_type('float')}, readings bigint, added double, last_ts timestamp"
        self.levels = MergeOnReadTable(
            spark, f"{folder}/levels", segment_schema, "customer", self._chain
        )

    def build(self) -> DataFrame:
        return emit_on_window_close(
            decode.readings(self.on_time(self.risk)).select(
                *LOG_ORDER, "customer", "score"
            )
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        staged = stage(batch_df)
        if staged.count:
            self.levels.add(self._stretches(staged.rows), load_id)

    def result(self) -> DataFrame:
        # Seeding the level with the first score is correct because applying that reading leaves it unchanged.
        smoothed_score = F.pow(self.retained, "readings") * F.col(
            "first.value"
        ) + F.col("added")
        return self.levels.read().select(
            "customer", "readings", smoothed_score.alias("smoothed_score"), "last_ts"
        )

    def _stretches(self, readings: DataFrame) -> DataFrame:
        timeline = Timeline.of_stored(readings, ["customer"], LOG_ORDER)
        weight = (1 - self.retained) * F.pow(
            self.retained, timeline.place_from_end() - 1
        )
        return (
            timeline.rows.withColumn("added", weight * F.col("score"))
            .groupBy("customer", SEGMENT_COLUMN)
            .agg(
                F.min(with_log_position(F.col("score"))).alias("first"),
                F.count("*").alias("readings"),
                F.sum("added").alias("added"),
                F.max("msg_ts").alias("last_ts"),
            )
            .drop(SEGMENT_COLUMN)
        )

    def _chain(self, segments: DataFrame) -> DataFrame:
        newest_first = (
            Window.partitionBy("customer")
            .orderBy(F.desc("first"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        readings_after = F.sum("readings").over(newest_first) - F.col("readings")
        return (
            segments.withColumn(
                "added", F.col("added") * F.pow(self.retained, readings_after)
            )
            .groupBy("customer")
            .agg(
                F.min("first").alias("first"),
                F.sum("readings").alias("readings"),
                F.sum("added").alias("added"),
                F.max("last_ts").alias("last_ts"),
            )
        )


def stream_smoothed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score, exponentially smoothed to reduce noise from individual exercises."""
    return SmoothedScores.replay(spark, data_dir)


class UnmatchedTimeouts(BatchTransformJob):
    """Emits an alert for each event that has no matching customer record 24 hours after it was sent.

    Events are windowed by deadline rather than event time, so any record that could match is emitted no later
    than the event. The slower topic determines the watermark, so no alerts are emitted while either topic lags.
    Only the timestamp of each customer's first record is stored.
    """

    name = "stream_unmatched_timeouts"
    columns = f"{_SENDER_SCHEMA}, deadline timestamp"
    holds_back = True
    patience = timedelta(hours=24)

    def __init__(
        self, spark: SparkSession, inputs: Inputs, folder: str, sink: Sink | None = None
    ):
        super().__init__(spark, inputs, folder, sink)
        known_schema = "customer string, known_since timestamp"
        self.known = MergeOnReadTable(
            spark,
            f"{folder}/known",
            known_schema,
            "customer",
            _get_earliest_known_since,
        )

    def build(self) -> DataFrame:
        shifted_df = self.on_time(
            self.risk.withColumn(
                "msg_ts", F.col("msg_ts") + fixed_interval(self.patience)
            )
        )
        events = decode.parse_customer_events(shifted_df).select(
            *LOG_ORDER, "customer", F.lit(False).alias("is_record")
        )
        records = decode.parse_records_with_email(self.on_time(self.store)).select(
            *LOG_ORDER, "email", F.lit(True)
        )
        return emit_on_window_close(events.union(records), ["customer", "is_record"])

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        staged = stage(batch_df)
        if not staged.count:
            return
        self.known.add(
            _get_earliest_known_since(
                staged.rows.filter("is_record").withColumnRenamed(
                    "msg_ts", "known_since"
                )
            ),
            load_id,
        )
        events = staged.rows.filter(~F.col("is_record")).withColumnRenamed(
            "msg_ts", "deadline"
        )
        joined_df = skew_aware_join(
            events,
            self.known.read_for(events),
            "customer",
            how="left",
            row_id=MESSAGE_ID_COLUMNS,
        )
        self.deliver(
            joined_df.filter(
                F.col("known_since").isNull()
                | (F.col("known_since") > F.col("deadline"))
            ),
            load_id,
        )


def _get_earliest_known_since(known: DataFrame) -> DataFrame:
    return known.groupBy("customer").agg(F.min("known_since").alias("known_since"))


def stream_unmatched_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that still had no matching customer record after 24 hours."""
    return UnmatchedTimeouts.replay(spark, data_dir)

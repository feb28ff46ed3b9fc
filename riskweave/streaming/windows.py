"""Streaming jobs that aggregate over tumbling, sliding and session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.dates import (
    format_duration,
    fixed_interval,
    hour_start,
    month_start,
    utc_date,
)
from riskweave.functions.numbers import weighted_mean
from riskweave.functions.text import is_json_object
from riskweave.operators import decode
from riskweave.operators.customers import birth_decade
from riskweave.schemas import LOG_ORDER
from riskweave.storage.merged import MergeOnReadTable
from riskweave.storage.table import ValuePartitioning, Load, Table
from riskweave.storage.workspace import stage
from riskweave.streaming.job import (
    END_OF_INPUT,
    AppendJob,
    Inputs,
    BatchTransformJob,
    TableJob,
)
from riskweave.streaming.joins import stage_birth_years, join_exported_birth_year
from riskweave.streaming.sinks import Sink


def _partition_by_month(timestamp_col: str) -> ValuePartitioning:
    return ValuePartitioning("month", month_start(utc_date(timestamp_col)))


class HourlyCohortScores(TableJob):
    """Maintains score statistics per hour and exported birth decade. Unknown customers get a null decade.

    Each micro-batch is merged into the stored hourly aggregates, so late readings are always counted.
    """

    name = "stream_hourly_cohort_scores"

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        metric_fields = (
            "readings bigint, mean_score double, min_score float, max_score float"
        )
        schema = f"hour_start timestamp, birth_decade int, {metric_fields}"
        self.hours = Table(
            spark, f"{folder}/hours", schema, _partition_by_month("hour_start")
        )

    def prepare(self) -> None:
        self.years = stage_birth_years(self.export)

    def build(self) -> DataFrame:
        return decode.readings(self.risk).select(*LOG_ORDER, "customer", "score")

    def apply(self, batch: DataFrame, load: Load) -> None:
        def aggregate_hourly(stats_df: DataFrame) -> DataFrame:
            return stats_df.groupBy("hour_start", "birth_decade").agg(
                F.sum("readings").alias("readings"),
                weighted_mean(F.col("mean_score"), F.col("readings")).alias(
                    "mean_score"
                ),
                F.min("min_score").alias("min_score"),
                F.max("max_score").alias("max_score"),
            )

        score_cols = (
            F.col("score").alias(name)
            for name in ("mean_score", "min_score", "max_score")
        )
        per_reading_df = join_exported_birth_year(batch, self.years, "left").select(
            hour_start("msg_ts").alias("hour_start"),
            birth_decade(),
            F.lit(1).alias("readings"),
            *score_cols,
        )
        self.hours.merge(aggregate_hourly(per_reading_df), aggregate_hourly, load)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_hourly_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly score statistics per birth decade."""
    return HourlyCohortScores.replay(spark, data_dir)


class FeedHealth(TableJob):
    """Tracks each topic's volume and malformed payload rate over one-hour windows that slide every 15 minutes.

    A window's row is upserted whenever a micro-batch updates it, so the table stays current without waiting for the
    watermark, which is only used to evict state.
    """

    name = "stream_feed_health"
    output_mode = "update"

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        self.windows = Table(
            spark,
            f"{folder}/windows",
            self.rows.schema,
            _partition_by_month("window_start"),
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        self.windows.upsert(batch, ["window_start", "source"])

    def result(self) -> DataFrame:
        return self.windows.read()

    def build(self) -> DataFrame:
        # Wrapping the check in explode() stops Spark from re-parsing the payload for each of its four windows.
        is_malformed = F.explode(F.array(~is_json_object(decode.payload_text())))
        messages_df = decode.union_topics(
            self.on_time(self.risk), self.on_time(self.store)
        ).select(
            "source",
            "msg_ts",
            F.zeroifnull(F.length("msg_value")).alias("bytes"),
            is_malformed.alias("is_broken"),
        )
        return (
            messages_df.groupBy("source", F.window("msg_ts", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("messages"),
                F.sum("bytes").alias("payload_bytes"),
                F.count_if("is_broken").alias("broken"),
            )
            .select(
                "source",
                F.col("window.start").alias("window_start"),
                "messages",
                "payload_bytes",
                "broken",
                (F.col("broken") / F.col("messages")).alias("broken_share"),
            )
        )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for both feeds over sliding windows."""
    return FeedHealth.replay(spark, data_dir)


class Sittings(AppendJob):
    """Groups each customer's readings into sessions, which end after a gap of more than 30 minutes.

    A session is appended once the watermark has passed it, so no late reading can extend it. Sessions are merged
    within each input partition first, so a hot key shuffles a few sessions rather than all of its messages.
    """

    name = "stream_sittings"
    holds_back = True
    longest_pause = timedelta(minutes=30)

    def build(self) -> DataFrame:
        return (
            decode.readings(self.on_time(self.risk))
            .groupBy(
                "customer",
                F.session_window("msg_ts", format_duration(self.longest_pause)),
            )
            .agg(
                F.min("msg_ts").alias("first_ts"),
                F.max("msg_ts").alias("last_ts"),
                F.count("*").alias("readings"),
                F.avg("score").alias("mean_score"),
            )
            .drop("session_window")
        )


def stream_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exercise sessions, including those still open."""
    return Sittings.replay(spark, data_dir)


class SilentCustomers(BatchTransformJob):
    """Detects customers who are inactive for more than 14 days.

    An activity period closes when other messages advance the watermark past its end, so detection needs no
    further message from the customer. If they return, the inactivity record is re-emitted with ``returned_at`` when
    their next period closes. Messages with a null customer also form periods, which are only used to track event time.
    """

    name = "stream_silent_customers"
    columns = "customer string, silent_since timestamp, returned_at timestamp"
    holds_back = True
    longest_pause = timedelta(days=14)

    def __init__(
        self, spark: SparkSession, inputs: Inputs, folder: str, sink: Sink | None = None
    ):
        super().__init__(spark, inputs, folder, sink)
        period_schema = (
            "customer string, active_since timestamp, silent_since timestamp"
        )
        self.last_spells = MergeOnReadTable(
            spark,
            f"{folder}/last_spells",
            period_schema,
            "customer",
            _get_latest_activity_period,
        )

    def build(self) -> DataFrame:
        return (
            decode.events(self.on_time(self.risk), "customer")
            .groupBy(
                "customer",
                F.session_window("msg_ts", format_duration(self.longest_pause)),
            )
            .agg(
                F.min("msg_ts").alias("active_since"),
                F.max("msg_ts").alias("silent_since"),
            )
            .drop("session_window")
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        is_end_of_input = F.col("silent_since") >= F.lit(END_OF_INPUT)
        closed_periods = stage(
            batch,
            is_last=F.bool_or(is_end_of_input),
            newest=F.max(F.when(~is_end_of_input, F.unix_micros("silent_since"))),
        )
        if not closed_periods.count or self.last_spells.has_loaded(load):
            return
        new_periods_df = closed_periods.rows.dropna(subset="customer")
        # Activity periods are over two weeks apart, so each customer's window partition is small.
        returned_at = F.lead("active_since").over(
            Window.partitionBy("customer").orderBy("active_since")
        )
        periods_df = new_periods_df.withColumn("is_new", F.lit(True)).unionByName(
            self.last_spells.read_for(new_periods_df), True
        )
        updates_df = periods_df.withColumn("returned_at", returned_at).filter(
            F.col("is_new") | F.col("returned_at").isNotNull()
        )
        if closed_periods.measures["is_last"]:
            # The end of the input closes every period, including the one with the latest message.
            max_event_time = F.timestamp_micros(
                F.lit(closed_periods.measures["newest"] or 0)
            )
            updates_df = updates_df.filter(
                F.col("silent_since") + fixed_interval(self.longest_pause)
                < max_event_time
            )
        self.deliver(updates_df, load)
        self.last_spells.add(new_periods_df, load)

    def result(self) -> DataFrame:
        return (
            self.delivered()
            .groupBy("customer", "silent_since")
            .agg(F.max("returned_at").alias("returned_at"))
        )


def _get_latest_activity_period(spells: DataFrame) -> DataFrame:
    return spells.groupBy("customer").agg(
        *(F.max(name).alias(name) for name in ("active_since", "silent_since"))
    )


def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inactivity period longer than two weeks, with its end time if the customer returned."""
    return SilentCustomers.replay(spark, data_dir)

"""Per-customer exercise activity and score metrics over time.

Readings are aggregated to one row per customer and day or week before any window is applied, so window
partition size is bounded by the date range, even for high-volume accounts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.dates import week_start
from riskweave.functions.ordering import latest_by_log_position
from riskweave.operators import decode
from riskweave.operators.timeline import Timeline
from riskweave.schemas import LOG_ORDER, MESSAGE_ID_COLUMNS, RISK_EVENT_FIELDS
from riskweave.sources.recording import Recording

DAYS_PER_WEEK = 7


def build_customer_profiles(risk_df: DataFrame) -> DataFrame:
    """Return one row per customer with activity counts, longest daily streak and score statistics."""
    daily_df = (
        decode.readings(risk_df)
        .groupBy("customer", "riskDate")
        .agg(
            F.count("*").alias("readings"),
            F.sum("score").alias("score_sum"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            latest_by_log_position("score").alias("latest_score"),
        )
    )
    date_window = Window.partitionBy("customer").orderBy("riskDate")
    is_consecutive = F.datediff(
        "riskDate", F.lag("riskDate").over(date_window)
    ).eqNullSafe(1)
    streaks_df = daily_df.withColumn(
        "starts", F.when(~is_consecutive, F.col("riskDate"))
    ).withColumn(
        "streak", F.datediff("riskDate", F.max("starts").over(date_window)) + 1
    )
    return streaks_df.groupBy("customer").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("active_days"),
        F.min("riskDate").alias("first_date"),
        F.max("riskDate").alias("last_date"),
        F.max("streak").alias("longest_streak"),
        (F.sum("score_sum") / F.sum("readings")).alias("mean_score"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        F.max_by("latest_score", "riskDate").alias("latest_score"),
    )


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity and score profile of each customer."""
    return build_customer_profiles(Recording(spark, data_dir).risk)


def compute_rolling_scores(risk_df: DataFrame) -> DataFrame:
    """Compute each customer's daily mean, 7-day rolling mean and change since the previous active day."""
    daily_df = (
        decode.readings(risk_df)
        .groupBy("customer", "riskDate")
        .agg(F.count("*").alias("day_readings"), F.sum("score").alias("day_sum"))
        .withColumns(
            {
                "day": F.unix_date("riskDate"),
                "day_mean": F.col("day_sum") / F.col("day_readings"),
            }
        )
    )
    date_window = Window.partitionBy("customer").orderBy("day")
    week_window = date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return daily_df.select(
        "customer",
        "riskDate",
        "day_readings",
        "day_mean",
        F.sum("day_readings").over(week_window).alias("week_readings"),
        (
            F.sum("day_sum").over(week_window) / F.sum("day_readings").over(week_window)
        ).alias("week_mean"),
        (F.col("day_mean") - F.lag("day_mean").over(date_window)).alias("day_change"),
    )


def customer_rolling_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and rolling scores for each customer's progress graph."""
    return compute_rolling_scores(Recording(spark, data_dir).risk)


def fit_score_trends(risk_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares regression of score on date for each customer with at least ``min_days`` active days."""
    daily_df = (
        decode.readings(risk_df)
        .groupBy("customer", F.unix_date("riskDate").alias("day"))
        .agg(F.count("*").alias("readings"), F.sum("score").alias("score_sum"))
    )
    customer_window = Window.partitionBy("customer")
    reading_count = F.col("readings")
    total_readings = F.sum(reading_count).over(customer_window)
    centred_df = daily_df.withColumns(
        {
            "offset": F.col("day")
            - F.sum(F.col("day") * reading_count).over(customer_window)
            / total_readings,
            "mean_score": F.sum("score_sum").over(customer_window) / total_readings,
        }
    )
    day_offset = F.col("offset")
    score_deviation = F.col("score_sum") - reading_count * F.col("mean_score")
    slope = F.try_divide(
        F.sum(day_offset * score_deviation),
        F.sum(day_offset * day_offset * reading_count),
    )
    return (
        centred_df.groupBy("customer")
        .agg(
            F.count("*").alias("days"),
            F.sum(reading_count).alias("readings"),
            slope.alias("slope_per_day"),
            (F.max("mean_score") + slope * F.max(day_offset)).alias("fitted_last"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def customer_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of each customer's score."""
    return fit_score_trends(Recording(spark, data_dir).risk)


def detect_score_jumps(
    risk_df: DataFrame, history: int = 9, threshold: float = 10.0
) -> DataFrame:
    """Return readings at least ``threshold`` from the median of the customer's previous ``history`` readings."""
    if history % 2 == 0:
        raise ValueError(
            "history must be odd, so that the median is one of the readings"
        )
    readings_df = decode.readings(risk_df).select(*LOG_ORDER, *RISK_EVENT_FIELDS)
    timeline = Timeline.of(readings_df, ["customer"], ["riskDate", *LOG_ORDER])
    return (
        timeline.with_previous("recent", F.col("score"), history)
        .rows.filter(F.col("recent")[history - 1].isNotNull())
        .withColumn("baseline", F.sort_array("recent")[history // 2])
        .filter(
            F.abs(F.col("score").cast("double") - F.col("baseline").cast("double"))
            >= threshold
        )
        .select(*MESSAGE_ID_COLUMNS, "customer", "riskDate", "score", "baseline")
    )


def score_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to the customer's rolling median."""
    return detect_score_jumps(Recording(spark, data_dir).risk)


def compute_weekly_retention(risk_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first reading."""
    payloads_df = risk_df.select("msg_value").union(
        decode.archive_to_messages(archive_df).select("msg_value")
    )
    active_df = (
        decode.readings(payloads_df)
        .select("customer", week_start("riskDate").alias("week"))
        .distinct()
    )
    counts_df = (
        active_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / DAYS_PER_WEEK)
            .cast("int")
            .alias("week_no"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return counts_df.withColumn("retained", F.col("active_customers") / cohort_size)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention across the risk topic and the archive."""
    recording = Recording(spark, data_dir)
    return compute_weekly_retention(recording.risk, recording.archive)

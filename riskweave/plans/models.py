"""Score models. Each reduces the readings to one row per customer and is fitted by aggregating those rows."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.dates import month_start
from riskweave.functions.numbers import square
from riskweave.operators import decode
from riskweave.operators.clustering import fit_centroids, nearest_centroid
from riskweave.operators.customers import get_latest_birth_years
from riskweave.operators.trend_model import TrendModel, regression_aggregates
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import stage

DEFAULT_TARGET_MONTH = date(2024, 3, 1)
MAX_PLAUSIBLE_AGE = 120
# Beyond this many days, a reading's weight decays with the cube of its age. Its leverage on the slope grows only
# quadratically, so readings from clocks that were reset to 1970 cannot dominate the fit.
FULL_WEIGHT_DAYS = 120
# Scales the logistic function to approximate the standard normal CDF to within 0.01.
_LOGIT_PROBIT_SCALE = 1.702


def fit_age_regression(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Regress per-customer mean score on mean age by least squares; return one row of coefficients and fit metrics."""
    customer_years = (
        decode.readings(risk)
        .groupBy("customer", F.year("riskDate").alias("year"))
        .agg(F.count("*").alias("readings"), F.sum("score").alias("score_sum"))
    )
    age_at_reading = F.col("year") - F.col("birthYear")
    total_readings = F.sum("readings")
    age, score = F.col("age"), F.col("score")
    ages_differ = F.min(age) < F.max(age)
    customer_means = stage(
        customer_years.join(get_latest_birth_years(store), "customer")
        .filter(age_at_reading.between(0, MAX_PLAUSIBLE_AGE))
        .groupBy("customer")
        .agg(
            (F.sum(age_at_reading * F.col("readings")) / total_readings).alias("age"),
            (F.sum("score_sum") / total_readings).alias("score"),
        ),
        intercept=F.when(ages_differ, F.regr_intercept(score, age)),
        slope=F.when(ages_differ, F.regr_slope(score, age)),
    )
    intercept, slope = (
        F.lit(customer_means.measures[name]).cast("double")
        for name in ("intercept", "slope")
    )
    mse = F.avg(square(score - intercept - slope * age))
    return customer_means.rows.agg(
        F.count("*").alias("customers"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min(score) < F.max(score), 1 - F.try_divide(mse, F.var_pop(score))
        ).alias("r2"),
    )


def score_on_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score as a function of age, the relationship the risk graph visualises."""
    recording = Recording(spark, data_dir)
    return fit_age_regression(recording.risk, recording.store)


def predict_monthly_scores(
    risk: DataFrame, month: date, full_weight_days: int = FULL_WEIGHT_DAYS
) -> DataFrame:
    """Return each customer's ``predicted`` mean score for ``month``, trained only on the readings before that month.

    ``uncertainty`` is the variance of the prediction and ``noise`` the variance of a single reading. The output also
    includes the reading count and mean for the ``history``, the ``previous`` month and the ``target`` month.
    """
    first_day = F.lit(month.replace(day=1))
    day_offset = F.datediff("riskDate", first_day)
    weight = F.when(
        day_offset < 0, F.pow(F.least(full_weight_days / -day_offset, F.lit(1.0)), 3)
    ).otherwise(0.0)

    def period_aggregates(prefix: str, in_period: Column) -> list[Column]:
        score = F.when(in_period, F.col("score"))
        return [
            F.count(score).alias(f"{prefix}_readings"),
            F.avg(score).alias(f"{prefix}_mean"),
        ]

    customer_stats = stage(
        decode.readings(risk)
        .groupBy("customer")
        .agg(
            *regression_aggregates(day_offset, F.col("score"), weight),
            *period_aggregates("history", day_offset < 0),
            *period_aggregates(
                "previous", month_start("riskDate") == F.add_months(first_day, -1)
            ),
            *period_aggregates("target", month_start("riskDate") == first_day),
        )
    ).rows
    model = TrendModel.fit(customer_stats)
    mid_month = (calendar.monthrange(month.year, month.month)[1] - 1) / 2
    # A history with total weight below 1 (one recent reading) cannot support a trend, so blend in its unweighted mean.
    trend_weight = F.least("n", F.lit(1.0))
    predicted = F.coalesce(
        trend_weight * F.col("predicted") + (1 - trend_weight) * F.col("history_mean"),
        "history_mean",
    )
    return model.predict(customer_stats, mid_month).withColumns(
        {"predicted": predicted, "noise": F.lit(model.noise)}
    )


def compute_forecasts(
    risk: DataFrame,
    month: date,
    min_readings: int = 5,
    full_weight_days: int = FULL_WEIGHT_DAYS,
) -> DataFrame:
    """Return the ``predicted`` and, where known, ``actual`` mean score for customers with enough history."""
    predictions = predict_monthly_scores(risk, month, full_weight_days).filter(
        F.col("history_readings") >= min_readings
    )
    return predictions.select(
        "customer",
        "history_readings",
        "predicted",
        F.col("target_mean").alias("actual"),
    )


def score_forecast(
    spark: SparkSession,
    data_dir: str,
    month: date = DEFAULT_TARGET_MONTH,
    full_weight_days: int = FULL_WEIGHT_DAYS,
) -> DataFrame:
    """Forecast each customer's mean score for ``month``."""
    return compute_forecasts(
        Recording(spark, data_dir).risk, month, full_weight_days=full_weight_days
    )


def predict_decline_risks(
    risk: DataFrame,
    month: date,
    min_drop: float = 2.0,
    min_readings: int = 3,
    full_weight_days: int = FULL_WEIGHT_DAYS,
) -> DataFrame:
    """Estimate the ``probability`` that a customer's mean score falls by at least ``min_drop`` from the previous month.

    ``declined`` is the observed outcome, and is null until the customer has ``min_readings`` readings in ``month``.
    """
    threshold = F.col("previous_mean") - min_drop
    # The monthly mean also has sampling noise; assume the same number of readings as in the previous month.
    stddev = F.sqrt(
        F.zeroifnull("uncertainty") + F.col("noise") / F.col("previous_readings")
    )
    probability = 1 / (
        1 + F.exp(_LOGIT_PROBIT_SCALE * (F.col("predicted") - threshold) / stddev)
    )
    declined = F.when(
        F.col("target_readings") >= min_readings, F.col("target_mean") <= threshold
    )
    predictions = predict_monthly_scores(risk, month, full_weight_days).filter(
        F.col("previous_readings") >= min_readings
    )
    return predictions.select(
        "customer",
        "previous_mean",
        probability.alias("probability"),
        declined.alias("declined"),
    )


def decline_prediction(
    spark: SparkSession,
    data_dir: str,
    month: date = DEFAULT_TARGET_MONTH,
    full_weight_days: int = FULL_WEIGHT_DAYS,
) -> DataFrame:
    """Predict which customers' scores will drop markedly in ``month``, so that carers can act early."""
    previous_month = month.replace(day=1) - timedelta(days=1)
    decline_risks = predict_decline_risks(
        Recording(spark, data_dir).risk, month, full_weight_days=full_weight_days
    )
    return decline_risks.withColumnRenamed(
        "previous_mean", f"{previous_month:%B}_mean".lower()
    )


def segment_customers(
    risk: DataFrame, num_segments: int = 4, min_readings: int = 5
) -> DataFrame:
    """Cluster customers by the standardised mean and standard deviation of their scores."""
    feature_columns = {"x": "mean_score", "y": "sd_score"}
    customer_stats = stage(
        decode.readings(risk)
        .groupBy("customer")
        .agg(
            F.count("*").alias("readings"),
            F.avg("score").alias("mean_score"),
            F.stddev_pop("score").alias("sd_score"),
        )
        .filter(F.col("readings") >= min_readings),
        **{
            feature: F.array(F.avg(column), F.stddev_pop(column))
            for feature, column in feature_columns.items()
        },
    )

    def z_score(feature: str) -> Column:
        mean, stddev = customer_stats.measures[feature]
        return (
            (F.col(feature_columns[feature]) - mean) / stddev if stddev else F.lit(0.0)
        )

    points = customer_stats.rows.withColumns(
        {feature: z_score(feature) for feature in feature_columns}
    )
    segment = nearest_centroid(fit_centroids(points, num_segments))["cluster"]
    return points.select(
        "customer", *feature_columns.values(), segment.alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by score level and variability, for care planning."""
    return segment_customers(Recording(spark, data_dir).risk)

"""Per-customer linear trends, shrunk towards the population mean.

A customer's own least-squares fit has high variance when it is based on few readings. The model treats
intercept and slope as drawn from a shared normal distribution, estimates it from all customers by the method of
moments (Swamy, "Efficient Inference in a Random Coefficient Regression Model", 1970), and predicts with each
customer's posterior coefficients. Training is a single aggregation and prediction is a column expression.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.numbers import square, weighted_mean

DAYS_PER_MONTH = 30
# A fit gets half weight in training when the squared deviations of its reading times, in months, sum to this.
HALF_WEIGHT_SPAN = 2.0
MIN_VARIANCE = 1e-4
# Floating-point sums depend on the order of addition, so estimates are rounded for reproducibility.
_SIGNIFICANT_DIGITS = 8


def regression_aggregates(day: Column, score: Column, weight: Column) -> list[Column]:
    """Return the aggregates for a customer's sufficient statistics over weighted readings. ``day`` is an integer."""
    day = day.cast("double")
    score = score.cast("double")
    terms = {
        "n": (F.lit(1.0), 1),
        "sum_t": (day, DAYS_PER_MONTH),
        "sum_tt": (day * day, DAYS_PER_MONTH**2),
        "sum_y": (score, 1),
        "sum_ty": (day * score, DAYS_PER_MONTH),
        "sum_yy": (score * score, 1),
    }
    return [
        (F.sum(weight * term) / scale).alias(name)
        for name, (term, scale) in terms.items()
    ]


@dataclass(frozen=True)
class TrendModel:
    """The prior distribution of (intercept at day 0, slope per month) and the residual variance of readings."""

    mean: np.ndarray
    covariance: np.ndarray
    noise: float

    @classmethod
    def fit(cls, sums_df: DataFrame) -> Self:
        """Fit the model from one row of :func:`regression_aggregates` per customer."""
        trends_df = _fit_customer_trends(sums_df)
        intercept, slope, mean_t, ss_tt = (
            F.col(name) for name in ("level", "slope", "centre", "span")
        )

        def weighted_means(*values: Column) -> Column:
            return F.array(
                *(
                    weighted_mean(value, ss_tt / (ss_tt + HALF_WEIGHT_SPAN))
                    for value in values
                )
            )

        moments = trends_df.agg(
            F.count("*").alias("lines"),
            F.avg("noise").alias("noise"),
            weighted_means(intercept, slope).alias("mean"),
            weighted_means(
                square(intercept), intercept * slope, intercept * slope, square(slope)
            ).alias("products"),
            weighted_means(
                1 / F.col("n") + square(mean_t) / ss_tt,
                -mean_t / ss_tt,
                -mean_t / ss_tt,
                1 / ss_tt,
            ).alias("blur"),
        ).first()
        if moments.lines < 2:
            return cls(np.zeros(2), np.diag([1 / MIN_VARIANCE, MIN_VARIANCE]), 1.0)
        mean = _round_significant(moments.mean)
        noise = max(float(_round_significant([moments.noise])[0]), MIN_VARIANCE)
        # Fitted coefficients vary more than the true ones, so subtract the sampling covariance due to noise.
        second_moments = (
            _round_significant(moments.products)
            - noise * _round_significant(moments.blur)
        ).reshape(2, 2)
        eigenvalues, eigenvectors = np.linalg.eigh(
            second_moments - np.outer(mean, mean)
        )
        eigenvalue_floor = MIN_VARIANCE * max(1.0, eigenvalues.max())
        return cls(
            mean,
            eigenvectors
            @ np.diag(np.maximum(eigenvalues, eigenvalue_floor))
            @ eigenvectors.T,
            noise,
        )

    def predict(self, sums_df: DataFrame, day: float) -> DataFrame:
        """Add each customer's ``predicted`` score for ``day`` and its ``uncertainty`` (variance)."""
        scaled_precision = self.noise * np.linalg.inv(self.covariance)
        (prior_intercept, prior_cross), (_, prior_slope) = scaled_precision.tolist()
        intercept_rhs, slope_rhs = (scaled_precision @ self.mean).tolist()
        # Solve the normal equations [[a, b], [b, c]] (intercept, slope) = (u, v), with the prior as pseudo-observations.
        a = F.col("n") + prior_intercept
        b = F.col("sum_t") + prior_cross
        c = F.col("sum_tt") + prior_slope
        u = F.col("sum_y") + intercept_rhs
        v = F.col("sum_ty") + slope_rhs
        determinant = a * c - b * b
        t = day / DAYS_PER_MONTH
        return sums_df.withColumns(
            {
                "predicted": F.try_divide(
                    (c * u - b * v) + t * (a * v - b * u), determinant
                ),
                "uncertainty": F.try_divide(
                    self.noise * (c - 2 * t * b + t * t * a), determinant
                ),
            }
        )


def _fit_customer_trends(sums_df: DataFrame) -> DataFrame:
    """Fit a least-squares line for each customer with at least three readings spanning more than one day."""
    n = F.col("n")
    sum_t = F.col("sum_t")
    sum_y = F.col("sum_y")
    mean_t = F.try_divide(sum_t, n)
    mean_y = F.try_divide(sum_y, n)
    ss_tt = F.col("sum_tt") - sum_t * mean_t
    ss_ty = F.col("sum_ty") - sum_t * mean_y
    return sums_df.filter((n > 2) & (ss_tt > 0.25 / DAYS_PER_MONTH**2)).select(
        "n",
        mean_t.alias("centre"),
        ss_tt.alias("span"),
        (ss_ty / ss_tt).alias("slope"),
        (mean_y - mean_t * ss_ty / ss_tt).alias("level"),
        ((F.col("sum_yy") - sum_y * mean_y - square(ss_ty) / ss_tt) / (n - 2)).alias(
            "noise"
        ),
    )


def _round_significant(values: list[float]) -> np.ndarray:
    return np.array([float(f"{value:.{_SIGNIFICANT_DIGITS}g}") for value in values])

"""Tests for approximate queries and models: error bounds, holdout accuracy and reproducibility."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.operators import decode
from riskweave.plans import cohorts, models, upkeep
from riskweave.sources.recording import Recording
from tests.compare import assert_same_rows, run_reference_query, to_sorted_rows
from tests.made_up import SyntheticRecording, change, event, member

MARCH = date(2024, 3, 1)
MESSAGE_ID_COLUMNS = ["partition_id", "msg_offset"]


@pytest.fixture(params=["recorded_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def readings(data_dir: str) -> pd.DataFrame:
    return (
        run_reference_query("risk_event_landing", data_dir)
        .to_pandas()
        .astype({"score": float})
    )


def load_cohort_readings(data_dir: str) -> pd.DataFrame:
    birth_years = run_reference_query(
        "risk_join_current_customer", data_dir
    ).to_pandas()
    return readings(data_dir).merge(birth_years[[*MESSAGE_ID_COLUMNS, "birthYear"]])


def make_recording_with_scores(
    scores: list[list[float]], day: str = "2024-02-10"
) -> SyntheticRecording:
    synthetic = SyntheticRecording()
    for index, customer_scores in enumerate(scores):
        for score in customer_scores:
            synthetic.send("risk", event(f"user{index}", score, day))
    return synthetic


def test_active_customer_estimates_are_within_two_percent(spark, data_dir):
    message_dates = (
        Recording(spark, data_dir)
        .risk.select(*MESSAGE_ID_COLUMNS, F.to_date("msg_ts").alias("day"))
        .toPandas()
    )
    events = (
        run_reference_query("customer_risk_view", data_dir)
        .to_pandas()
        .dropna(subset="customer")
        .merge(message_dates)
    )
    estimates = upkeep.approx_active_customers(spark, data_dir).collect()
    assert {
        row.sent_date: row.events for row in estimates
    } == events.day.value_counts().to_dict()
    for row in estimates:
        for lookback_days, estimate in (
            (0, row.day_customers),
            (6, row.week_customers),
        ):
            exact_count = events.customer[
                events.day.between(
                    row.sent_date - timedelta(lookback_days), row.sent_date
                )
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.02)


def test_quantile_estimates_are_within_one_percent_rank_error(spark, data_dir):
    scores_by_year = load_cohort_readings(data_dir).groupby("birthYear").score
    quantile_rows = cohorts.approx_score_quantiles(spark, data_dir).collect()
    assert {
        row.birthYear: row.readings for row in quantile_rows
    } == scores_by_year.size().to_dict()
    for row in quantile_rows:
        scores = scores_by_year.get_group(row.birthYear).to_numpy()
        for name, fraction in cohorts.GRAPH_QUANTILES.items():
            assert row[name] in scores
            assert (scores < row[name]).sum() <= (fraction + 0.01) * len(scores) + 1
            assert (scores <= row[name]).sum() >= (fraction - 0.01) * len(scores) - 1


def test_stratified_sample_is_unbiased_and_independent_of_row_order(spark, data_dir):
    population = load_cohort_readings(data_dir)
    recording = Recording(spark, data_dir)
    sample = cohorts.graph_point_sample(spark, data_dir).toArrow()
    assert_same_rows(
        cohorts.sample_by_birth_year(recording.risk.repartition(3), recording.store),
        sample,
    )
    sampled_readings = sample.to_pandas().astype({"score": float}).merge(population)
    assert len(sampled_readings.drop_duplicates(MESSAGE_ID_COLUMNS)) == sample.num_rows
    for year, scores in population.groupby("birthYear").score:
        cohort_sample = sampled_readings[sampled_readings.birthYear == year]
        assert len(cohort_sample) == min(len(scores), 100)
        assert cohort_sample.weight.sum() == pytest.approx(len(scores))
        assert (
            abs(cohort_sample.score.mean() - scores.mean())
            <= 5 * scores.std(ddof=0) / np.sqrt(len(cohort_sample)) + 1e-9
        )


def test_forecasts_beat_mean_baselines_on_holdout_month(spark, recorded_dir):
    all_readings = readings(recorded_dir)
    history = all_readings[all_readings.riskDate < MARCH]
    march_means = (
        all_readings[all_readings.riskDate.between(MARCH, date(2024, 3, 31))]
        .groupby("customer")
        .score.mean()
    )
    customer_stats = (
        history.groupby("customer").score.agg(["size", "mean"]).query("size >= 5")
    )
    forecasts = (
        models.score_forecast(spark, recorded_dir)
        .toPandas()
        .set_index("customer")
        .sort_index()
    )
    assert forecasts.history_readings.to_dict() == customer_stats["size"].to_dict()
    np.testing.assert_allclose(forecasts.actual, march_means.reindex(forecasts.index))

    def rmse(predicted) -> float:
        return np.sqrt(((predicted - forecasts.actual) ** 2).mean())

    assert np.isfinite(forecasts.predicted).all()
    assert rmse(forecasts.predicted) <= 0.4 * rmse(history.score.mean())
    assert rmse(forecasts.predicted) <= 0.8 * rmse(customer_stats["mean"])


def test_decline_prediction_auc_and_calibration_on_holdout_month(spark, recorded_dir):
    predictions = (
        models.decline_prediction(spark, recorded_dir).toPandas().set_index("customer")
    )
    all_readings = readings(recorded_dir)
    monthly_scores = all_readings.groupby(
        [all_readings.riskDate.map(lambda day: day.replace(day=1)), "customer"]
    ).score
    monthly_means = monthly_scores.mean()[monthly_scores.size() >= 3]
    assert predictions.february_mean.to_dict() == pytest.approx(
        monthly_means[date(2024, 2, 1)].to_dict()
    )
    declined = (monthly_means[MARCH] - monthly_means[date(2024, 2, 1)]).dropna() <= -2
    assert predictions.declined.dropna().to_dict() == declined.to_dict()

    assert predictions.probability.between(0, 1).all()
    probability = predictions.probability[declined.index].to_numpy()
    roc_auc = (probability[declined][:, None] > probability[~declined]).mean()
    assert roc_auc >= 0.75
    assert probability.mean() == pytest.approx(declined.mean(), abs=0.08)


def test_target_month_readings_do_not_leak_into_predictions(spark, data_dir):
    risk_df = Recording(spark, data_dir).risk
    history_df = (
        decode.events(risk_df)
        .where(F.col("riskDate") < MARCH)
        .select(*risk_df.columns)
        .repartition(3)
    )
    with_march_df, without_march_df = (
        models.predict_decline_risks(df, MARCH).drop("declined")
        for df in (risk_df, history_df)
    )
    assert_same_rows(with_march_df, without_march_df)


@pytest.mark.parametrize("day", ["2024-02-10", "1970-01-01"])
def test_forecast_falls_back_to_customer_mean_without_trend(record, day):
    recording = record(make_recording_with_scores([[1, 2, 3, 4, 5], [-8] * 5], day))
    forecasts_df = models.compute_forecasts(recording.risk, MARCH).select(
        "customer", "predicted"
    )
    assert dict(forecasts_df.collect()) == pytest.approx(
        {"user0": 3, "user1": -8}, abs=0.01
    )


def test_six_month_old_readings_affect_forecast(record):
    synthetic = make_recording_with_scores([[0] * 5], "2024-02-10")
    baseline = models.compute_forecasts(record(synthetic).risk, MARCH).first().predicted
    synthetic.send("risk", event("user0", 50, "2023-09-01"))
    assert (
        models.compute_forecasts(record(synthetic).risk, MARCH).first().predicted
        > baseline + 1
    )


def assert_segment_quality(segments: pd.DataFrame) -> None:
    features = segments[["mean_score", "sd_score"]]
    standardized = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = standardized.groupby(segments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.99
    assert (
        squared_distances[segments.index, segments.segment].sum()
        <= 0.45 * (standardized**2).to_numpy().sum()
    )


def test_segments_are_compact_and_independent_of_row_order(spark, recorded_dir):
    segments = models.customer_segments(spark, recorded_dir).toArrow()
    assert_segment_quality(segments.to_pandas())
    assert_same_rows(
        models.segment_customers(Recording(spark, recorded_dir).risk.repartition(3)),
        segments,
    )
    scores = readings(recorded_dir).groupby("customer").score
    actual = segments.to_pandas().set_index("customer").sort_index()
    np.testing.assert_allclose(
        actual.sd_score, scores.std(ddof=0)[scores.size() >= 5], atol=1e-9
    )


@pytest.mark.parametrize("outlier", [[], [1e6, 0, 0, 0, 0]])
def test_segmentation_handles_constant_feature_or_extreme_outlier(record, outlier):
    rng = random.Random(4)
    scores = [[round(rng.gauss(0, 3), 2)] * 5 for _ in range(60)]
    assert_segment_quality(
        models.segment_customers(
            record(make_recording_with_scores([*scores, outlier])).risk
        ).toPandas()
    )


def test_customers_with_identical_scores_share_a_segment(record):
    segments_df = models.segment_customers(
        record(make_recording_with_scores([[0.1] * 5] * 3 + [[0.7] * 5] * 4)).risk
    )
    assert sorted(
        size for _, size in segments_df.groupBy("segment").count().collect()
    ) == [3, 4]


@pytest.mark.parametrize(
    ("people", "expected"),
    [
        ([("1950", 1), ("1950", 3)], (2, None, None, None, None)),
        ([("1950", 2), ("1940", 2), ("1800", 9)], (2, 2.0, 0.0, 0.0, None)),
        ([("1954", 1), ("1944", 6)], (2, -34.0, 0.5, 0.0, 1.0)),
    ],
)
def test_age_regression_handles_degenerate_inputs(record, people, expected):
    synthetic = SyntheticRecording()
    for index, (birth_year, score) in enumerate(people):
        synthetic.send("store", change(member(f"user{index}", birth_year))).send(
            "risk", event(f"user{index}", score)
        )
    recording = record(synthetic)
    assert to_sorted_rows(
        models.fit_age_regression(recording.risk, recording.store)
    ) == [expected]

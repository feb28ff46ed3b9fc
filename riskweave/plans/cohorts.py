"""Score statistics by birth year, decade and age. Customers are grouped by their latest birth year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.dates import month_start
from riskweave.functions.numbers import floor_to, floor_to_even
from riskweave.operators import decode
from riskweave.operators.customers import birth_decade, get_latest_birth_years
from riskweave.operators.distributions import sigma_clipped_moments, exact_percentiles
from riskweave.operators.ranking import top_per_group
from riskweave.plans.matching import enrich_events
from riskweave.schemas import MESSAGE_ID_COLUMNS
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import stage

AGE_BAND_YEARS = 5
NORM_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
GRAPH_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_age_norms(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Compute exact score percentiles per five-year age band, using the age at the time of the reading."""
    age_band = floor_to(F.year("riskDate") - F.col("birthYear"), AGE_BAND_YEARS).alias(
        "age_band"
    )
    readings = _get_cohort_readings(risk, store, "score", "riskDate").select(
        age_band, "customer", "score"
    )
    # Grouping sets give each band's score frequencies and distinct customers in a single pass.
    counts = stage(
        readings.groupingSets(
            [["age_band", "score"], ["age_band", "customer"]], *readings.columns
        ).count()
    ).rows
    score_counts = counts.filter(F.col("score").isNotNull()).select(
        "age_band", "score", "count"
    )
    customer_counts = counts.groupBy("age_band").agg(
        F.count("customer").alias("customers")
    )
    percentiles = exact_percentiles(
        score_counts.toDF("age_band", "value", "weight"), "age_band", NORM_PERCENTILES
    )
    return percentiles.join(customer_counts, "age_band").select(
        "age_band", F.col("total").alias("readings"), "customers", *NORM_PERCENTILES
    )


def score_percentiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reference percentiles by age band for benchmarking a customer's score."""
    recording = Recording(spark, data_dir)
    return compute_age_norms(recording.risk, recording.store)


def compute_score_quantiles(
    risk: DataFrame, store: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate score quantiles per birth year using mergeable sketches, accurate to ``rank_error`` in rank."""
    quantiles = F.percentile_approx(
        "score", list(GRAPH_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _get_cohort_readings(risk, store, "score")
        .groupBy("birthYear")
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(GRAPH_QUANTILES))
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score quantile bands shown on the risk graph."""
    recording = Recording(spark, data_dir)
    return compute_score_quantiles(recording.risk, recording.store)


def compute_decade_histograms(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Count readings per birth decade and score bin of width two. Unknown birth years fall under a null decade."""
    bins = (
        _get_cohort_readings(risk, store, "score", how="left")
        .groupBy(birth_decade(), floor_to_even(F.col("score")).alias("bin_start"))
        .agg(F.count("*").alias("readings"))
    )
    # Safe to broadcast: at most one row per decade.
    totals = F.broadcast(
        bins.groupBy(F.col("birth_decade").alias("decade")).agg(
            F.sum("readings").alias("total")
        )
    )
    return bins.join(totals, F.col("birth_decade").eqNullSafe(F.col("decade"))).select(
        *bins.columns, (F.col("readings") / F.col("total")).alias("share")
    )


def score_histogram_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score distribution for each birth decade, ready for plotting."""
    recording = Recording(spark, data_dir)
    return compute_decade_histograms(recording.risk, recording.store)


def build_decade_month_cube(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Aggregate readings, distinct customers and mean score by decade and month, with subtotals and a grand total."""
    customer_months = (
        decode.readings(risk)
        .groupBy("customer", month_start("riskDate").alias("risk_month"))
        .agg(F.count("*").alias("readings"), F.sum("score").alias("score_sum"))
    )
    levels = F.array(*map(F.lit, ["cell", "decade", "month", "all"]))
    return (
        customer_months.join(
            get_latest_birth_years(store).select("customer", birth_decade()), "customer"
        )
        .cube("birth_decade", "risk_month")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("readings").alias("readings"),
            F.count_distinct("customer").alias("customers"),
            (F.sum("score_sum") / F.sum("readings")).alias("mean_score"),
        )
        .select(
            "level", "birth_decade", "risk_month", "readings", "customers", "mean_score"
        )
    )


def cohort_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report by birth decade."""
    recording = Recording(spark, data_dir)
    return build_decade_month_cube(recording.risk, recording.store)


def find_cohort_extremes(
    risk: DataFrame, store: DataFrame, top_n: int = 5, min_readings: int = 5
) -> DataFrame:
    """Return the customers with the lowest and highest mean scores per birth year, breaking ties by email."""
    customer_means = (
        decode.readings(risk)
        .groupBy("customer")
        .agg(F.count("*").alias("readings"), F.avg("score").alias("mean_score"))
        .filter(F.col("readings") >= min_readings)
        .join(get_latest_birth_years(store), "customer")
        .withColumn("side", F.explode(F.array(F.lit("low"), F.lit("high"))))
    )
    sort_key = F.when(F.col("side") == "low", F.col("mean_score")).otherwise(
        -F.col("mean_score")
    )
    ranked = top_per_group(
        customer_means, ["birthYear", "side"], [sort_key, "customer"], top_n
    )
    return ranked.select(
        "birthYear", "side", "place", "customer", "readings", "mean_score"
    )


def extreme_customers_per_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest- and five highest-scoring customers per birth year, for follow-up."""
    recording = Recording(spark, data_dir)
    return find_cohort_extremes(recording.risk, recording.store)


def sample_by_birth_year(
    risk: DataFrame, store: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` readings per birth year, each with its sampling ``weight``.

    Rows are selected by a hash of partition and offset, so the sample is deterministic for the same messages.
    """
    readings = stage(
        _get_cohort_readings(risk, store, *MESSAGE_ID_COLUMNS, "score")
    ).rows
    weights = readings.groupBy("birthYear").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    sampled = top_per_group(
        readings,
        ["birthYear"],
        [F.xxhash64(F.lit(seed), *MESSAGE_ID_COLUMNS), *MESSAGE_ID_COLUMNS],
        sample_size,
    )
    return sampled.join(weights, "birthYear").select(
        *MESSAGE_ID_COLUMNS, "birthYear", "customer", "score", "weight"
    )


def graph_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of readings small enough to plot."""
    recording = Recording(spark, data_dir)
    return sample_by_birth_year(recording.risk, recording.store)


def compute_robust_baselines(
    risk: DataFrame, store: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute the score mean and standard deviation per birth year, sigma-clipping until no outliers remain."""
    score_counts = (
        _get_cohort_readings(risk, store, "score").groupBy("birthYear", "score").count()
    )
    clipped = sigma_clipped_moments(
        score_counts.toDF("birthYear", "value", "weight"), "birthYear", num_stddevs
    )
    return clipped.withColumnsRenamed(
        {
            "total": "readings",
            "passes": "rounds",
            "mean": "mean_score",
            "sd": "sd_score",
        }
    )


def clipped_cohort_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a baseline score per birth year that is robust to outliers."""
    recording = Recording(spark, data_dir)
    return compute_robust_baselines(recording.risk, recording.store)


def _get_cohort_readings(
    risk: DataFrame, store: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    return enrich_events(
        decode.readings(risk), risk, get_latest_birth_years(store), how=how
    ).select("customer", *columns, "birthYear")

"""Reconciliation of the result feed's published messages against the results expected from its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.dates import hour_start
from riskweave.operators import decode, encode
from riskweave.operators.arrivals import with_arrival_time
from riskweave.operators.customers import extract_birth_years
from riskweave.operators.distributions import nearest_rank_percentiles
from riskweave.operators.skew import skew_aware_join
from riskweave.plans.matching import join_all_records, sample_event_keys
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import stage


def reconcile_deliveries(
    published: DataFrame, risk: DataFrame, store: DataFrame
) -> DataFrame:
    """Count the ``expected``, ``delivered``, ``missing`` and ``surplus`` result messages per ``key``.

    Result messages have no ID and may legitimately repeat, so each distinct message is counted on both
    sides. This prevents a duplicate of one message from masking the loss of another.
    """
    expected = join_all_records(
        decode.parse_customer_events(risk, "score"), store, sample_event_keys(risk)
    )
    combined = expected.select(
        *encode.encode_result_message(), F.lit(True).alias("is_due")
    ).union(
        published.select(
            F.col("key").cast("string"), F.col("value").cast("string"), F.lit(False)
        )
    )
    shortfall = F.col("expected") - F.col("delivered")
    return (
        combined.groupBy("key", "value")
        .agg(
            F.count_if("is_due").alias("expected"),
            F.count_if(~F.col("is_due")).alias("delivered"),
        )
        .groupBy("key")
        .agg(
            F.sum("expected").alias("expected"),
            F.sum("delivered").alias("delivered"),
            F.sum(F.greatest(shortfall, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-shortfall, F.lit(0))).alias("surplus"),
        )
    )


def result_topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and unexpected messages per customer in the recorded result topic."""
    recording = Recording(spark, data_dir)
    key = F.make_valid_utf8(F.col("msg_key").cast("string")).alias("key")
    published = recording.results.select(key, F.col("msg_value").alias("value"))
    return reconcile_deliveries(published, recording.risk, recording.store)


def compute_expected_results(
    risk: DataFrame, store: DataFrame, risk_log: DataFrame, store_log: DataFrame
) -> DataFrame:
    """Return each distinct expected result message with ``due``, the earliest time it could be published.

    A message is first produced by the earliest event with its score and the earliest record with its birth year.
    Both sides are pre-aggregated to those rows before the join, which avoids generating the other pairs.
    """
    first_arrival = F.min("arrival")
    # Group by the score as a string to keep -0.0 distinct from 0.0, as in the serialised messages.
    events = with_arrival_time(decode.parse_customer_events(risk, "score"), risk_log)
    scores = events.groupBy(
        "customer", F.col("score").cast("string").alias("score")
    ).agg(first_arrival.alias("scored"))
    birth_years = (
        with_arrival_time(extract_birth_years(store), store_log)
        .groupBy("customer", "birthYear")
        .agg(first_arrival.alias("saved"))
    )
    joined = skew_aware_join(stage(scores).rows, birth_years, "customer").withColumn(
        "score", F.col("score").cast("float")
    )
    return joined.select(
        *encode.encode_result_message(), F.greatest("scored", "saved").alias("due")
    )


def compute_publish_latency(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Compute hourly counts of expected and unpublished results, and latency percentiles in whole milliseconds.

    ``expected`` comes from :func:`compute_expected_results`. Latency is measured to the first published message
    with the same key and value, and may be negative due to clock skew.
    """
    first_published = published.groupBy("msg_key", "msg_value").agg(
        F.min("msg_ts").alias("msg_ts")
    )
    binary_join_keys = {
        f"msg_{field}": F.col(field).cast("binary") for field in ("key", "value")
    }
    latency_ms = F.unix_millis(
        F.timestamp_micros(F.unix_micros("msg_ts") - F.unix_micros("due"))
    )
    latency_counts = stage(
        expected.withColumns(binary_join_keys)
        .join(first_published, list(binary_join_keys), "left")
        .groupBy(hour_start("due").alias("due_hour"), latency_ms.alias("value"))
        .agg(F.count("*").alias("weight"))
    ).rows
    unpublished = F.sum(F.when(F.col("value").isNull(), F.col("weight")).otherwise(0))
    hourly_counts = latency_counts.groupBy("due_hour").agg(
        F.sum("weight").alias("results"), unpublished.alias("unpublished")
    )
    percentiles = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return hourly_counts.join(
        nearest_rank_percentiles(latency_counts.dropna(), "due_hour", percentiles),
        "due_hour",
        "left",
    )


def result_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency from input arrival to publication on the result topic, to help detect outages."""
    recording = Recording(spark, data_dir)
    return compute_publish_latency(
        compute_expected_results(
            recording.risk, recording.store, *recording.arrival_logs
        ),
        recording.results,
    )

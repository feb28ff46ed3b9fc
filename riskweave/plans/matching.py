"""Joins between risk events and customer records, and diagnostics for unmatched events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.ordering import latest_by_log_position
from riskweave.functions.text import normalize_email
from riskweave.operators import decode
from riskweave.operators.customers import (
    get_latest_birth_years,
    get_known_customers,
    extract_birth_years,
)
from riskweave.operators.skew import skew_aware_join, sample_for_skew, replicate_rows
from riskweave.operators.timeline import Timeline
from riskweave.operators.typos import find_one_edit_pairs
from riskweave.schemas import LOG_ORDER, MESSAGE_ID_COLUMNS
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import StagedData, stage

EVENT_COLUMNS = (*MESSAGE_ID_COLUMNS, "customer", "score")


def sample_event_keys(risk: DataFrame) -> DataFrame:
    """Return ``customer`` and normalised email (``folded``) of events sampled before parsing, to detect hot keys."""
    return decode.parse_customer_events(sample_for_skew(risk)).select(
        "customer", normalize_email(F.col("customer")).alias("folded")
    )


def enrich_events(
    events: DataFrame,
    risk: DataFrame,
    lookup_table: DataFrame | StagedData,
    join_key: str = "customer",
    how: str = "inner",
) -> DataFrame:
    """Join events parsed from ``risk`` to a lookup table by email. The events must retain their message ID columns."""
    return skew_aware_join(
        events,
        lookup_table,
        join_key,
        how=how,
        row_id=MESSAGE_ID_COLUMNS,
        sample=sample_event_keys(risk),
    )


def join_all_records(
    events: DataFrame,
    store: DataFrame,
    sample: DataFrame,
    row_id: Sequence[str] = MESSAGE_ID_COLUMNS,
) -> DataFrame:
    """Join each event to every record of its customer, adding that record's ``birthYear``.

    Most saves repeat the same year, so records are pre-aggregated to a count per customer and year, and rows are
    replicated after the join. ``sample`` and ``row_id`` are passed to :func:`~riskweave.operators.skew.skew_aware_join`.
    """
    save_counts = (
        extract_birth_years(store)
        .groupBy("customer", "birthYear")
        .agg(F.count("*").alias("saves"))
    )
    staged_counts = stage(save_counts, most=F.max("saves"))
    matched = skew_aware_join(
        events, staged_counts, "customer", row_id=row_id, sample=sample
    )
    return replicate_rows(matched, "saves", staged_counts.measures["most"] or 0)


def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk graph's join in batch mode, matching every event to every record with the same email."""
    recording = Recording(spark, data_dir)
    risk = recording.risk
    joined = join_all_records(
        _parse_events(risk), recording.store, sample_event_keys(risk)
    )
    return joined.select(
        "customer", "score", F.col("customer").alias("email"), "birthYear"
    )


def join_latest_birth_year(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Join each event to its customer's latest known birth year, dropping events that have none."""
    return enrich_events(
        _parse_events(risk), risk, get_latest_birth_years(store)
    ).select(*EVENT_COLUMNS, "birthYear")


def risk_join_current_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the current birth year, without the duplicates caused by repeated saves."""
    recording = Recording(spark, data_dir)
    return join_latest_birth_year(recording.risk, recording.store)


def join_records_as_of(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Add the timestamp and birth year of the customer's latest record at or before each event, if any.

    Events and records are unioned into one timeline and the latest record is forward-filled, which avoids
    comparing each event with all of its customer's records.
    """

    def union_events_and_records(
        risk_messages: DataFrame, birth_years: DataFrame
    ) -> DataFrame:
        events = decode.parse_customer_events(risk_messages, "score").select(
            *EVENT_COLUMNS, "msg_ts", F.lit(True).alias("is_event")
        )
        record = F.struct(*LOG_ORDER, "birthYear").alias("record")
        records = birth_years.select(
            "customer", *LOG_ORDER, F.lit(False).alias("is_event"), record
        )
        return records.unionByName(events, allowMissingColumns=True)

    birth_years = stage(extract_birth_years(store)).rows
    combined = union_events_and_records(risk, birth_years)
    sample = union_events_and_records(
        sample_for_skew(risk), sample_for_skew(birth_years)
    )
    timeline = Timeline.of_probed(
        combined, sample, ["customer"], ["msg_ts", "is_event", *MESSAGE_ID_COLUMNS]
    )
    return (
        timeline.with_max_before(in_force=F.col("record"))
        .rows.filter("is_event")
        .select(
            *EVENT_COLUMNS,
            F.col("in_force.msg_ts").alias("record_ts"),
            "in_force.birthYear"
        )
    )


def risk_join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the customer record that was current when they were sent."""
    recording = Recording(spark, data_dir)
    return join_records_as_of(recording.risk, recording.store)


def join_on_normalized_email(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Join each event to the latest record with a birth year, ignoring email case and surrounding spaces."""
    normalized_email = normalize_email(F.col("customer"))
    latest_records = (
        extract_birth_years(store)
        .filter(F.col("birthYear").isNotNull() & (normalized_email != ""))
        .groupBy(normalized_email.alias("folded"))
        .agg(
            latest_by_log_position(
                F.struct(F.col("customer").alias("email"), "birthYear")
            ).alias("record")
        )
        .select("folded", "record.*")
    )
    matched = enrich_events(
        _parse_events(risk).withColumn("folded", normalized_email),
        risk,
        latest_records,
        "folded",
    )
    return matched.select(*EVENT_COLUMNS, "email", "birthYear")


def risk_join_folded_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events matched to records by email, ignoring case and surrounding spaces."""
    recording = Recording(spark, data_dir)
    return join_on_normalized_email(recording.risk, recording.store)


def find_unmatched_events(
    risk: DataFrame, store: DataFrame, export: DataFrame
) -> DataFrame:
    """Return the events whose customer has no record, labelled with a ``cause``.

    The cause is ``export_only`` if the export contains the email, ``spelling`` if a record matches after
    email normalisation, and ``unknown`` otherwise.
    """
    known_customers = stage(get_known_customers(store))
    export_emails = export.select(
        F.col("email").alias("customer"), F.lit("export_only").alias("exported")
    ).distinct()
    normalized_email = normalize_email(F.col("customer")).alias("folded")
    known_normalized = known_customers.rows.select(
        normalized_email, F.lit("spelling").alias("misspelt")
    ).distinct()

    unmatched = enrich_events(
        _parse_events(risk), risk, known_customers, how="left_anti"
    )
    unmatched = enrich_events(unmatched, risk, export_emails, how="left")
    unmatched = enrich_events(
        unmatched.select("*", normalized_email),
        risk,
        known_normalized,
        "folded",
        how="left",
    )
    return unmatched.select(
        *EVENT_COLUMNS,
        F.coalesce("exported", "misspelt", F.lit("unknown")).alias("cause")
    )


def unmatched_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the inner join silently drops, with the likely cause."""
    recording = Recording(spark, data_dir)
    return find_unmatched_events(recording.risk, recording.store, recording.export)


def suggest_typo_corrections(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Pair each unmatched ``customer`` with every known ``email`` at edit distance one.

    ``events`` is that customer's event count and ``candidates`` is the number of emails suggested for it.
    """
    known_customers = stage(get_known_customers(store)).rows
    event_counts = (
        decode.parse_customer_events(risk)
        .groupBy("customer")
        .agg(F.count("*").alias("events"))
    )
    unmatched = stage(event_counts.join(known_customers, "customer", "left_anti")).rows
    pairs = find_one_edit_pairs(
        unmatched.select("customer"), known_customers.toDF("email")
    )
    candidate_count = F.count("*").over(Window.partitionBy("customer")).cast("int")
    return pairs.join(unmatched, "customer").withColumn("candidates", candidate_count)


def mistyped_email_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely email corrections for unmatched events."""
    recording = Recording(spark, data_dir)
    return suggest_typo_corrections(recording.risk, recording.store)


def compute_coverage_by_email(risk: DataFrame, store: DataFrame) -> DataFrame:
    """Count events, records, joined rows and events preceding the first record, for each email in either feed."""
    record_stats = stage(
        extract_birth_years(store)
        .groupBy("customer")
        .agg(F.count("*").alias("records"), F.min("msg_ts").alias("first_record_ts"))
    )
    event_stats = (
        enrich_events(
            decode.parse_customer_events(risk), risk, record_stats, how="left"
        )
        .groupBy("customer")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("msg_ts") < F.col("first_record_ts")).alias(
                "early_events"
            ),
        )
    )
    return (
        event_stats.join(record_stats.rows, "customer", "full")
        .fillna(0, ["events", "records", "early_events"])
        .select(
            F.col("customer").alias("email"),
            "events",
            "records",
            (F.col("events") * F.col("records")).alias("joined_rows"),
            "first_record_ts",
            "early_events",
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage between the two feeds for each email."""
    recording = Recording(spark, data_dir)
    return compute_coverage_by_email(recording.risk, recording.store)


def _parse_events(risk: DataFrame) -> DataFrame:
    return decode.parse_customer_events(risk, "score").select(*EVENT_COLUMNS)

"""Registry of the reports, batch jobs and streaming jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskweave.plans import (
    archive,
    arrival,
    cohorts,
    decoding,
    delivery,
    matching,
    models,
    progress,
    quality,
    quarantine,
    store,
    upkeep,
)
from riskweave.streaming import (
    boards,
    drills,
    feeds,
    ingest,
    joins,
    routing,
    sequences,
    windows,
)
from riskweave.streaming.job import StreamJob

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


# Functions of (spark, data_dir).
REPORTS = _index_by_name(
    decoding.customer_risk_view,
    decoding.sorted_set_traffic,
    decoding.sorted_set_changes,
    decoding.first_entry_payloads,
    decoding.customer_records,
    decoding.customer_birth_years,
    decoding.all_entry_customers,
    matching.risk_by_birth_year,
    matching.risk_join_current_customer,
    matching.risk_join_as_of,
    matching.risk_join_folded_email,
    matching.unmatched_risk_events,
    matching.mistyped_email_matches,
    matching.join_coverage,
    quality.store_decode_outcomes,
    quality.payload_field_census,
    quality.entry_list_mismatches,
    quality.incomplete_customers,
    quality.conflicting_birth_years,
    quality.heavy_customers,
    arrival.topic_offset_audit,
    arrival.lateness_limit_losses,
    arrival.arrival_delay_profile,
    arrival.resend_gap_profile,
    arrival.join_state_growth,
    delivery.result_publish_latency,
    delivery.result_topic_audit,
    cohorts.score_percentiles_by_age,
    cohorts.approx_score_quantiles,
    cohorts.score_histogram_by_decade,
    cohorts.cohort_month_totals,
    cohorts.extreme_customers_per_birth_year,
    cohorts.graph_point_sample,
    cohorts.clipped_cohort_baseline,
    progress.customer_risk_summary,
    progress.customer_rolling_score,
    progress.customer_score_trend,
    progress.score_jumps,
    progress.weekly_retention,
    store.sorted_set_replay,
    store.customer_identity_groups,
    models.score_on_age_model,
    models.score_forecast,
    models.decline_prediction,
    models.customer_segments,
)

# Functions of (spark, data_dir, output) that persist tables or checkpoints under `output`.
BATCH_JOBS = _index_by_name(
    archive.archive_file_ingest,
    archive.risk_history_merge,
    archive.risk_result_backfill,
    store.customer_history,
    store.customer_export_messages,
    quarantine.risk_event_rejects,
    quarantine.risk_event_repairs,
    upkeep.daily_score_restatement,
    upkeep.approx_active_customers,
    upkeep.removed_customer_purge,
    feeds.run_all_feeds,
    drills.risk_result_restart,
    drills.risk_result_crash_delivery,
    drills.risk_result_delivery_audit,
    drills.stream_late_drop_report,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        feeds.ScoreFeed,
        feeds.BirthYearFeed,
        feeds.ResultFeed,
        joins.DistinctYearsJoin,
        joins.TimeBoundedJoin,
        joins.ExportJoin,
        ingest.EventLanding,
        ingest.ResendFilter,
        routing.ChangeRouting,
        windows.HourlyCohortScores,
        windows.FeedHealth,
        windows.Sittings,
        windows.SilentCustomers,
        sequences.DeclineAlerts,
        sequences.SmoothedScores,
        sequences.UnmatchedTimeouts,
        boards.CurrentCustomers,
        boards.CustomerBoard,
        boards.RiskGraph,
    )
}

# All of the above as functions of (spark, data_dir). Streaming jobs replay the entire recording.
QUERIES: dict[str, Query] = (
    REPORTS | BATCH_JOBS | {name: job.replay for name, job in STREAM_JOBS.items()}
)

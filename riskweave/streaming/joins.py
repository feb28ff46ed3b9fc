"""Streaming jobs that join risk events with customer data."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.dates import fixed_interval
from riskweave.operators import decode
from riskweave.operators.customers import get_exported_birth_years, extract_birth_years
from riskweave.operators.skew import (
    SaltingPlan,
    prefilter_by_keys,
    skew_aware_join,
    sample_for_skew,
)
from riskweave.schemas import MESSAGE_ID_COLUMNS
from riskweave.storage.files import Files
from riskweave.storage.table import Load
from riskweave.storage.workspace import StagedData, stage
from riskweave.streaming.job import (
    AppendJob,
    BatchTransformJob,
    get_default_salt_buckets,
)

JOIN_KEY = ("customer",)


class JoinJob(AppendJob):
    """A stateful stream-stream join of events and customer records on email.

    Spark does not handle skew in streaming joins, and any key may become hot. Each customer's events are therefore
    salted by message ID, and the far fewer records are replicated to every salt bucket. Keys that are configured as
    hot, or are hot in the backlog, get more buckets, and their records are also salted if there are many. When the
    complete input is known in advance, the other keys are not salted, so each of their records is stored only once.
    """

    @cached_property
    def spreads(self) -> tuple[SaltingPlan, SaltingPlan]:
        """The salting plans for events and records. Persisted on first start, since state partitioning depends on them."""
        files = Files(self.spark)
        path = f"{self.folder}/spreads.json"
        inputs = self.inputs
        if not files.exists(path):
            full_recording = inputs.foreseen
            risk, store = (
                (full_recording.risk_topic, full_recording.store_topic)
                if full_recording
                else (inputs.risk, inputs.store)
            )
            events = decode.parse_customer_events(
                sample_for_skew(risk.backlog(self.spark))
            )
            records = extract_birth_years(sample_for_skew(store.backlog(self.spark)))
            salt_buckets = inputs.event_shares or get_default_salt_buckets(self.spark)
            base_buckets = (
                1 if full_recording and not inputs.event_shares else salt_buckets
            )
            sampled_plan = SaltingPlan.measure(
                events, JOIN_KEY, base_buckets, least_shares=salt_buckets
            )
            event_plan = sampled_plan.with_hot(self.spark, inputs.busy_accounts)
            plans = [
                event_plan,
                SaltingPlan.measure(records, JOIN_KEY, least_slots=salt_buckets),
            ]
            files.create_json(
                path,
                [{"hot": list(plan.hot.items()), "base": plan.base} for plan in plans],
            )
        event_plan, record_plan = (
            SaltingPlan(JOIN_KEY, dict(plan["hot"]), plan["base"])
            for plan in files.read_json(path)
        )
        return event_plan, record_plan

    def join(
        self,
        events: DataFrame,
        records: DataFrame,
        *conditions: Column,
        ids: bool = False,
    ) -> DataFrame:
        """Inner join events to records on the salted ``customer`` key and any additional conditions.

        An event's message ID determines its salt, and is kept in the join state only if ``ids`` is set.
        """
        event_plan, record_plan = self.spreads
        events = events.withColumn(
            "event_share", event_plan.one_share(*MESSAGE_ID_COLUMNS)
        ).drop(*(() if ids else MESSAGE_ID_COLUMNS))
        records = records.withColumn(
            "record_share", record_plan.one_share(*records.columns)
        ).drop(*MESSAGE_ID_COLUMNS)
        events = record_plan.with_every_share(events, "for_record_share")
        records = event_plan.with_every_share(
            records, "for_event_share"
        ).withColumnRenamed("customer", "email")
        key_conditions = [
            F.col("customer") == F.col("email"),
            F.col("event_share") == F.col("for_event_share"),
            F.col("for_record_share") == F.col("record_share"),
        ]
        return events.join(records, [*key_conditions, *conditions])


class DistinctYearsJoin(JoinJob):
    """Joins each event once to each distinct birth year of its customer, however often the record is saved."""

    name = "stream_join_distinct_years"

    def build(self) -> DataFrame:
        events = decode.parse_customer_events(self.risk, "score").select(
            *MESSAGE_ID_COLUMNS, "customer", "score"
        )
        # Deduplicate within each salt bucket first, so that a hot key's duplicates do not all go to one task.
        salt = self.spreads[0].one_share(*MESSAGE_ID_COLUMNS).alias("share")
        birth_years = (
            extract_birth_years(self.store)
            .select("customer", "birthYear", salt)
            .distinct()
            .drop("share")
            .distinct()
        )
        return self.join(events, birth_years, ids=True).select(
            *events.columns, "birthYear"
        )


def stream_join_distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events joined to birth years, without duplicates from re-saved customer records."""
    return DistinctYearsJoin.replay(spark, data_dir)


class TimeBoundedJoin(JoinJob):
    """Joins each event to its customer's records from 30 days before the event to one hour after it.

    The time range condition lets Spark evict messages that can no longer match, which keeps the state bounded.
    """

    name = "stream_join_time_bounded"
    look_back = timedelta(days=30)
    look_ahead = timedelta(hours=1)

    def build(self) -> DataFrame:
        event_ts = F.col("event_ts")
        events = decode.parse_customer_events(
            self.on_time(self.risk), "score"
        ).withColumnRenamed("msg_ts", "event_ts")
        records = extract_birth_years(self.on_time(self.store)).withColumnRenamed(
            "msg_ts", "record_ts"
        )
        in_range = F.col("record_ts").between(
            event_ts - fixed_interval(self.look_back),
            event_ts + fixed_interval(self.look_ahead),
        )
        joined_df = self.join(
            events.select(*MESSAGE_ID_COLUMNS, "customer", "score", event_ts),
            records,
            in_range,
        )
        return joined_df.select("customer", "score", event_ts, "birthYear", "record_ts")


def stream_join_time_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events joined to the customer records within their time range."""
    return TimeBoundedJoin.replay(spark, data_dir)


def stage_birth_years(export: DataFrame) -> StagedData:
    """Stage the exported birth years, sorted by email within partitions so that selective reads skip most pages."""
    return stage(get_exported_birth_years(export).sortWithinPartitions("customer"))


def join_exported_birth_year(
    events: DataFrame, birth_years: StagedData, how: str
) -> DataFrame:
    """Join a micro-batch of events to the output of :func:`stage_birth_years`.

    An export too large to broadcast is first filtered to the batch's emails, so it is shuffled only when the batch
    is of comparable size. Hot keys are then detected from that batch.
    """
    if not birth_years.fits_broadcast:
        events = stage(events).rows
        birth_years = stage(prefilter_by_keys(birth_years.rows, events, "customer"))
    return skew_aware_join(
        events, birth_years, "customer", how=how, row_id=MESSAGE_ID_COLUMNS
    )


class ExportJoin(BatchTransformJob):
    """Enriches each event with its customer's birth year from the export, using a stateless stream-static join."""

    name = "stream_static_join"
    columns = "partition_id bigint, msg_offset bigint, customer string, score float, birthYear int"

    def prepare(self) -> None:
        self.years = stage_birth_years(self.export)

    def build(self) -> DataFrame:
        return decode.parse_customer_events(self.risk, "score").select(
            *MESSAGE_ID_COLUMNS, "customer", "score"
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        self.deliver(join_exported_birth_year(batch_df, self.years, "inner"), load_id)


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of customers in the export, enriched with their birth year."""
    return ExportJoin.replay(spark, data_dir)

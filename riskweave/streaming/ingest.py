"""Streaming jobs that ingest the risk topic into storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import sha256_digest
from riskweave.operators import decode
from riskweave.schemas import MESSAGE_ID_COLUMNS, RISK_EVENT_FIELDS, to_ddl
from riskweave.storage.table import Load
from riskweave.streaming.job import AppendJob, BatchTransformJob
from riskweave.streaming.sinks import FolderSink, Sink


class EventLanding(AppendJob):
    """Writes valid readings to ``zone=readings``, partitioned by date, and invalid messages to ``zone=quarantine``.

    Both zones share one sink, so each payload is parsed once and each batch commits to both atomically.
    """

    name = "risk_event_landing"
    layout = ("zone", "riskDate")

    def default_sink(self, spark: SparkSession, folder: str) -> Sink:
        return FolderSink(f"{folder}/output", self.layout)

    def build(self) -> DataFrame:
        is_valid = F.col("reason").isNull()
        classified_df = decode.validate_events(self.risk).select(
            *MESSAGE_ID_COLUMNS,
            "msg_ts",
            *(F.when(is_valid, F.col(name)).alias(name) for name in RISK_EVENT_FIELDS),
            F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
            "reason",
            F.when(is_valid, "readings").otherwise("quarantine").alias("zone"),
        )
        return classified_df.hint("rebalance", *self.layout)

    def result(self) -> DataFrame:
        return self._zone("readings").select(
            *MESSAGE_ID_COLUMNS, "msg_ts", *RISK_EVENT_FIELDS
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid messages with their raw payload and the first validation check they failed."""
        return self._zone("quarantine").select(
            *MESSAGE_ID_COLUMNS, "msg_ts", "msg_value", "reason"
        )

    def _zone(self, zone: str) -> DataFrame:
        return self.delivered().filter(F.col("zone") == zone)


def risk_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings from the landing table."""
    return EventLanding.replay(spark, data_dir)


class ResendFilter(BatchTransformJob):
    """Deduplicates events that have a customer by payload, however far apart the duplicates arrive.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a payload to one task, so a producer stuck
    in a retry loop could overload it. An aggregation combines the duplicates map-side, before the shuffle.
    """

    name = "stream_dedup_events"
    columns = to_ddl(RISK_EVENT_FIELDS)
    output_mode = "update"

    def build(self) -> DataFrame:
        # In a stream this is the checkpointed batch timestamp, so it identifies the batch even on a retry.
        batch_time = F.current_timestamp()
        return (
            decode.parse_customer_events(self.risk, "score", "riskDate")
            .select(
                sha256_digest(F.col("msg_value")).alias("digest"),
                *RISK_EVENT_FIELDS,
                batch_time.alias("batch"),
            )
            .groupBy("digest", "customer", "riskDate")
            .agg(
                F.max("score").alias("score"),
                (F.min("batch") == F.max("batch")).alias("is_new"),
            )
            .filter("is_new")
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        self.deliver(batch_df, load_id)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events deduplicated by payload."""
    return ResendFilter.replay(spark, data_dir)

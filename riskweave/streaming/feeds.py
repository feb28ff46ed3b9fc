"""The three core feeds: risk scores, birth years, and the joined results behind the risk graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import decode, encode
from riskweave.operators.customers import extract_birth_years
from riskweave.plans.decoding import (
    decode_complete_birth_years,
    decode_event_scores,
    register_risk_view,
    register_store_views,
)
from riskweave.schemas import MESSAGE_ID_COLUMNS
from riskweave.sources.recording import Recording
from riskweave.storage.workspace import allocate_temp_folder, get_shared_folder
from riskweave.streaming.job import AppendJob, Inputs, run_concurrently
from riskweave.streaming.joins import JoinJob
from riskweave.streaming.sinks import ConsoleSink, FolderSink, Sink


class ConsoleFeed(AppendJob):
    """A feed for inspecting a topic. With a console sink, each start uses a new checkpoint and reads from the beginning."""

    def default_sink(self, spark: SparkSession, folder: str) -> Sink:
        return ConsoleSink.under(spark, folder)

    def checkpoint(self) -> str:
        if isinstance(self.sink, ConsoleSink):
            return allocate_temp_folder(self.spark, f"{self.name}-progress")
        return super().checkpoint()

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the feed over a recording and return all rows written to the console sink."""
        feed = cls(
            spark,
            Inputs.of(Recording(spark, data_dir)),
            allocate_temp_folder(spark, cls.name),
        )
        feed.drain()
        return (
            spark.read.schema(feed.rows.schema)
            .parquet(feed.sink.transcript)
            .drop("batch")
        )


class ScoreFeed(ConsoleFeed):
    """Prints the customer and score of every risk message. Both are null for malformed payloads."""

    name = "risk_score_feed"

    def build(self) -> DataFrame:
        return decode_event_scores(self.risk)


def risk_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and score of each event."""
    return ScoreFeed.replay(spark, data_dir)


class BirthYearFeed(ConsoleFeed):
    """Prints the email and birth year (a four-digit string) of every record with no missing fields."""

    name = "birth_year_feed"

    def build(self) -> DataFrame:
        return decode_complete_birth_years(self.store)


def birth_year_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birth year of each complete customer record."""
    return BirthYearFeed.replay(spark, data_dir)


class SqlFeed(ConsoleFeed):
    """Runs a SQL statement over views of the configured topics and prints the new and updated rows."""

    name = "sql_feed"

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        statement: str,
        output_mode: str = "append",
    ):
        super().__init__(spark, inputs, get_shared_folder(spark))
        self.statement = statement
        self.output_mode = output_mode

    def build(self) -> DataFrame:
        if self.inputs.risk:
            register_risk_view(self.risk)
        if self.inputs.store:
            register_store_views(self.store)
        return self.spark.sql(self.statement)


class ResultFeed(JoinJob):
    """Joins events to customer records on email and publishes a keyed JSON message for each match.

    Either side may arrive first, with an unbounded delay between them, so join state is never evicted.
    """

    name = "risk_result_feed"

    def build(self) -> DataFrame:
        events = decode.parse_customer_events(self.risk, "score").select(
            *MESSAGE_ID_COLUMNS, "customer", "score"
        )
        records = extract_birth_years(self.store).drop("msg_ts")
        return self.join(events, records).select(*encode.encode_result_message())


def risk_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result messages consumed by the graph application."""
    return ResultFeed.replay(spark, data_dir)


# Maps each core feed to the output column that holds the email.
CORE_FEEDS = {ScoreFeed: "customer", BirthYearFeed: "email", ResultFeed: "key"}


def run_all_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the core feeds concurrently into separate folders, and return row and distinct email counts per feed."""
    inputs = Inputs.of(Recording(spark, data_dir))
    folder = output or allocate_temp_folder(spark, "feeds")
    feeds = [
        feed_cls(
            spark,
            inputs,
            f"{folder}/{feed_cls.name}",
            FolderSink(f"{folder}/{feed_cls.name}/output"),
        )
        for feed_cls in CORE_FEEDS
    ]
    run_concurrently(feeds, until_drained=True)
    feed_counts = (
        feed.delivered().agg(
            F.lit(feed.name).alias("job"),
            F.count("*").alias("delivered"),
            F.count_distinct(email_col).alias("emails"),
        )
        for feed, email_col in zip(feeds, CORE_FEEDS.values(), strict=True)
    )
    return reduce(DataFrame.union, feed_counts)

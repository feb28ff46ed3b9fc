"""Streaming jobs that maintain live tables keyed by customer.

Rows are merged by sums and by latest log position. Both are order-independent, so the jobs need no watermark
and no state other than the table. Each batch appends a row for every customer it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.numbers import is_finite, square, weighted_mean
from riskweave.functions.ordering import positioned_value_type, with_log_position
from riskweave.operators import decode
from riskweave.operators.customers import (
    extract_non_null_birth_years,
    get_latest_export_records,
)
from riskweave.schemas import CUSTOMER_FIELDS, to_ddl, select_fields
from riskweave.storage.merged import MergeOnReadTable
from riskweave.storage.table import Load, Table
from riskweave.storage.workspace import stage
from riskweave.streaming.job import Inputs, TableJob

_DETAIL_FIELDS = select_fields(CUSTOMER_FIELDS, "customerName", "phone", "birthDay")


class CurrentCustomers(TableJob):
    """Maintains each customer's current details by applying later saves to the export, field by field."""

    name = "customer_upsert"

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        saved_fields_ddl = to_ddl(
            {
                name: positioned_value_type(data_type)
                for name, data_type in _DETAIL_FIELDS.items()
            }
        )
        schema = f"email string, exported struct<{to_ddl(_DETAIL_FIELDS)}>, {saved_fields_ddl}"
        self.customers = MergeOnReadTable(
            spark, f"{folder}/customers", schema, "email", _get_latest_details
        )

    def prepare(self) -> None:
        export_df = get_latest_export_records(self.export).select(
            "email", F.struct(*_DETAIL_FIELDS).alias("exported")
        )
        self.customers.add(
            export_df.withColumns(dict.fromkeys(_DETAIL_FIELDS, F.lit(None))),
            Load("export"),
        )

    def build(self) -> DataFrame:
        saved_cols = (
            with_log_position(F.col(name)).alias(name) for name in _DETAIL_FIELDS
        )
        return decode.parse_customer_saves(self.store).select("email", *saved_cols)

    def apply(self, batch: DataFrame, load: Load) -> None:
        self.customers.add(
            _get_latest_details(batch).withColumn("exported", F.lit(None)), load
        )

    def result(self) -> DataFrame:
        current_cols = [
            F.coalesce(f"{name}.value", f"exported.{name}").alias(name)
            for name in _DETAIL_FIELDS
        ]
        status = (
            F.when(F.col("exported").isNull(), "new")
            .when(F.struct(*current_cols) == F.col("exported"), "unchanged")
            .otherwise("changed")
        )
        return self.customers.read().select(
            "email", *current_cols, status.alias("status")
        )


def _get_latest_details(rows: DataFrame) -> DataFrame:
    return rows.groupBy("email").agg(
        *(F.max(name).alias(name) for name in rows.drop("email").columns)
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customers, each marked as new, changed or unchanged since the export."""
    return CurrentCustomers.replay(spark, data_dir)


class CustomerBoard(TableJob):
    """Maintains one row per customer with the latest score and birth year, updated by either stream."""

    name = "stream_customer_board"

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        schema = f"customer string, readings bigint, score {positioned_value_type('float')}, year {positioned_value_type('int')}"
        self.board = MergeOnReadTable(
            spark, f"{folder}/board", schema, "customer", _aggregate_board_rows
        )

    def build(self) -> DataFrame:
        scores = decode.readings(self.risk).select(
            "customer", with_log_position(F.col("score")).alias("score")
        )
        birth_years = extract_non_null_birth_years(self.store).select(
            "customer", with_log_position(F.col("birthYear")).alias("year")
        )
        updates = scores.unionByName(birth_years, allowMissingColumns=True)
        return updates.withColumn("readings", F.col("score").isNotNull().cast("int"))

    def apply(self, batch: DataFrame, load: Load) -> None:
        self.board.add(_aggregate_board_rows(batch), load)

    def result(self) -> DataFrame:
        return self.board.read().select(
            "customer",
            F.col("year.value").alias("birthYear"),
            "readings",
            F.col("score.value").alias("latest_score"),
            F.col("score.msg_ts").alias("latest_ts"),
        )


def _aggregate_board_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer").agg(
        F.sum("readings").alias("readings"),
        F.max("score").alias("score"),
        F.max("year").alias("year"),
    )


def stream_customer_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's birth year, reading count and latest score."""
    return CustomerBoard.replay(spark, data_dir)


class RiskGraph(TableJob):
    """Maintains score statistics per birth year over all joined pairs that the result feed publishes.

    The pairs are never materialized. For each customer, the ``summaries`` table holds one row with the moments
    of their scores (``birthYear`` is null) and one row per birth year with the record count. A customer's
    moments contribute to a year once per record. Each batch updates the statistics incrementally with only its
    new pairs, which requires the summaries of the customers in that batch.
    """

    name = "stream_risk_graph"

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        min_max_ddl = "min_score float, max_score float"
        summary_schema = f"customer string, birthYear int, count bigint, mean double, variance double, {min_max_ddl}"
        stats_schema = f"birthYear int, points bigint, mean_score double, sd_score double, {min_max_ddl}"
        self.summaries = MergeOnReadTable(
            spark, f"{folder}/summaries", summary_schema, "customer", _merge_summaries
        )
        self.figures = Table(spark, f"{folder}/figures", stats_schema)

    def build(self) -> DataFrame:
        scores = decode.parse_customer_events(self.risk, "score").filter(
            is_finite(F.col("score"))
        )
        birth_years = extract_non_null_birth_years(self.store).select(
            "customer", "birthYear"
        )
        return scores.select("customer", "score").unionByName(
            birth_years, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        if self.summaries.has_loaded(load):
            return
        summaries = batch.groupBy("customer", "birthYear").agg(
            F.count("*").alias("count"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("variance"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        new_df = stage(summaries).rows
        # Commit the statistics first, because the new pairs are computed from the pre-batch summaries.
        if not self.figures.has_loaded(load):
            moments = _compute_pair_moments(new_df, new_df)
            if self.figures.version:
                old_df = stage(self.summaries.read_for(new_df)).rows
                moments = (
                    moments.union(_compute_pair_moments(new_df, old_df))
                    .union(_compute_pair_moments(old_df, new_df))
                    .unionByName(_stats_to_moments(self.figures.read()))
                )
            self.figures.replace(_aggregate_stats_by_year(moments), load)
        self.summaries.add(new_df, load)

    def result(self) -> DataFrame:
        return self.figures.read()


def _pooled_moment_aggregates() -> list[Column]:
    """Return aggregates that pool moments around a precomputed ``pooled_mean``, avoiding catastrophic cancellation."""
    count = F.col("count")
    return [
        F.sum(count).alias("count"),
        F.max("pooled_mean").alias("mean"),
        weighted_mean(
            F.col("variance") + square(F.col("mean") - F.col("pooled_mean")), count
        ).alias("variance"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    ]


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    window = Window.partitionBy("customer", "birthYear")
    pooled_mean = F.sum(F.col("mean") * F.col("count")).over(window) / F.sum(
        "count"
    ).over(window)
    return (
        summaries.withColumn("pooled_mean", pooled_mean)
        .groupBy("customer", "birthYear")
        .agg(*_pooled_moment_aggregates())
    )


def _compute_pair_moments(
    score_summaries: DataFrame, record_summaries: DataFrame
) -> DataFrame:
    """Compute moments per customer and birth year for the join of one summary set's scores with another's records."""
    count = F.col("count")
    has_birth_year = F.col("birthYear").isNotNull()
    record_counts = record_summaries.filter(has_birth_year).select(
        "customer", "birthYear", count.alias("records")
    )
    joined_df = (
        score_summaries.filter(~has_birth_year)
        .drop("birthYear")
        .join(record_counts, "customer")
    )
    return joined_df.withColumn("count", count * F.col("records")).drop(
        "customer", "records"
    )


def _stats_to_moments(stats: DataFrame) -> DataFrame:
    variance = F.zeroifnull(
        square(F.col("sd_score")) * (F.col("points") - 1) / F.col("points")
    )
    moments = stats.withColumn("variance", variance).withColumnsRenamed(
        {"points": "count", "mean_score": "mean"}
    )
    return moments.drop("sd_score")


def _aggregate_stats_by_year(moments: DataFrame) -> DataFrame:
    count = F.col("count")
    # Safe to broadcast: there is at most one row per calendar year.
    pooled_means = F.broadcast(
        moments.groupBy("birthYear").agg(
            weighted_mean(F.col("mean"), count).alias("pooled_mean")
        )
    )
    return (
        moments.join(pooled_means, "birthYear")
        .groupBy("birthYear")
        .agg(*_pooled_moment_aggregates())
        .withColumn(
            "sd_score", F.sqrt(F.try_divide(F.col("variance") * count, count - 1))
        )
        .withColumnsRenamed({"count": "points", "mean": "mean_score"})
    )


def stream_risk_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score statistics per birth year for the risk graph."""
    return RiskGraph.replay(spark, data_dir)

"""Routing of the store's change stream into one table per content type."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import from_base64
from riskweave.operators import decode
from riskweave.schemas import CUSTOMER_SET, EXERCISE_SET, MESSAGE_ID_COLUMNS
from riskweave.storage.batches import BatchFolder
from riskweave.storage.files import Files, OwnFolder
from riskweave.storage.table import Load
from riskweave.streaming.job import Inputs, TableJob

ROUTES = ("quarantine", "removal", "write", "customer", "exercise", "other")

_ITEM_SCHEMA = (
    "partition_id bigint, msg_offset bigint, item_no int, route string, store_key string, content string, "
    "email string, steps bigint, duration_ms bigint, msg_value binary"
)
_ENVELOPE_FIELDS = {
    **decode.KEY_AND_ELEMENT_FIELDS,
    "members": "array<string>",
    "value": "string",
}
_CONTENT_FIELDS = {
    "email": "string",
    "customer": "struct<email: string>",
    **dict.fromkeys(["steps", "startTime", "stopTime"], "bigint"),
}


def route_items(store_df: DataFrame) -> DataFrame:
    """Explode each message into one decoded row per item, tagged with the first matching route in ``ROUTES``.

    Items come from the message's sorted set entries, falling back to its removed members, then its single value. An
    empty list yields one malformed item, so no message is dropped. Only quarantined items keep ``msg_value``.
    """
    items = F.coalesce("zSetEntries.element", "members", F.array("value"))
    exploded_df = decode.with_json_fields(
        store_df, decode.payload_text(), _ENVELOPE_FIELDS
    ).select(
        *MESSAGE_ID_COLUMNS,
        "msg_value",
        decode.set_name().alias("store_key"),
        F.when(
            F.col("zSetEntries").isNull(),
            F.nvl2("members", F.lit("removal"), F.lit("write")),
        ).alias("plain_route"),
        F.posexplode_outer(F.transform(items, from_base64)).alias("item_no", "content"),
    )
    key = F.col("store_key")
    content = F.col("content")
    member_route = (
        F.when(key == CUSTOMER_SET, "customer")
        .when(key == EXERCISE_SET, "exercise")
        .otherwise("other")
    )
    quarantine_route = F.when(key.isNull() | content.isNull(), "quarantine")
    routed_df = exploded_df.withColumn(
        "route", F.coalesce(quarantine_route, "plain_route", member_route)
    )

    is_customer = F.col("route") == "customer"
    is_exercise = F.col("route") == "exercise"
    return decode.with_json_fields(
        routed_df, F.when(is_customer | is_exercise, content), _CONTENT_FIELDS
    ).select(
        *MESSAGE_ID_COLUMNS,
        F.zeroifnull("item_no").alias("item_no"),
        "route",
        key,
        content,
        F.when(is_customer, F.col("email"))
        .when(is_exercise, F.col("customer.email"))
        .alias("email"),
        F.when(is_exercise, F.col("steps")).alias("steps"),
        F.when(is_exercise, F.try_subtract("stopTime", "startTime")).alias(
            "duration_ms"
        ),
        F.when(F.col("route") == "quarantine", F.col("msg_value")).alias("msg_value"),
    )


class ChangeRouting(TableJob):
    """Appends each item in the store's change stream to its route's table, exactly once.

    Each batch is parsed and written to a staging folder once. Each table then commits its partition idempotently.
    """

    name = "store_change_routing"

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        super().__init__(spark, inputs, folder)
        self.tables = {
            route: BatchFolder(spark, f"{folder}/{route}", _ITEM_SCHEMA)
            for route in ROUTES
        }

    def build(self) -> DataFrame:
        return route_items(self.store)

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        staging_dir = OwnFolder(self.spark, self.folder, "_draft")
        batch_df.withColumn("table", F.col("route")).write.partitionBy("table").parquet(
            staging_dir.path
        )
        for partition in Files(self.spark).names(staging_dir.path):
            self.tables[partition.removeprefix("table=")].adopt(
                f"{staging_dir.path}/{partition}", load_id.number
            )
        staging_dir.remove()

    def result(self) -> DataFrame:
        return reduce(
            DataFrame.union, (table.read() for table in self.tables.values())
        ).drop("msg_value")


def store_change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store topic's customers, exercises, other members, removals, plain writes and quarantined items."""
    return ChangeRouting.replay(spark, data_dir)

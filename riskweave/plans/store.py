"""Batch jobs on the store's change feed: sorted set replay, customer history, backfill and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.numbers import is_finite
from riskweave.functions.text import from_base64
from riskweave.operators import decode, encode
from riskweave.operators.components import connected_components
from riskweave.operators.customers import get_known_customers, get_latest_export_records
from riskweave.operators.skew import skew_aware_join
from riskweave.operators.timeline import Timeline
from riskweave.schemas import CUSTOMER_FIELDS, LOG_ORDER
from riskweave.sources.recording import Recording
from riskweave.storage.outputs import publish
from riskweave.storage.workspace import stage

CUSTOMER_DETAIL_COLUMNS = ("customerName", "phone", "birthDay")

# Producers capitalize "incr" and "score" inconsistently, so the replay must parse both variants.
_COMMAND_FIELDS = {
    "key": "string",
    "existType": "string",
    "incr": "boolean",
    "Incr": "boolean",
    "zSetEntries": "array<struct<element: string, score: float, Score: float>>",
    "members": "array<string>",
}
_COMMAND_COLUMNS = ("key", "existType", "incr", "capital_incr", "entries", "members")
_ENTRIES_SCHEMA = "array<struct<element: string, score: float, capital_score: float>>"
_MEMBER_KEY = ("set_name", "member")
_COMMAND_ORDER = (*LOG_ORDER, "entry_no")


def replay_sorted_sets(store_df: DataFrame) -> DataFrame:
    """Return the members and scores of every sorted set after all additions, increments and removals.

    Commands are not executed sequentially. A member exists if and only if the last command that could create or
    remove it was not a removal, which determines the effect of each command. Its final score is the last value
    set plus any later increments.
    """
    is_removal = F.col("removes")
    exist_type = F.col("existType")
    is_update_only = exist_type.eqNullSafe("XX")
    is_insert_only = exist_type.eqNullSafe("NX")
    timeline = Timeline.of(
        _explode_member_commands(store_df), _MEMBER_KEY, _COMMAND_ORDER
    ).with_max_before(
        decisive=F.when(
            is_removal | ~is_update_only, F.struct(*_COMMAND_ORDER, "removes")
        )
    )
    member_exists = F.col("decisive.removes").eqNullSafe(False)
    is_applied = is_removal | F.when(member_exists, ~is_insert_only).otherwise(
        ~is_update_only
    )
    reset_position = F.when(
        is_applied & (is_removal | ~member_exists | ~F.col("adds")),
        F.struct(*_COMMAND_ORDER),
    )
    segments_df = (
        timeline.with_max_before(earlier_reset=reset_position)
        .rows.filter(is_applied)
        .groupBy(
            *_MEMBER_KEY, F.coalesce(reset_position, "earlier_reset").alias("since")
        )
        .agg(F.sum("score").alias("score"))
    )
    # A segment that starts with a removal has a null score, so removed members are dropped.
    return (
        segments_df.groupBy(*_MEMBER_KEY)
        .agg(F.max_by("score", "since").alias("member_score"))
        .dropna()
    )


def _explode_member_commands(store_df: DataFrame) -> DataFrame:
    """Explode store commands into one row per valid entry or removed member."""
    commands_df = decode.with_json_fields(
        store_df, decode.payload_text(), _COMMAND_FIELDS, _COMMAND_COLUMNS
    )
    null_score = F.lit(None).cast("float")
    removed_entries = F.transform(
        "members", lambda member: F.struct(member, null_score, null_score)
    )
    entries_df = commands_df.select(
        *LOG_ORDER,
        "key",
        "existType",
        F.coalesce("incr", "capital_incr", F.lit(False)).alias("adds"),
        F.col("entries").isNull().alias("removes"),
        F.posexplode(
            F.coalesce(
                F.col("entries").cast(_ENTRIES_SCHEMA),
                removed_entries.cast(_ENTRIES_SCHEMA),
            )
        ).alias("entry_no", "entry"),
    )
    decoded_key = F.struct(
        decode.set_name().alias("set_name"),
        from_base64(F.col("entry.element")).alias("member"),
    )
    return (
        entries_df.withColumn("score", F.coalesce("entry.score", "entry.capital_score"))
        .filter(F.col("removes") | is_finite(F.col("score")))
        .select(
            F.inline(F.array(decoded_key)),
            *_COMMAND_ORDER,
            "existType",
            "adds",
            "removes",
            "score",
        )
        .dropna(subset=_MEMBER_KEY)
    )


def sorted_set_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store's sorted sets from its change feed."""
    return replay_sorted_sets(Recording(spark, data_dir).store)


def build_customer_versions(store_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per email, collapsing consecutive saves with identical details into one version."""
    details = F.struct(*CUSTOMER_DETAIL_COLUMNS)
    timeline = (
        Timeline.of(
            decode.parse_customer_saves(store_df).select(*CUSTOMER_FIELDS, *LOG_ORDER),
            ["email"],
            LOG_ORDER,
        )
        .with_previous("previous", details, depth=1)
        .with_columns(opens=(~details.eqNullSafe(F.col("previous")[0])).cast("int"))
        .with_sum_before(opened=F.col("opens"))
    )
    version = (F.col("opened") + F.col("opens")).cast("int").alias("version")
    versions_df = stage(
        timeline.rows.groupBy("email", version, *CUSTOMER_DETAIL_COLUMNS).agg(
            F.min("msg_ts").alias("valid_from"), F.count("*").alias("saves")
        )
    ).rows
    valid_to_df = versions_df.select(
        "email",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions_df.join(valid_to_df, ["email", "version"], "left").select(
        "email", "version", *CUSTOMER_DETAIL_COLUMNS, "valid_from", "valid_to", "saves"
    )


def customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history table of customer versions and return it."""
    return publish(build_customer_versions(Recording(spark, data_dir).store), output)


def build_missing_customer_changes(
    export_df: DataFrame, store_df: DataFrame
) -> DataFrame:
    """Build a change payload, as ``value``, for each exported email that has no record in the change feed."""
    missing_df = get_latest_export_records(export_df).join(
        get_known_customers(store_df).toDF("email"), "email", "left_anti"
    )
    return missing_df.select("email", encode.encode_customer_change().alias("value"))


def customer_export_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the backfill messages that would let the join match export-only customers."""
    recording = Recording(spark, data_dir)
    return publish(
        build_missing_customer_changes(recording.export, recording.store), output
    )


def resolve_identity_groups(store_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return every email with its identity group's canonical (lexicographically smallest) email and size.

    Emails are linked when they share a phone number and birthday, and groups are the connected components of
    those links. A phone number alone is not a match because households share phones. All-zero placeholder
    numbers are ignored.
    """
    identity_columns = ["email", "phone", "birthDay"]
    exported_df = export_df.select("email", "phone", "birth_day").filter(
        F.col("email").isNotNull()
    )
    identities_df = stage(
        decode.parse_records_with_email(store_df)
        .select(*identity_columns)
        .union(exported_df)
        .distinct()
    ).rows
    linkable_df = identities_df.filter(
        F.col("phone").rlike("[1-9]") & F.col("birthDay").isNotNull()
    )
    # Linking each email to one hub yields the same components as linking all pairs, with fewer edges.
    hubs_df = linkable_df.groupBy("phone", "birthDay").agg(
        F.min("email").alias("hub"), F.count("*").alias("emails")
    )
    edges_df = skew_aware_join(
        linkable_df, hubs_df.filter(F.col("emails") > 1), "phone", "birthDay"
    ).select("email", "hub")

    components_df = stage(
        connected_components(edges_df).toDF("email", "component")
    ).rows
    groups_df = components_df.groupBy("component").agg(
        F.min("email").alias("group_email"), F.count("*").alias("group_size")
    )
    return (
        identities_df.select("email")
        .distinct()
        .join(skew_aware_join(components_df, groups_df, "component"), "email", "left")
        .select(
            "email",
            F.coalesce("group_email", "email").alias("group_email"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the emails that belong to the same person."""
    recording = Recording(spark, data_dir)
    return resolve_identity_groups(recording.store, recording.export)

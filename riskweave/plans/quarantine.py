"""Quarantine invalid risk messages and repair those with an unambiguous fix."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import decode
from riskweave.schemas import LOG_ORDER, MESSAGE_ID_COLUMNS, RISK_EVENT_FIELDS
from riskweave.sources.recording import Recording
from riskweave.storage.outputs import publish

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a string (plus its scalar value if the string is a key), a bracket, or the text between those tokens.
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}(?:\s*:\s*(?:{_JSON_STRING_PATTERN}|[\w.+-]++)?)?|[\[\]{{}}]|[^"\[\]{{}}]++'
_QUOTED_SCORE_PATTERN = r'^("score"\s*:\s*)"(-?)0*(\d+(?:\.\d+)?)"\z'
_SLASH_DATE_PATTERN = r'^"riskDate"\s*:\s*"(\d\d?)/(\d\d?)/(\d{4})"\z'
_EPOCH_DATE_PATTERN = r'^"riskDate"\s*:\s*"?(\d{13})"?\z'


def get_rejected_messages(risk_df: DataFrame) -> DataFrame:
    """Return messages that fail validation, with their raw bytes and the first failed check."""
    rejected_df = decode.validate_events(risk_df).filter(F.col("reason").isNotNull())
    return rejected_df.select(*LOG_ORDER, "msg_key", "msg_value", "reason")


def risk_event_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages for repair and replay, and return their IDs, reasons and payload sizes."""
    quarantine_df = publish(
        get_rejected_messages(Recording(spark, data_dir).risk), output
    )
    return quarantine_df.select(
        *MESSAGE_ID_COLUMNS, "reason", F.length("msg_value").alias("payload_bytes")
    )


def repair_messages(rejected_df: DataFrame) -> DataFrame:
    """Fix known producer errors and return the messages that become valid, with the new payload as ``value``.

    ``repairs`` lists the repaired fields: a customer sent as ``Customer``, a quoted score, or a date sent as
    month/day/year or epoch milliseconds. Missing values are never imputed, and the rest of the payload is
    preserved, so distinct events stay distinct.
    """
    invalid_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in RISK_EVENT_FIELDS)
    )
    repaired_payload = _transform_top_level_fields(
        F.make_valid_utf8(decode.payload_text()), _repair_field
    )
    repaired_df = decode.events(rejected_df).select(
        *MESSAGE_ID_COLUMNS,
        invalid_fields.alias("repairs"),
        repaired_payload.alias("value"),
    )
    return (
        decode.with_json_fields(repaired_df, F.col("value"), RISK_EVENT_FIELDS)
        .filter(decode.is_valid_reading())
        .drop(*RISK_EVENT_FIELDS)
    )


def _repair_field(field: Column) -> Column:
    iso_date = (
        F.regexp_replace(field, _SLASH_DATE_PATTERN, "$3-$1-$2")
        .try_cast("date")
        .cast("string")
    )
    epoch_millis = F.regexp_extract(field, _EPOCH_DATE_PATTERN, 1).try_cast("bigint")
    timestamp = F.timestamp_add(
        "MILLISECOND", epoch_millis, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    formatted_date = F.when(field.rlike(_SLASH_DATE_PATTERN), iso_date).otherwise(
        F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    )
    # Swap the "Customer" and "customer" keys so that a null under the correct key cannot shadow the real value.
    case_swapped = F.concat(
        F.translate(F.left(field, F.lit(2)), "Cc", "cC"), F.substr(field, F.lit(3))
    )
    return F.coalesce(
        F.when(
            F.col("customer").isNull() & field.rlike(r'^"[Cc]ustomer"\s*:'),
            case_swapped,
        ),
        F.concat(
            F.regexp_extract(field, r"^[^:]*:\s*", 0),
            F.lit('"'),
            formatted_date,
            F.lit('"'),
        ),
        F.regexp_replace(field, _QUOTED_SCORE_PATTERN, "$1$2$3"),
    )


def _transform_top_level_fields(
    json_text: Column, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the text of each top-level field of a JSON object, leaving nested fields unchanged."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        transformed = F.when(acc["depth"] == 1, transform(token)).otherwise(token)
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], transformed).alias("text")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        append_token,
    )["text"]


def risk_event_repairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the repaired payloads of rejected messages, ready for replay."""
    return publish(
        repair_messages(get_rejected_messages(Recording(spark, data_dir).risk)), output
    )

"""Schemas for the message payloads and the recorded tables."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# JSON payload fields, named exactly as producers send them. Matching is case-sensitive.
RISK_EVENT_FIELDS: Fields = {"customer": "string", "score": "float", "riskDate": "date"}
STORE_CHANGE_FIELDS: Fields = {
    "key": "string",
    "existType": "string",
    "ch": "boolean",
    "incr": "boolean",
    "zSetEntries": "array<struct<element: string, score: float>>",
}
CUSTOMER_FIELDS: Fields = {
    "customerName": "string",
    "email": "string",
    "phone": "string",
    "birthDay": "date",
}

# Names of the store's sorted sets for customers and their exercises.
CUSTOMER_SET = "Customer"
EXERCISE_SET = "Exercise"

MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, msg_ts timestamp, msg_key binary, msg_value binary"
ARRIVAL_SCHEMA = "partition_id bigint, msg_offset bigint, arrived_ts timestamp"
EXPORT_SCHEMA = (
    "member_id bigint, customer_name string, email string, phone string, birth_day date"
)
ARCHIVE_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

LINE_ID_COLUMNS = ("file_name", "line_no")
MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
LOG_ORDER = ("msg_ts", *MESSAGE_ID_COLUMNS)


def to_ddl(fields: Fields) -> str:
    """Format fields as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def select_fields(fields: Fields, *names: str) -> Fields:
    """Return the named fields, or all fields if no names are given."""
    return {name: fields[name] for name in names or fields}

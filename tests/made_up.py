"""Test data builders. All names, emails, phone numbers and malformed payloads here are synthetic."""

import base64
import json
import random
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 1, 1, tzinfo=UTC)
HALF_HOUR = timedelta(minutes=30)

_MESSAGE_SCHEMA = pa.schema(
    {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "msg_ts": pa.timestamp("us", "UTC"),
        "msg_value": pa.binary(),
    }
)
_EXPORT_SCHEMA = pa.schema(
    {
        "member_id": pa.int64(),
        "customer_name": pa.string(),
        "email": pa.string(),
        "phone": pa.string(),
        "birth_day": pa.date32(),
    }
)
_ARRIVAL_SCHEMA = pa.schema(
    {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "arrived_ts": pa.timestamp("us", "UTC"),
    }
)
_RESULT_SCHEMA = _MESSAGE_SCHEMA.append(pa.field("msg_key", pa.binary()))
_ARCHIVE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)


def encode_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def event(customer="ada@x.example", score=1.5, day="2024-01-01", **extra_fields) -> str:
    return json.dumps(
        {"customer": customer, "score": score, "riskDate": day, **extra_fields}
    )


def member(
    email="ada@x.example", born="1950-05-05", name="Ada", phone="5550001"
) -> str:
    return json.dumps(
        {"customerName": name, "email": email, "phone": phone, "birthDay": born}
    )


def change(*members: str, key="Customer", score=0.0, **flags) -> str:
    entries = [{"element": encode_base64(text), "score": score} for text in members]
    return json.dumps(
        {
            "key": encode_base64(key),
            "existType": "NONE",
            **flags,
            "zSetEntries": entries,
        }
    )


def make_removal_payload(*members: str, key="Customer") -> str:
    return json.dumps(
        {
            "key": encode_base64(key),
            "members": [encode_base64(text) for text in members],
        }
    )


@dataclass
class SyntheticRecording:
    """Messages from both input topics in arrival order, plus export rows, archive lines, arrival logs and results."""

    arrivals: list[tuple[str, tuple]] = field(default_factory=list)
    export: list[tuple] = field(default_factory=list)
    archive: list[tuple] = field(default_factory=list)
    logs: dict[str, list[tuple]] = field(
        default_factory=lambda: {"risk": [], "store": []}
    )
    results: list[tuple] = field(default_factory=list)
    _offsets: Counter = field(default_factory=Counter)

    def send(
        self,
        topic: str,
        payload: str | bytes | None,
        after=timedelta(0),
        partition=0,
        skip=0,
    ):
        """Append a message to the ``risk`` or ``store`` topic with timestamp ``START + after``."""
        self._offsets[topic, partition] += 1 + skip
        value = payload.encode() if isinstance(payload, str) else payload
        self.arrivals.append(
            (topic, (partition, self._offsets[topic, partition], START + after, value))
        )
        return self

    def arriving(self, after: timedelta):
        """Log ``START + after`` as the arrival time of the last message."""
        topic, (partition, offset, *_) = self.arrivals[-1]
        self.logs[topic].append((partition, offset, START + after))
        return self

    def publish(self, key: str | None, value: str, after=timedelta(0)):
        """Append a message to the result topic."""
        self.results.append(
            (0, len(self.results), START + after, value.encode(), key and key.encode())
        )
        return self

    def write(self, output_dir: Path, batch_index: int = 0, of: int = 1) -> str:
        """Write the tables as Parquet.

        Messages are split into ``of`` consecutive batches, and only batch ``batch_index`` is appended to the input topics.
        """
        count = len(self.arrivals)
        batch = self.arrivals[
            count * batch_index // of : count * (batch_index + 1) // of
        ]
        for name in ("risk", "store"):
            rows = [row for topic, row in reversed(batch) if topic == name]
            _write(
                rows,
                _MESSAGE_SCHEMA,
                output_dir / f"{name}_topic.parquet" / f"{uuid4()}.parquet",
            )
            _write(
                self.logs[name],
                _ARRIVAL_SCHEMA,
                output_dir / f"{name}_arrivals.parquet",
            )
        _write(self.results, _RESULT_SCHEMA, output_dir / "result_topic.parquet")
        _write(self.export, _EXPORT_SCHEMA, output_dir / "customer_export.parquet")
        _write(self.archive, _ARCHIVE_SCHEMA, output_dir / "risk_archive.parquet")
        return str(output_dir)


def _write(rows: list[tuple], schema: pa.Schema, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


HOT_CUSTOMER = "desk@x.example"
_KNOWN_EMAILS = [f"user{n}@x.example" for n in range(24)] + [
    "Zoë@x.example",
    "😀@x.example",
    'q"\\\n@x.example',
    "",
]
_UNMATCHED_EMAILS = [
    "ZOË@x.example",
    " user1@x.example ",
    "user1@x.exampl",
    "😁@x.example",
    "user77@x.example",
    " ",
    12,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    "null",
    "plain text",
    b"\x00\xff\xfe{",
    '[{"customer":"a"}]',
]
_BIRTHDAYS = ["1950-05-05"] * 6 + [
    "1950-6-1",
    "1943",
    "0049-01-02",
    "2030-01-01T10:00Z",
    "05/05/1950",
    1950,
    None,
]
_EDGE_CASE_SCORES = [
    None,
    "2.5",
    "NaN",
    "-Infinity",
    1e50,
    -0.0,
    0.0,
    45.0,
    -4000.5,
    [1],
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "1970-01-01",
    "2031-7",
    "01/31/2024",
    2024,
    "123",
    "1582-10-10 x",
]


def make_edge_case_recording(seed: int, num_messages: int = 2000) -> SyntheticRecording:
    """Build a recording with ties, duplicates, late and malformed messages, and a hot key on a third of the data.

    Timestamps are coarse-grained so that many pairs of messages fall exactly on the boundary of a job's time threshold.
    """
    rng = random.Random(seed)
    recording = SyntheticRecording()
    last_payload = {"risk": None, "store": None}
    for index in range(num_messages):
        days_late = rng.choice([0] * 8 + [1, 4, 9])
        after = (
            timedelta(days=index * 90 // num_messages - days_late)
            + rng.choice([0, 1, 2, 4, 47]) * HALF_HOUR
        )
        after += timedelta(microseconds=rng.choice([0, 0, 0, 0, 1]))
        topic = rng.choice(["risk", "risk", "store"])
        payload = (
            _random_risk_payload(rng, START + after)
            if topic == "risk"
            else _random_store_payload(rng, index / num_messages)
        )
        last_payload[topic] = rng.choices(
            [
                payload,
                last_payload[topic],
                payload[:-7],
                rng.choice(_MALFORMED_PAYLOADS),
            ],
            [88, 6, 2, 4],
        )[0]
        recording.send(
            topic,
            last_payload[topic],
            after,
            partition=rng.randrange(3),
            skip=rng.choice([0] * 9 + [3]),
        )

    for member_id in range(40):
        email = rng.choice(
            [*_KNOWN_EMAILS, *_UNMATCHED_EMAILS[:-1], HOT_CUSTOMER, None]
        )
        birth_date = rng.choice(
            [date(1950, 5, 5), date(1938, 1, 1), date(49, 1, 2), None]
        )
        row = (
            member_id,
            rng.choice(["Ada", "Åke " * 30, None]),
            email,
            _random_phone(rng),
            birth_date,
        )
        recording.export += [row] * rng.choice([1, 1, 2])

    topic_payloads = [
        row[-1].decode()
        for topic, row in recording.arrivals[:90]
        if topic == "risk" and _is_ascii(row[-1])
    ]
    for day in range(5):
        lines = [
            _random_risk_payload(rng, START - timedelta(days=9 * day))
            for _ in range(20)
        ]
        lines += [lines[0], None, "", "[]", "{}", *rng.sample(topic_payloads, 4)]
        recording.archive += [
            (f"day-{day}.jsonl", n, text) for n, text in enumerate(lines, 1)
        ] * (1 + day % 2)
    recording.archive.append(("nothing-usable.jsonl", 1, "plain text"))

    for index, (topic, (partition, offset, *_)) in enumerate(recording.arrivals):
        arrived_at = START + timedelta(days=1 + index // 3 * 270 / num_messages)
        recording.logs[topic] += [(partition, offset, arrived_at)] * rng.choice(
            [0, *[1] * 20, 2]
        )
    for _ in range(num_messages // 10):
        result = {
            "customer": HOT_CUSTOMER,
            "score": round(rng.gauss(0, 5), 1),
            "email": HOT_CUSTOMER,
            "birthYear": 1950,
        }
        value = json.dumps(result, separators=rng.choice([(",", ":")] * 9 + [None]))
        recording.publish(
            rng.choice([HOT_CUSTOMER] * 9 + [None]),
            value,
            timedelta(days=rng.random() * 90),
        )
    return recording


def _is_ascii(payload: bytes | None) -> bool:
    return payload is not None and payload.isascii()


def _random_phone(rng: random.Random) -> str | None:
    return rng.choice([None, "", "000", *[f"555{rng.randrange(150)}"] * 2])


def _random_risk_payload(rng: random.Random, sent_at: datetime) -> str:
    customer = rng.choices(
        [HOT_CUSTOMER, rng.choice(_KNOWN_EMAILS), rng.choice(_UNMATCHED_EMAILS), None],
        [35, 53, 10, 2],
    )[0]
    score = (
        rng.choice(_EDGE_CASE_SCORES)
        if rng.random() < 0.1
        else round(rng.gauss(0, 5), rng.choice([0, 1]))
    )
    day = (
        rng.choice(_EDGE_CASE_DATES)
        if rng.random() < 0.1
        else (sent_at - timedelta(rng.choice([0, 0, 20]))).isoformat()
    )
    return event(
        customer,
        score,
        day,
        **rng.choice([{}, {}, {"device": {"score": 9}, "Score": True}]),
    )


def _random_store_payload(rng: random.Random, progress: float) -> str:
    def random_member() -> str:
        email = rng.choices(
            [HOT_CUSTOMER, rng.choice(_KNOWN_EMAILS[-4 - int(26 * progress) :]), None],
            [35, 60, 5],
        )[0]
        if email == HOT_CUSTOMER and rng.random() < 0.7:
            return member(email)
        return member(
            email,
            rng.choice(_BIRTHDAYS),
            rng.choice(["Ada", "Ada", "", None]),
            _random_phone(rng),
        )

    key = rng.choice(
        ["Customer", "Customer", "Customer", "Staff", "Tally:1", "Tally:2"]
    )
    count = rng.choice([0, 1, 1, 1, 1, 3])
    members = [
        rng.choice("aaabcdef") if key.startswith("Tally") else random_member()
        for _ in range(count)
    ]
    if rng.random() < 0.12:
        return make_removal_payload(*members, key=key)
    entries = [
        {
            "element": rng.choices(
                [
                    encode_base64(text),
                    encode_base64(text).rstrip("=") + "\r\n",
                    "<?>",
                    None,
                ],
                [85, 9, 3, 3],
            )[0],
            rng.choice(["score", "Score"]): rng.choice(
                [0.1, 1, 2.5, -7, 40, "NaN", "3"]
            ),
        }
        for text in members
    ]
    return json.dumps(
        {
            "key": rng.choices([encode_base64(key), "<?>", None], [94, 3, 3])[0],
            "existType": rng.choice(["NONE", "NONE", "NX", "XX", None]),
            rng.choice(["incr", "Incr"]): rng.choice([True, True, True, False, None]),
            rng.choice(["ch", "Ch"]): rng.choice([False, True, "true"]),
            "zSetEntries": rng.choices([entries, None, "omitted"], [94, 3, 3])[0],
            "zsetEntries": rng.choices([entries, entries[::-1], None], [80, 10, 10])[0],
        }
    )

"""Fuzz tests comparing the decoders with a pure-Python reference. All payloads are randomly generated."""

import base64
import json
import random
import re
from collections import Counter
from datetime import date

import numpy as np
import pytest

from riskweave.operators import decode
from riskweave.plans import decoding, quality
from tests.compare import to_sorted_rows
from tests.made_up import SyntheticRecording, encode_base64

NUM_PAYLOADS = 4000
TEXTS = [
    "",
    "a",
    " Ä😀 ",
    'q"\\\n\x00{',
    "2.5",
    "true",
    "NaN",
    "Infinity",
    "-Infinity",
    "QQ",
    "QQ=",
    "Q Q==",
    "/w==",
]
DATES = [
    "2024",
    "0049-1",
    "2024-2-29",
    "2023-02-29",
    "2024-01-31T23:00-08",
    "2024-01-31 x",
    "2024-13",
    "1/31/2024",
]
SAMPLE_VALUES = [
    *TEXTS,
    *DATES,
    None,
    True,
    False,
    0,
    -7,
    2024,
    2.5,
    -0.125,
    10**30,
    [],
    {},
    {"score": 1, "email": "x"},
]


class PayloadGenerator:
    def __init__(self, seed):
        self.dice = random.Random(seed)

    def fields(self, **defaults):
        """Return a dict in which each field randomly keeps its default, takes a sample value, or is omitted."""
        names = self.dice.sample(list(defaults), len(defaults))
        values = {
            name: self.dice.choice(
                [defaults[name]] * 2 + [self.dice.choice(SAMPLE_VALUES)]
            )
            for name in names
        }
        return {
            name: value for name, value in values.items() if self.dice.random() < 0.85
        }

    def text(self, value):
        separators = self.dice.choice([(",", ":"), (" ,\n", ": ")])
        text = json.dumps(
            value, ensure_ascii=self.dice.random() < 0.5, separators=separators
        )
        truncated = text[: self.dice.randrange(len(text))]
        return self.dice.choices(
            [text, f" {text}\n", f"[{text}]", truncated], [16, 1, 1, 2]
        )[0]

    def event(self):
        return self.text(
            self.fields(
                customer="ada",
                score=1.5,
                riskDate=self.dice.choice(DATES),
                Score=[1, {}],
            )
        )

    def entries(self):
        return [
            self.fields(element=self.element(), score=3, Score=4)
            for _ in range(self.dice.randrange(4))
        ]

    def element(self):
        customer = self.fields(
            customerName="Ada",
            email="ada",
            phone="555",
            birthDay=self.dice.choice(DATES),
        )
        return encode_base64(self.text(customer))

    def change(self):
        entries = self.entries()
        entry_lists = {
            "zSetEntries": entries,
            "zsetEntries": self.dice.choice([entries, self.entries()]),
        }
        return self.text(
            self.fields(
                key=encode_base64("Customer"),
                existType="NX",
                ch=True,
                incr=False,
                Ch=False,
                **entry_lists,
            )
        )


def as_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def as_text(value):
    return (
        value
        if isinstance(value, str | None)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def as_float(value):
    is_number = type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")
    return float(np.float32(value)) if is_number else None


def as_boolean(value):
    return value if isinstance(value, bool) else None


def as_list(value):
    return value if isinstance(value, list) else None


def as_date(value):
    parts = isinstance(value, str) and re.fullmatch(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?", value
    )
    try:
        return date(*(int(part or 1) for part in parts.groups())) if parts else None
    except ValueError:
        return None


def member_in(entry):
    encoded = re.sub(r"\s", "", as_text(entry.get("element")) or "")
    base64_match = re.fullmatch(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?", encoded
    )
    return as_object(
        base64_match and base64.b64decode(f"{encoded}==").decode(errors="replace")
    )


def assert_rows(actual, expected):
    """Assert that the rows match in any order, comparing by repr so that NaN equals itself."""
    actual = Counter(map(repr, to_sorted_rows(actual)))
    expected = Counter(map(repr, expected))
    assert (sorted(actual - expected)[:5], sorted(expected - actual)[:5]) == ([], [])


@pytest.fixture
def topics(record):
    """Return the recording and each topic's parsed payloads, keyed by offset."""
    generator = PayloadGenerator(seed=11)
    synthetic = SyntheticRecording()
    parsed_payloads = {"risk": {}, "store": {}}
    for offset in range(1, NUM_PAYLOADS + 1):
        for topic, payload in {
            "risk": generator.event(),
            "store": generator.change(),
        }.items():
            synthetic.send(topic, payload)
            parsed_payloads[topic][offset] = as_object(payload)
    return record(synthetic), parsed_payloads


def test_events_match_reference(topics):
    recording, parsed_payloads = topics
    expected = [
        (
            offset,
            as_text(event.get("customer")),
            as_float(event.get("score")),
            as_date(event.get("riskDate")),
        )
        for offset, event in parsed_payloads["risk"].items()
    ]
    assert_rows(
        decode.events(recording.risk).select(
            "msg_offset", "customer", "score", "riskDate"
        ),
        expected,
    )


def test_envelopes_match_reference(topics):
    recording, parsed_payloads = topics
    expected = [
        (
            offset,
            *(as_text(change.get(name)) for name in ("key", "existType")),
            *(as_boolean(change.get(name)) for name in ("ch", "incr")),
            tuple(
                (as_text(entry.get("element")), as_float(entry.get("score")))
                for entry in entries
            ),
        )
        for offset, change in parsed_payloads["store"].items()
        if (entries := as_list(change.get("zSetEntries"))) is not None
    ]
    assert_rows(
        decoding.decode_envelopes(recording.store).drop("partition_id"), expected
    )


def test_all_entry_customers_match_reference(topics):
    recording, parsed_payloads = topics
    expected = []
    for offset, change in parsed_payloads["store"].items():
        for entry_index, member in enumerate(
            map(member_in, as_list(change.get("zSetEntries")) or [])
        ):
            string_fields = [
                as_text(member.get(name)) for name in ("customerName", "email", "phone")
            ]
            if (fields := [*string_fields, as_date(member.get("birthDay"))]) != [
                None
            ] * 4:
                expected.append((offset, entry_index, *fields))
    assert_rows(
        decoding.decode_all_entry_customers(recording.store).drop("partition_id"),
        expected,
    )


def test_entry_list_mismatches_match_reference(topics):
    def extract_elements(entries):
        return as_list(entries) and [as_text(entry.get("element")) for entry in entries]

    recording, parsed_payloads = topics
    expected = [
        (offset,)
        for offset, change in parsed_payloads["store"].items()
        if extract_elements(change.get("zSetEntries"))
        != extract_elements(change.get("zsetEntries"))
    ]
    assert_rows(
        quality.find_entry_list_mismatches(recording.store).select("msg_offset"),
        expected,
    )


def test_json_field_profile_matches_reference(topics):
    recording, parsed_payloads = topics
    entry_lists = (
        as_list(change.get("zSetEntries"))
        for change in parsed_payloads["store"].values()
    )
    members = [member_in(entries[0]) for entries in entry_lists if entries]
    sources = {
        "risk": parsed_payloads["risk"].values(),
        "change": parsed_payloads["store"].values(),
        "member": members,
    }
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    counts = Counter(
        (source, name, json_types.get(type(value), "number"))
        for source, records in sources.items()
        for fields in records
        for name, value in fields.items()
    )
    profile_df = quality.profile_json_fields(recording.risk, recording.store).drop(
        "first_seen", "last_seen", "declared"
    )
    assert_rows(profile_df, [(*key, count) for key, count in counts.items()])

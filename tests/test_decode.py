"""Tests for payload decoding and encoding rules. The malformed payloads are synthetic."""

import math
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from riskweave.functions.text import from_base64, to_base64
from riskweave.operators import decode, encode
from riskweave.plans import decoding, store
from tests.compare import to_sorted_rows
from tests.made_up import SyntheticRecording, change, encode_base64, event, member

NULL_ROW = (None, None, None)


def make_messages_df(spark, payloads):
    rows = [
        (0, offset, payload.encode() if isinstance(payload, str) else payload)
        for offset, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(
        rows, "partition_id bigint, msg_offset bigint, msg_value binary"
    )


def parse_payloads(spark, payloads, *fields):
    rows = (
        decode.events(make_messages_df(spark, payloads))
        .orderBy("msg_offset")
        .select(*fields)
        .collect()
    )
    return [tuple(row) if len(fields) > 1 else row[0] for row in rows]


def test_malformed_or_non_object_payloads_parse_to_nulls(spark):
    payloads = [
        None,
        "",
        "[]",
        "null",
        "text",
        f"[{event()}]",
        event()[:-1],
        b"\xff{",
        '{"score":1,"customer":"a\n}',
    ]
    assert parse_payloads(spark, payloads, "customer", "score", "riskDate") == [
        NULL_ROW
    ] * len(payloads)


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        event("a", {"x": 1}, "2024-03-04"),
        event("a", 2, [1]),
        '{"Customer":"a","x":{"score":1},"score":3}',
    ]
    expected = [("a", None, date(2024, 3, 4)), ("a", 2.0, None), (None, 3.0, None)]
    assert parse_payloads(spark, payloads, "customer", "score", "riskDate") == expected


def test_score_parsing(spark):
    scores = parse_payloads(
        spark,
        [event(score=s) for s in ("NaN", 8, 1e50, "-Infinity", "2.5", True, None)],
        "score",
    )
    assert math.isnan(scores[0])
    assert scores[1:] == [8.0, math.inf, -math.inf, None, None, None]


def test_date_parsing(spark):
    expected = {
        "2001": date(2001, 1, 1),
        "2001-2": date(2001, 2, 1),
        "0049-1-3": date(49, 1, 3),
        "2001-01-03T23:59:00-08:00": date(2001, 1, 3),
        "2001-01-03 noon": date(2001, 1, 3),
    } | dict.fromkeys(["", "01/31/2024", "2023-02-29", "123", "20240101", 2024])
    assert parse_payloads(
        spark, [event(day=day) for day in expected], "riskDate"
    ) == list(expected.values())


def test_string_fields_are_not_normalized(spark):
    payloads = [
        event(" Ä@x "),
        event(""),
        event(12),
        event({"a": [1, True]}),
        b'{"customer":"a\xffb"}',
    ]
    assert parse_payloads(spark, payloads, "customer") == [
        " Ä@x ",
        "",
        "12",
        '{"a":[1,true]}',
        "a�b",
    ]


def test_base64_decoding_and_encoding(spark):
    expected = {"": "", "QQ": "A", "QQ==": "A", "Q Q\r\n=\r\n=": "A", "/w==": "�"}
    expected |= dict.fromkeys([None, "Q", "QQ=", "QUJD====", "QQ==QQ==", "QU-_"])
    encoded_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(encoded_df.select("text", from_base64(F.col("text"))).collect())
        == expected
    )
    assert spark.range(1).select(to_base64(F.lit("é" * 200))).first()[
        0
    ] == encode_base64("é" * 200)


def test_envelope_field_names_are_case_sensitive(spark):
    capitalized = (
        '{"key":"k","Ch":true,"Incr":true,"zSetEntries":[{"element":"e","Score":1.0}]}'
    )
    lowercase = '{"ch":true,"incr":false,"zSetEntries":[{"score":1.0}]}'
    edge_cases = [
        '{"zSetEntries":[]}',
        '{"zsetEntries":[{"element":"e"}]}',
        '{"zSetEntries":"omitted"}',
    ]
    assert to_sorted_rows(
        decoding.decode_envelopes(
            make_messages_df(spark, [capitalized, lowercase, *edge_cases])
        )
    ) == [
        (0, 0, "k", None, None, None, (("e", None),)),
        (0, 1, None, None, True, False, ((None, 1.0),)),
        (0, 2, None, None, None, None, ()),
    ]


def test_record_is_first_entry_of_any_sorted_set_if_it_has_a_customer_field(spark):
    payloads = [
        change(member("first"), member("second")),
        change('{"email":"staff"}', key="Staff"),
        change('{"phone":555}'),
        change('{"customer":{"email":"nested"}}', member("second")),
        change("plain text"),
        change(),
    ]
    birth_years_df = decoding.decode_record_birth_years(
        make_messages_df(spark, payloads)
    )
    assert to_sorted_rows(birth_years_df) == [
        ("first", 1950),
        ("staff", None),
        (None, None),
    ]


def test_result_message_encoding(spark):
    rows = [
        ("é", -1.4, 49),
        ("a", None, None),
        ("b", math.nan, 1950),
        ("c", 1e7, None),
        ('"', 8.0, None),
    ]
    results_df = spark.createDataFrame(
        rows, "customer string, score float, birthYear int"
    )
    assert dict(results_df.select(*encode.encode_result_message()).collect()) == {
        "é": '{"customer":"é","score":-1.4,"email":"é","birthYear":49}',
        "a": '{"customer":"a","email":"a"}',
        "b": '{"customer":"b","score":"NaN","email":"b","birthYear":1950}',
        "c": '{"customer":"c","score":1.0E7,"email":"c"}',
        '"': r'{"customer":"\"","score":8.0,"email":"\""}',
    }


def format_shortest_decimal(number: np.float32) -> str:
    if number == 0 or np.float32(1e-3) <= abs(number) < 1e7:
        return np.format_float_positional(number, trim="0")
    return (
        np.format_float_scientific(number, trim="0", exp_digits=1)
        .upper()
        .replace("+", "")
    )


def test_score_is_serialized_as_shortest_decimal(spark):
    random_scores = (
        np.random.default_rng(5).integers(0, 2**32, 20_000, np.uint32).view(np.float32)
    )
    edge_cases = [
        3e10,
        1e11,
        123456790,
        -0.0,
        *2.0 ** np.arange(-149, 128),
        *10.0 ** np.arange(-45, 39),
    ]
    scores = np.concatenate(
        [random_scores[np.isfinite(random_scores)], np.array(edge_cases, np.float32)]
    )
    rows = [(format_shortest_decimal(score), float(score), None) for score in scores]
    results_df = spark.createDataFrame(
        rows, "customer string, score float, birthYear int"
    )
    encoded_df = results_df.select(*encode.encode_result_message())
    assert [
        value for key, value in encoded_df.collect() if f'"score":{key},' not in value
    ] == []


def test_exported_customers_round_trip_through_encoding(record):
    customers = [
        ('"Åke"\\\t😀' * 40, "a@x.example", "", date(49, 1, 2)),
        (None, "b@x.example", None, None),
    ]
    recording = record(
        SyntheticRecording(export=[(n, *row) for n, row in enumerate(customers)] * 2)
    )
    changes_df = store.build_missing_customer_changes(recording.export, recording.store)
    decoded_df = decode.parse_customer_saves(
        changes_df.select(F.col("value").cast("binary").alias("msg_value"))
    )
    assert (
        to_sorted_rows(decoded_df.select("customerName", "email", "phone", "birthDay"))
        == customers
    )

"""Tests for payload decoding. All malformed inputs in this file are synthetic."""

from __future__ import annotations

import json
import math
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support.builders import (
    at,
    create_df,
    messages,
    payload,
    reading,
    readings,
    table,
)
from tests.support.compare import assert_rows, collect_records, rows
from voltrail.analytics.quality import discover_payload_schema
from voltrail.functions.times import MINUTE, utc
from voltrail.operators import decode
from voltrail.schema import HISTORY_COLUMNS, READING_COLUMNS

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def collect_normalized_messages(spark, *values) -> list[dict]:
    return collect_records(
        decode.normalize_messages(messages(spark, *values)).orderBy("msg_offset")
    )


def decode_field_values(spark, field: str, column: str, texts) -> dict:
    decoded = collect_normalized_messages(
        spark, *(f'{{"{field}":{text}}}' for text in texts)
    )
    assert all(row["decodable"] for row in decoded)
    return {text: row[column] for text, row in zip(texts, decoded)}


def parse_strict_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_measure(value) -> float | None:
    is_quoted_number = isinstance(value, str) and JSON_NUMBER.fullmatch(value)
    if is_quoted_number or type(value) in (int, float):
        return float(value) if math.isfinite(float(value)) else None
    return None


def test_typed_and_quoted_payloads_decode_to_same_reading(spark):
    typed, quoted = collect_normalized_messages(
        spark,
        '{"voltage":377.5,"current":14.25,"frequency":60,"alerts":["low_voltage"]}',
        '{"voltage":"377.5","current":"14.25","frequency":"60","alert":"low_voltage"}',
    )
    assert [typed[name] for name in READING_COLUMNS] == [
        quoted[name] for name in READING_COLUMNS
    ]
    assert (typed["current_amps"], typed["event_time"], typed["raw_text"]) == (
        14.25,
        None,
        None,
    )


def test_malformed_or_non_object_json_is_undecodable_and_preserves_raw_text(spark):
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"a":"b',
        "{} x",
        "{}{}",
        "{},{}",
    ]
    texts += [
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
    ]
    texts += [
        '{},{"end":""}]} rest',
        '{}],"items":[{}',
        "\N{BYTE ORDER MARK}{}",
        "{}/**/",
    ]
    for text, row in zip(
        texts, collect_normalized_messages(spark, *texts), strict=True
    ):
        assert (row["decodable"], row["raw_text"]) == (False, text)
        assert all(row[name] is None for name in READING_COLUMNS)


def test_measures_accept_quoted_and_unquoted_finite_numbers(spark):
    valid = {
        "41.2": 41.2,
        '"41.2"': 41.2,
        "-999": -999.0,
        "4e1": 40.0,
        '"-1.5E+2"': -150.0,
    }
    invalid = [
        '"NaN"',
        '"Infinity"',
        '"12,5"',
        '""',
        '" 4"',
        '"4\\n"',
        '"4d"',
        '"0x1p3"',
        '"+4"',
    ]
    invalid += ['".5"', '"007"', "1e999", '"1e999"', "true", "null", "[4]", '{"a":4}']
    expected = valid | dict.fromkeys(invalid)
    assert (
        decode_field_values(spark, "temperature", "temperature", list(expected))
        == expected
    )


def test_timestamps_require_valid_date_and_timezone(spark):
    valid = {
        '"2025-01-02T03:04:05Z"': utc(2025, 1, 2, 3, 4, 5),
        '"2025-01-02T03:04:05.06Z"': utc(2025, 1, 2, 3, 4, 5, 60_000),
        '"2025-01-02T03:04:05.123456789Z"': utc(2025, 1, 2, 3, 4, 5, 123_456),
        '"2025-01-01T00:00:00+05:30"': utc(2024, 12, 31, 18, 30),
        '"2024-02-29T23:00:00-05:00"': utc(2024, 3, 1, 4),
    }
    invalid = [
        '"2025-02-30T00:00:00Z"',
        '"2025-01-01T24:00:00Z"',
        '"2025-01-01T00:00:00"',
        '""',
    ]
    invalid += [
        '"2025-01-01 00:00:00Z"',
        '"2025-01-01"',
        '"2025-01-01T00:00Z"',
        "1735689600",
        '"now"',
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        decode_field_values(spark, "timestamp", "event_time", list(expected))
        == expected
    )


def test_text_fields_preserve_strings_and_serialize_other_values_as_json(spark):
    expected = {
        '" unit-1 "': " unit-1 ",
        '""': "",
        r'"a \" b \\"': 'a " b \\',
        '"\\u0022 \\\\u0022"': '" \\u0022',
        "7": "7",
        "false": "false",
        '{"b": [1, " x"], "a": "\\" y"}': '{"b":[1," x"],"a":"\\" y"}',
        '["😀"]': '["😀"]',
        "null": None,
    }
    assert (
        decode_field_values(spark, "device_id", "device_id", list(expected)) == expected
    )


def test_alerts_preserve_order_duplicates_and_nulls_and_ignore_non_string_alert_field(
    spark,
):
    expected = {
        '["b", null, "a", "b"]': ["b", None, "a", "b"],
        '["a"], "alert": "a"': ["a", "a"],
        'null, "alert": ""': [""],
        '[], "alert": 5': [],
        '[], "alert": "5"': ["5"],
        r'"[\"a\"]"': [],
        '{"a": 1}': [],
        "[1, true]": ["1", "true"],
    }
    assert decode_field_values(spark, "alerts", "alerts", list(expected)) == expected


def test_key_lookup_is_top_level_case_sensitive_and_uses_last_duplicate(spark):
    text = '{"Status":"x","rack":{"voltage":1,"voltage":2},"current":1,"current":2,"frequency":3,'
    (row,) = collect_normalized_messages(
        spark, text + '"frequency":null,"devic\\u0065_id":"u","end":1,"damage":2}'
    )
    actual = [
        row[name]
        for name in ("status", "voltage", "current_amps", "frequency", "device_id")
    ]
    assert actual == [None, None, 2.0, None, "u"]


def test_long_strings_are_not_truncated(spark):
    long_text = 'a"\\' * 100_000
    (row,) = collect_normalized_messages(
        spark, json.dumps({"alerts": [long_text], "status": long_text, "current": 1})
    )
    assert (row["alerts"], row["status"], row["current_amps"]) == (
        [long_text],
        long_text,
        1.0,
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    values = [b"ping \xff link", b"\xe2\x82", b"\xed\xa0\x80", b"", None]
    expected = [
        (None, None if value is None else value.decode(errors="replace"))
        for value in values
    ]
    assert_rows(decode.decode_envelope(messages(spark, *values)), expected)
    (row,) = collect_normalized_messages(spark, b'{"device_id":"a\xffb"}')
    assert row["device_id"] == "a\N{REPLACEMENT CHARACTER}b"


def test_decoder_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    original = json.dumps(
        {"device_id": 'a"\\', "x": {"y": [1, "]"]}, "temperature": "41.5"}
    )
    texts = []
    for _ in range(5000):
        characters = list(original)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'"\\{}[],: 1e.']
            )
        texts.append("".join(characters))
    for text, row in zip(
        texts, collect_normalized_messages(spark, *texts), strict=True
    ):
        fields = parse_strict_object(text)
        assert row["decodable"] == (fields is not None), text
        assert row["temperature"] == expected_measure(
            (fields or {}).get("temperature")
        ), text


TEXT = st.text(st.sampled_from('"\\ u02,[]é😀\n'), max_size=6)
SCALARS = (
    st.none() | st.booleans() | st.floats(allow_nan=False, allow_infinity=False) | TEXT
)
PAYLOADS = st.fixed_dictionaries(
    {
        "device_id": TEXT,
        "voltage": SCALARS | st.floats().map(repr),
        "alerts": st.lists(TEXT | st.none(), max_size=3),
    }
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(PAYLOADS, min_size=30, max_size=30),
    st.booleans(),
    st.sampled_from([None, 2]),
)
def test_decoding_is_independent_of_json_formatting(
    spark, payloads, ascii_only, indent
):
    texts = (
        json.dumps(fields, ensure_ascii=ascii_only, indent=indent)
        for fields in payloads
    )
    for fields, row in zip(
        payloads, collect_normalized_messages(spark, *texts), strict=True
    ):
        assert (row["device_id"], row["alerts"]) == (
            fields["device_id"],
            fields["alerts"],
        )
        assert row["voltage"] == expected_measure(fields["voltage"])


def test_declared_schema_uses_floats_and_rejects_quoted_numbers(spark):
    text = '{"voltage": 361.87, "temperature": "41.2", "current": true, "alerts": [ "a", "b" ]}'
    (row,) = collect_records(
        decode.parse_with_declared_schema(messages(spark, text)).select("value.*")
    )
    assert row["voltage"] == pytest.approx(361.8699951171875, abs=1e-12)
    assert (row["temperature"], row["current"], row["alerts"]) == (
        None,
        None,
        '["a","b"]',
    )


def test_malformed_dump_is_rejected_entirely(spark):
    texts = [
        '[{"device_id":"a"},\n {}]',
        "[]",
        "[{}, null]",
        '[{}, "{}"]',
        "[[]]",
        "[{}],[{}]",
        None,
    ]
    dumps = create_df(spark, "dump_id int, dump_text string", list(enumerate(texts)))
    decoded_df = decode.decode_dumps(dumps, ["dump_id"])
    assert_rows(
        decoded_df.select(
            "dump_id", "record_no", "rejected", "device_id", "alerts", "raw_text"
        ),
        [(0, 1, False, "a", [], None), (0, 2, False, None, [], None)]
        + [(dump_id, 0, True, None, None, texts[dump_id]) for dump_id in range(2, 7)],
    )


def test_stream_readings_match_history_columns(spark):
    decoded_df = decode.decode_stream_readings(
        messages(spark, payload(), "junk", payload())
    )
    assert decoded_df.columns == list(HISTORY_COLUMNS)
    assert [
        row["received_at"] for row in collect_records(decoded_df.orderBy("reading_id"))
    ] == [at(0), at(2)]


def test_reading_ids_increase_with_arrival_time_across_partitions_and_offsets(spark):
    positions = [(0, 0, 900), (0, 0, 901), (0, 1, 901), (0.001, 1, 5), (9, 255, 2**40)]
    message_rows = [
        {
            "broker_time": at(minute),
            "partition_id": partition,
            "msg_offset": offset,
            "msg_value": b"{}",
        }
        for minute, partition, offset in positions
    ]
    messages_df = table(spark, "telemetry_messages", message_rows)
    ids = [
        row["reading_id"]
        for row in collect_records(decode.decode_stream_readings(messages_df))
    ]
    assert ids == sorted(set(ids))
    with pytest.raises(Exception, match="more than 8 partitions"):
        decode.decode_stream_readings(messages_df, partitions=8).collect()


def test_numbers_in_text_fields_preserve_original_formatting(spark):
    texts = [
        "1e999",
        "12345678901234567890.5",
        "1.10",
        "-0",
        "1E+2",
        '{"a":[1.50,"2.50"]}',
    ]
    assert decode_field_values(spark, "device_id", "device_id", texts) == {
        text: text for text in texts
    }
    assert decode_field_values(spark, "st\\u0061tus", "status", ["1.10"]) == {
        "1.10": "1.10"
    }
    (row,) = collect_normalized_messages(
        spark, '{"alerts": ["1.0", 2.50, [3.50]],"voltage":1.50,"current":1e999}'
    )
    assert row["alerts"] == ["1.0", "2.50", "[3.50]"]
    assert (row["voltage"], row["current_amps"]) == (1.5, None)
    malformed = [
        f'{{"status":{text}}}'
        for text in ("01", "1.", "-", "1e", "1 2", "1,2:3", "{4 :5}")
    ]
    assert not any(
        row["decodable"] for row in collect_normalized_messages(spark, *malformed)
    )


def test_long_field_names_do_not_break_decoding(spark):
    name = "k" * 60_000
    nested = f'{{"{name}":[1]}}'
    text = f'{{"device_id":"a","{name}" : true,"temperature":41,"status":{nested},"x":"{name}"}}'
    valid, invalid = collect_normalized_messages(
        spark, text, text.replace(name, name + "\\q", 1)
    )
    assert (valid["temperature"], valid["status"] == nested, invalid["decodable"]) == (
        41,
        True,
        False,
    )
    dumps = create_df(spark, "dump_text string", [(f"[{text}]",)])
    assert rows(decode.decode_dumps(dumps, []).select("temperature")) == [(41.0,)]
    fields = discover_payload_schema({"s": create_df(spark, "text string", [(text,)])})
    assert {
        (len(row["field_name"]), row["json_type"]) for row in collect_records(fields)
    } == {
        (9, "string"),
        (60_000, "boolean"),
        (11, "number"),
        (6, "object"),
        (1, "string"),
    }


def test_nullifies_event_times_beyond_max_clock_skew_without_dropping_rows(spark):
    history = readings(
        spark, *(reading(minute, received_at=at(0)) for minute in (-9, 5, 5.1))
    )
    cleaned_df = decode.nullify_future_event_times(history, 5 * MINUTE)
    assert rows(cleaned_df.select("reading_id", "event_time")) == [
        (1, at(-9)),
        (2, at(5)),
        (3, None),
    ]


def test_schema_discovery_counts_last_value_of_duplicate_key(spark):
    texts = [
        '{"a":1,"status":null,"a":"1"}',
        '{"a":1e999,"":{"b":1,"b":2}}',
        "{}",
        "{}",
        "[1]",
        None,
    ]
    source_df = create_df(spark, "text string", [(text,) for text in texts])
    assert_rows(
        discover_payload_schema({"s": source_df}),
        [
            ("s", "a", "string", 1, 0.25, False),
            ("s", "a", "number", 1, 0.25, False),
            ("s", "", "object", 1, 0.25, False),
            ("s", "status", "null", 1, 0.25, True),
        ],
    )

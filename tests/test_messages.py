"""Tests for message encoding and decoding. The malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank import schemas
from clickrank.operators.messages import (
    decode_clicks,
    decode_counts,
    encode_clicks,
    encode_counts,
)
from tests.support import W0, at, click, count, frame, messages, rows


def decode_payloads(spark, decode, payloads, *columns) -> list[tuple]:
    result = decode(frame(spark, schemas.MESSAGE, messages(payloads)))
    return [row[1:] for row in rows(result, "log_offset", *columns)]


def test_status_reports_decode_failure_reason(spark):
    valid_payload = '{"product_id": 0, "event_ts_ms": 5}'
    expected = {
        None: "invalid_json",
        "": "invalid_json",
        valid_payload[:-1]: "invalid_json",
        valid_payload + " and more": "invalid_json",
        valid_payload + "," + valid_payload: "invalid_json",
        valid_payload + ",{}] junk": "invalid_json",
        valid_payload + ",null]": "invalid_json",
        '7,"x"]': "invalid_json",
        valid_payload.replace('"', "'"): "invalid_json",
        "null": "not_object",
        "7": "not_object",
        f"[{valid_payload}]": "not_object",
        "{}": "incomplete",
        '{"product_id": null, "event_ts_ms": 5}': "incomplete",
        '{"PRODUCT_ID": 1, "inner": {"product_id": 1}, "event_ts_ms": 5}': "incomplete",
        f" {valid_payload}\n": "ok",
    }
    statuses = decode_payloads(spark, decode_clicks, expected, "status")
    assert {
        payload: status for payload, (status,) in zip(expected, statuses)
    } == expected


def test_integer_fields_are_parsed_leniently(spark):
    expected = {
        "7": 7,
        '"7"': 7,
        '"-7"': -7,
        "7.0": 7,
        "7.9": 7,
        "-7.9": -7,
        "1e3": 1000,
    }
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        f'"{-(2**63)}"': -(2**63),
        f"{2**60 + 1}.5": 2**60 + 1,
    }
    expected |= dict.fromkeys(
        ['"ref-7"', '"7.5"', '""', "true", "[7]", str(2**63), "1e30"]
    )
    expected |= {"9007199254740993e0": 2**53 + 1, "-9.223372036854775808e18": -(2**63)}
    expected |= {"-79e-1": -7, "1e-999999999": 0}
    expected |= dict.fromkeys(
        ["9.223372036854775808e18", "1e999999999", '" 7 "', '"7\\n"']
    )
    payloads = [f'{{"product_id": {text}, "click_count": 3}}' for text in expected]
    fields = decode_payloads(
        spark, decode_counts, payloads, "product_id", "click_count"
    )
    assert dict(zip(expected, fields)) == {
        text: (value, 3) for text, value in expected.items()
    }


def test_string_fields_preserve_strings_and_decode_other_types_as_null(spark):
    strings = [" Раздел ", "", "12", "true", "[1]", '{"a": 1}', "line\nbreak"]
    non_strings = [12, 1.5, True, [1], {"a": 1}, None]
    payloads = [{"category": value} for value in strings + non_strings]
    expected = [(value,) for value in strings] + [(None,)] * len(non_strings)
    assert decode_payloads(spark, decode_clicks, payloads, "category") == expected


def test_event_time_string_is_parsed_as_timestamp(spark):
    expected = {
        "2024-03-09T16:00:00+00:00": at(W0),
        "2024-03-09T16:00:00.250001Z": at(W0 + 250, 1),
        "2024-03-09T19:00:00+03:00": at(W0),
        "2024-03-09T16:00:00": at(W0),
        "2024-03-09 16:00": at(W0),
        "20240309T160000Z": at(W0),
        "20240309T1730+0130": at(W0),
        "2024-03-09T16:00:00,25+00:00": at(W0 + 250),
        "2024-13-09T16:00:00Z": None,
        "2024": None,
        "now": None,
        W0: None,
    }
    payloads = [{"event_ts": text} for text in expected]
    assert decode_payloads(spark, decode_clicks, payloads, "event_ts") == [
        (t,) for t in expected.values()
    ]


def test_encoding_preserves_field_order_nulls_and_unicode(spark):
    clicks = frame(
        spark, schemas.CLICK, [click(1, W0, category="é", event_ts=at(W0 + 250))]
    )
    assert encode_clicks(clicks).first().payload == (
        '{"event_id":null,"user_id":null,"product_id":1,"category":"é",'
        '"event_ts_ms":1710000000000,"event_ts":"2024-03-09T16:00:00.250000+00:00"}'
    )
    key, payload = encode_counts(
        frame(spark, schemas.WINDOW_COUNT, [count(42, W0, 3)])
    ).first()
    assert (key, list(json.loads(payload).items())) == (
        "42",
        list(count(42, W0, 3).items()),
    )


_INTEGER = st.none() | st.integers(-(2**63), 2**63 - 1)
_TEXT = st.none() | st.text()
_INSTANT = st.none() | st.integers(-(10**15), 10**17).map(lambda micros: at(0, micros))
_STRATEGY_BY_TYPE = {"bigint": _INTEGER, "string": _TEXT, "timestamp": _INSTANT}
_CLICK = st.fixed_dictionaries(
    {name: _STRATEGY_BY_TYPE[dtype] for name, dtype in schemas.CLICK.items()}
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(records=st.lists(_CLICK, min_size=30, max_size=60))
def test_click_encode_decode_round_trip(spark, records):
    clicks = frame(spark, schemas.CLICK, records)
    encoded = messages(row.payload for row in encode_clicks(clicks).collect())
    decoded = decode_clicks(frame(spark, schemas.MESSAGE, encoded))
    assert rows(decoded, *schemas.CLICK) == rows(clicks)

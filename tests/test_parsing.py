"""Tests for payload parsing and timestamp formatting. The malformed payloads are synthetic."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from meterline import schemas
from meterline.functions.times import format_epoch, parse_valid_epoch, to_micros
from meterline.operators import records
from meterline.operators.delivery import profile_payload_fields
from tests.builders import create_df, make_payload, make_record
from tests.compare import collect_sorted_rows

ALL_NULL_ROW = (None,) * 5

STRICT_CASES = [
    (
        '{"t_measurement":1.5,"t_report":0.5,"device_id":"d","signal_name":"s","value":7}',
        (1.5, 0.5, "d", "s", 7.0),
    ),
    (
        '{"t_measurement":"1.5","t_report":"1.0","device_id":"d","value":100}',
        (None, None, "d", None, 100.0),
    ),
    ('{"t_measurement":1.5,', ALL_NULL_ROW),
    ('{"t_measurement":1.5,"device_id":"d"', ALL_NULL_ROW),
    ("hello", ALL_NULL_ROW),
    ("", ALL_NULL_ROW),
    (None, ALL_NULL_ROW),
    (b"\xff\xfe", ALL_NULL_ROW),
    ('[{"t_measurement":1.0,"value":1}]', ALL_NULL_ROW),
    ('{"zzz":1,"Value":2,"value":3}', (None, None, None, None, 3.0)),
    (
        '{"t_measurement":1.0,"value":"abc","device_id":"d"}',
        (1.0, None, "d", None, None),
    ),
    (
        '{"value":{"t_report":5},"t_measurement":[1],"device_id":"d"}',
        (None, None, "d", None, None),
    ),
    (
        '{"value":NaN,"t_measurement":"NaN","t_report":-Infinity}',
        ("NaN", -math.inf, None, None, "NaN"),
    ),
    ('{"value":1,"value":2}', (None, None, None, None, 2.0)),
    ('{"value":1,"value":"x","signal_name":" s "}', (None, None, None, " s ", None)),
    ('{"value":1,"value":null,"device_id":""}', (None, None, "", None, None)),
    ('{"device_id":12,"signal_name":true,"value":1}', (None, None, "12", "true", 1.0)),
    (
        '{"device_id":["$a"],"signal_name":"$b","value":"x"}',
        (None, None, '["$a"]', "$b", None),
    ),
]


def _create_records_df(spark, payloads):
    return create_df(
        spark,
        [make_record(offset, payload) for offset, payload in enumerate(payloads)],
        schemas.RECORDS_SCHEMA,
    )


def _collect_in_offset_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "msg_offset", *columns)]


def test_malformed_payloads_and_fields_parse_as_null_without_raising(
    spark, either_ansi_mode
):
    payloads, expected = zip(*STRICT_CASES)
    assert _collect_in_offset_order(
        records.parse(_create_records_df(spark, payloads)), *schemas.READING_FIELDS
    ) == list(expected)


def test_binary_and_string_payloads_parse_identically(spark):
    binary_df = _create_records_df(spark, [payload for payload, _ in STRICT_CASES])
    assert collect_sorted_rows(
        records.flatten(records.decode(binary_df))
    ) == collect_sorted_rows(records.flatten(binary_df))


def test_lenient_parsing_recovers_only_quoted_decimals(spark):
    cases = {
        "12.5": (12.5, False),
        '"12.5"': (12.5, True),
        '" -1.25e1 "': (-12.5, True),
        '"12,5"': (None, False),
        '"0x10"': (None, False),
        '"1f"': (None, False),
        '""': (None, False),
        '"NaN"': ("NaN", False),
    }
    parsed_df = records.parse_leniently(
        _create_records_df(spark, [f'{{"value": {text}}}' for text in cases])
    )
    assert _collect_in_offset_order(parsed_df, "value", "recovered") == list(
        cases.values()
    )


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (None, "empty"),
        ("", "empty"),
        ("{}", "unreadable"),
        (make_payload(-1, None, device=None), "no_series"),
        (make_payload(5, None), "bad_time"),
        (make_payload(1e10, 1), "bad_time"),
        (make_payload(100, math.inf), "bad_value"),
        (make_payload(100, -999), None),
    ]
    validated_df = records.with_rejection_reason(
        _create_records_df(spark, [payload for payload, _ in cases])
    )
    assert _collect_in_offset_order(validated_df, "reason", "payload") == [
        (reason, reason and payload) for payload, reason in cases
    ]


def test_field_profiling_counts_only_valid_objects_and_last_duplicate_key(spark):
    payloads = [
        '{"value": "1", "value": NaN, "x": {"value": true}}',
        b'{"value": "\xff"}',
        '{"value": [] ',
        "[{}]",
    ]
    field_profile_df = profile_payload_fields(_create_records_df(spark, payloads))
    assert collect_sorted_rows(
        field_profile_df, "field_name", "json_type", "records"
    ) == [("value", "number", 1), ("x", "object", 1)]


def test_format_epoch_rounds_shortest_repr_to_seven_decimals(spark):
    rng = random.Random(0)
    timestamps = [
        rng.uniform(0, 10**power) for power in (0, 2, 9, 10, 13) for _ in range(200)
    ] + [0.0, 5.0, -2.5]
    timestamps += [
        round(rng.uniform(9e8, 9e9), decimals)
        for decimals in range(9)
        for _ in range(2_000)
    ]
    timestamps += [
        seconds + step / 256
        for seconds in (10**9, 2**30, 2**31, 8 * 10**9)
        for step in range(-256, 256)
    ]
    timestamps += [
        math.nextafter(seconds, 0) for seconds in (1e9, 2.0**30, 1.7e9, 2.0**31, 8e9)
    ]
    expected = [
        f"{Decimal(repr(t)).quantize(Decimal('1e-7'), ROUND_HALF_UP):f}"
        for t in timestamps
    ]
    timestamps, expected = [*timestamps, None, math.nan, math.inf], [
        *expected,
        "null",
        "NaN",
        "Infinity",
    ]
    formatted_df = create_df(spark, enumerate(timestamps), "n int, t double").select(
        "n", format_epoch("t").alias("text")
    )
    assert [text for _, text in collect_sorted_rows(formatted_df)] == expected


def test_only_valid_timestamps_convert_to_microseconds(spark, either_ansi_mode):
    cases = {"1.9999999": 1_999_999, " 2 ": 2_000_000, "0": 0}
    cases |= dict.fromkeys(
        ["null", "NaN", "Infinity", "", "-0.1", "10000000000", "1742342400123", None]
    )
    input_df = create_df(spark, enumerate(cases), "n int, text string")
    actual_rows = collect_sorted_rows(
        input_df.select("n", to_micros(parse_valid_epoch("text")).alias("micros"))
    )
    assert [micros for _, micros in actual_rows] == list(cases.values())


def test_format_epoch_uses_shortest_repr_for_large_values(spark):
    timestamps = [
        -2e23,
        1e16,
        123456789012345678.0,
        2.0**70,
        1e23,
        1.7976931348623157e308,
    ]
    formatted_df = create_df(spark, [(t,) for t in timestamps], "t double").select(
        "t", format_epoch("t").alias("text")
    )
    assert collect_sorted_rows(formatted_df) == [
        (t, f"{Decimal(repr(t)):.7f}") for t in timestamps
    ]

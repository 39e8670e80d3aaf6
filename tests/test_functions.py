"""Tests for scalar expressions: bucketing, JSON fields, currency rounding, hashing and quoting."""

from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stepwell.functions.buckets import (
    UNITS,
    ceil_time,
    floor_time,
    hour_number_to_timestamp,
    hour_number,
    floor_to_multiple,
    truncate_time,
)
from stepwell.functions.digest import row_hash
from stepwell.functions.json_values import json_integer_status, json_integer, json_text
from stepwell.functions.money import round_to_cents
from stepwell.functions.sqltext import literal, quoted
from tests.odd_tables import TIMESTAMPS
from tests.support import at, make_df


def evaluate_expression(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("unit", "expected"),
    [
        ("minute", "2024-03-10 02:30"),
        ("hour", "2024-03-10 02:00"),
        ("day", "2024-03-10"),
        ("week", "2024-03-04"),
        ("month", "2024-03-01"),
        ("quarter", "2024-01-01"),
        ("year", "2024-01-01"),
    ],
)
def test_truncation_ignores_session_timezone_dst_gap(spark, unit, expected):
    dst_gap_time = at("2024-03-10 02:30:59.5")
    assert evaluate_expression(
        spark, truncate_time(unit, "x"), "TIMESTAMP_NTZ", [dst_gap_time, None]
    ) == [
        at(expected),
        None,
    ]


@pytest.mark.parametrize("unit", UNITS)
def test_spark_and_python_truncation_match(spark, unit):
    timestamps = [*TIMESTAMPS, at("1969-12-31 23:59:59.999999")]
    truncated = evaluate_expression(
        spark, truncate_time(unit, "x"), "TIMESTAMP_NTZ", timestamps
    )
    assert truncated == [floor_time(unit, timestamp) for timestamp in timestamps]


@given(st.sampled_from(UNITS), st.datetimes(at("1900-01-01"), at("2200-01-01")))
def test_floor_and_ceil_return_nearest_bucket_boundaries(unit, timestamp):
    lower = floor_time(unit, timestamp)
    upper = ceil_time(unit, timestamp)
    assert lower <= timestamp <= upper
    assert floor_time(unit, upper) == upper
    assert (
        upper == timestamp
        or floor_time(unit, upper - timedelta(microseconds=1)) == lower
    )


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="decade"):
        truncate_time("decade", "x")


def test_hour_number_round_trips_to_start_of_hour(spark):
    hours = evaluate_expression(
        spark, hour_number_to_timestamp(hour_number("x")), "TIMESTAMP_NTZ", TIMESTAMPS
    )
    assert hours == [floor_time("hour", timestamp) for timestamp in TIMESTAMPS]


def test_numeric_buckets_round_toward_negative_infinity(spark):
    buckets = evaluate_expression(
        spark, floor_to_multiple(10, "x"), "BIGINT", [-11, -10, -1, 0, 9, 10, None]
    )
    assert buckets == [-20, -10, -10, 0, 0, 10, None]


def test_json_text_extracts_field_as_string(spark):
    expected = {
        '{"f": "a\\u00e9 "}': "aé ",
        '{"f": ""}': "",
        '{"f": "null"}': "null",
        '{"f": 5}': "5",
        '{"f": {"g": [1, true]}}': '{"g":[1,true]}',
        '{"f": "first", "f": "last"}': "last",
        ' {"f": 1} \r\n': "1",
        '{"f": 1} and more': None,
        '{"f": null}': None,
        '{"F": 1, "g": {"f": 2}}': None,
        '[{"f": 1}]': None,
        "{'f': 1}": None,
        '{"f": 1, "g": ': None,
        "null": None,
        None: None,
    }
    assert evaluate_expression(spark, json_text("x", "f"), "STRING", expected) == list(
        expected.values()
    )


def test_json_text_supports_special_characters_in_field_names(spark):
    document = '{"a.b`c\' ${env:HOME}": "found"}'
    assert evaluate_expression(
        spark, json_text("x", "a.b`c' ${env:HOME}"), "STRING", [document]
    ) == ["found"]


def test_json_integer_accepts_only_plain_64_bit_integers(spark):
    accepted = {
        "5": 5,
        '"5"': 5,
        '"-5"': -5,
        str(2**63 - 1): 2**63 - 1,
        '"x", "n": 6': 6,
    }
    rejected = [
        "5.0",
        "1e2",
        '"5.5"',
        '" 5"',
        '"5\\n"',
        '""',
        '"٥"',
        "true",
        "[5]",
        str(2**63),
    ]
    documents = [f'{{"n": {text}}}' for text in [*accepted, *rejected]]

    values = evaluate_expression(spark, json_integer("x", "n"), "STRING", documents)
    statuses = evaluate_expression(
        spark, json_integer_status("x", "n"), "STRING", documents
    )

    assert values == [*accepted.values(), *[None] * len(rejected)]
    assert statuses == ["integer"] * len(accepted) + ["not_integer"] * len(rejected)


def test_round_to_cents_uses_decimal_representation(spark):
    amounts = [1.005, -1.005, 2.675, float("nan"), 1e15, -1e15, None]
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.68"),
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, round_to_cents("x"), "DOUBLE", amounts) == expected
    )


def test_row_hash_distinguishes_nulls_empty_strings_and_separators(spark):
    values = [None, "", ":", "a", "a:", ":a", "-1", "1:a"]
    df = make_df(
        spark, "x STRING, y STRING", [(x, y) for x in values for y in values] * 2
    )
    assert df.selectExpr(row_hash(["x", "y"])).distinct().count() == len(values) ** 2


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a \\ `b` ${env:HOME}\n"
    result_df = spark.range(1).selectExpr(f"{literal(text)} AS {quoted('a`.b')}")
    assert result_df.first().asDict() == {"a`.b": text}


def test_json_with_trailing_content_is_treated_as_malformed(spark):
    # Synthetic documents, deliberately corrupted.
    malformed = [
        '{"n":5} junk}',
        '{"n":5}{"n":6}',
        '{"n":5},{"n":6}',
        '{"n":5},{}] }',
        '[{"n":5}]',
    ]
    documents = [' {"n":5}\n', *malformed]
    assert evaluate_expression(spark, json_text("x", "n"), "STRING", documents) == [
        "5",
        *[None] * 5,
    ]
    statuses = evaluate_expression(
        spark, json_integer_status("x", "n"), "STRING", documents
    )
    assert statuses == ["integer", *["no_payload"] * 5]

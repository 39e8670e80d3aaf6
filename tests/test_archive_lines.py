"""Tests for archive line parsing and file name validation. All lines are synthetic."""

import json

import pytest

from stepwell import DayRange
from stepwell.sources.archive_lines import parse_lines
from stepwell.sources.archive_names import classify_listing, list_expected_archives
from tests.support import at, make_df, line, collect_as_dict

LINE_WITHOUT_TYPE = (
    '{"id": "x", "public": true, "created_at": "2024-01-01T00:00:00", "Type": "T"}'
)

# Deliberately corrupted lines, mapped to the expected rejection reason and field.
BAD_LINES = {
    line(note="\0"): ("nul_escape", None),
    line(note="\\u0000"): ("nul_escape", None),
    "not JSON \\u0000": ("nul_escape", None),
    "": ("malformed", None),
    "  ": ("malformed", None),
    "null": ("malformed", None),
    '"text"': ("malformed", None),
    line()[:-1]: ("malformed", None),
    f"[{line()}]": ("malformed", None),
    line() + " trailing": ("malformed", None),
    line() + line(): ("malformed", None),
    f"{line()},{line()}": ("malformed", None),
    f"{line()},{line()}] trailing": ("malformed", None),
    line().replace('"', "'"): ("malformed", None),
    line(size=float("nan")): ("malformed", None),
    "{}": ("missing_field", "id"),
    LINE_WITHOUT_TYPE: ("missing_field", "type"),
    line(public=None): ("missing_field", "public"),
    line(id=1.0): ("bad_value", "id"),
    line(id=2**63): ("bad_value", "id"),
    line(id="", public=3): ("bad_value", "id"),
    line(type=12): ("bad_value", "type"),
    line(type=True): ("bad_value", "type"),
    line(type={"a": 1}): ("bad_value", "type"),
    line(public="True"): ("bad_value", "public"),
    line(public=1): ("bad_value", "public"),
    line(time="2023-02-29T00:00:00Z"): ("bad_value", "created_at"),
    line(time="2024-01-01T24:00:00Z"): ("bad_value", "created_at"),
    line(time="2024-01-01"): ("bad_value", "created_at"),
    line(time="now"): ("bad_value", "created_at"),
    line(time=1711500000): ("bad_value", "created_at"),
}


def parse(spark, lines):
    return parse_lines(
        make_df(spark, "line STRING", [(text,) for text in lines])
    ).collect()


def test_invalid_lines_report_first_rejection_reason(spark):
    assert {
        row.line: (row.reason, row.field) for row in parse(spark, BAD_LINES)
    } == BAD_LINES


def test_required_fields_accept_quoted_and_unquoted_values(spark):
    lines = [
        line(id=-5, public="false", type="12"),
        line(id="7", type="{x}"),
        f"  {line(8)}\r",
    ]
    assert [
        (row.github_id, row.type, row.public, row.reason) for row in parse(spark, lines)
    ] == [
        (-5, "12", False, None),
        (7, "{x}", True, None),
        (8, "PushEvent", True, None),
    ]


def test_timestamp_parsing_ignores_timezone_offset(spark):
    suffixes = ["", "Z", "+05:30", "-0800", "999Z"]
    rows = parse(
        spark, [line(time=f"2024-03-10T02:30:00.123456{suffix}") for suffix in suffixes]
    )
    assert {row.created_at for row in rows} == {at("2024-03-10 02:30:00.123456")}


def test_optional_fields_preserve_json_values(spark):
    values = [
        None,
        "null",
        "",
        'a "b"\n',
        "5",
        5,
        True,
        [1],
        {},
        "{}",
        '{"a": 1}',
        {"a": "é😀"},
    ]
    lines = [line(org=value) for value in values] + [
        line(org="{}").replace('"{}', '"\\u007B}')
    ]
    *rows, row_without_org = parse(spark, [*lines, line()])

    assert [json.loads(row.org) for row in rows] == [*values, "{}"]
    assert row_without_org.org is None


def test_payload_preserves_whole_number_floats_and_duplicate_keys(spark):
    (row,) = parse(spark, [line()[:-1] + ', "payload": {"n": 2.0, "k": 1, "k": 2}}'])
    assert (row.reason, row.payload) == (None, '{"n":2.0,"k":1,"k":2}')


def test_duplicate_top_level_fields_use_last_value(spark):
    (row,) = parse(spark, [line(1, org={})[:-1] + ', "id": 2, "org": null}'])
    assert (row.reason, row.github_id, row.org) == (None, 2, "null")


def test_archive_names_must_match_pattern_exactly(spark):
    expected = {
        "2015-01-01-0.json.gz": "selected",
        "2015-01-02-23.json.gz": "selected",
        "2015-01-03-0.json.gz": "out_of_range",
        "2015-01-01-00.json.gz": "not_an_archive",
        "2015-01-01-24.json.gz": "not_an_archive",
        "2015-1-01-1.json.gz": "not_an_archive",
        "2015-02-29-1.json.gz": "not_an_archive",
        "2015-01-01-1.json.gz.tmp": "not_an_archive",
        "2015-01-01-1.json.gz\n": "not_an_archive",
        "2015-01-01-1.JSON.gz": "not_an_archive",
    }
    listing_df = make_df(spark, "file_name STRING", [(name,) for name in expected])
    result_df = classify_listing(
        listing_df, DayRange.parse("2015-01-01", "2015-01-02")
    ).drop("file_hour")
    assert collect_as_dict(result_df) == {
        (name,): status for name, status in expected.items()
    }


@pytest.mark.parametrize(
    ("last", "hours"), [("2024-03-11", 48), ("2024-03-10", 24), ("2024-03-08", 0)]
)
def test_lists_24_expected_archives_per_day(spark, last, hours):
    archives_df = list_expected_archives(spark, DayRange.parse("2024-03-10", last))
    assert archives_df.select("file_name").distinct().count() == hours

"""Tests for rollup definition validation and serialization, and for aligning ranges to buckets."""

import json
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stepwell import (
    Average,
    Count,
    DistinctEstimate,
    InvalidDefinition,
    RollupDefinition,
    Touches,
)
from stepwell.functions.buckets import floor_time
from stepwell.plans.presets import COMMITS_BY_REPO, COUNTS_BY_TYPE, DAILY_COUNTS
from stepwell.plans.ranges import Span, get_enclosing_span, split_range_into_spans
from tests.support import at

HOURLY_TIMESTAMPS = st.integers(0, 20_000).map(
    lambda hours: at("2023-01-01") + timedelta(hours=hours)
)


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"levels": {}}, "at least one level"),
        ({"measures": {}}, "at least one measure"),
        ({"name": "../elsewhere"}, "letters, digits"),
        ({"levels": {"per hour": "hour"}}, "letters, digits"),
        ({"levels": {"weekly": "week", "monthly": "month"}}, "do not nest"),
        ({"levels": {"daily": "day", "hourly": "hour"}}, "do not nest"),
        ({"keys": ["type", "TYPE"]}, "column names"),
        ({"keys": ["grain"]}, "column names"),
        ({"measures": {"created_at": Count()}}, "column names"),
        ({"measures": {"_rows": Count()}}, "column names"),
        ({"partition_unit": "hour"}, "partition_unit"),
    ],
)
def test_rejects_invalid_definitions(fault, complaint):
    with pytest.raises(InvalidDefinition, match=complaint):
        replace(COUNTS_BY_TYPE, **fault)


def test_key_name_defaults_to_its_expression():
    assert replace(COUNTS_BY_TYPE, keys=["lower(type)"]).keys == {
        "lower(type)": "lower(type)"
    }


def test_date_trunc_levels_are_normalized_to_calendar_units():
    levels = {
        "hourly": "date_trunc('hour', created_at)",
        "daily": "DATE_TRUNC('DAY',created_at)",
    }
    assert replace(COUNTS_BY_TYPE, levels=levels).levels == {
        "hourly": "hour",
        "daily": "day",
    }


def test_definitions_round_trip_through_json():
    measures = {
        "a": Average("x"),
        "b": DistinctEstimate("y", precision=10),
        "c": Touches("z"),
    }
    for definition in (
        COMMITS_BY_REPO,
        DAILY_COUNTS,
        replace(COUNTS_BY_TYPE, measures=measures),
    ):
        serialized = json.dumps(definition.to_dict())
        assert RollupDefinition.from_dict(json.loads(serialized)) == definition


@pytest.mark.parametrize(
    "fault",
    [
        {"measures": {"n": {"kind": "Median"}}},
        {"measures": {"n": {"kind": "Sum"}}},
        {"x": 1},
    ],
)
def test_rejects_invalid_json_definitions(fault):
    with pytest.raises(InvalidDefinition):
        RollupDefinition.from_dict({**COUNTS_BY_TYPE.to_dict(), **fault})


def test_enclosing_span_expands_range_to_bucket_boundaries():
    span = get_enclosing_span(
        COUNTS_BY_TYPE, "daily", at("2024-03-20 09:30"), at("2024-03-30 14:00")
    )
    assert span == Span("daily", at("2024-03-20"), at("2024-03-31"))
    assert get_enclosing_span(
        COUNTS_BY_TYPE, "daily", None, at("2024-03-30")
    ).end == at("2024-03-30")


@given(HOURLY_TIMESTAMPS, HOURLY_TIMESTAMPS)
def test_range_splits_into_few_contiguous_bucket_aligned_spans(start, end):
    spans = split_range_into_spans(COUNTS_BY_TYPE, start, end)
    if end <= start:
        assert spans == []
        return
    assert (spans[0].start, spans[-1].end) == (start, end)
    assert all(left.end == right.start for left, right in pairwise(spans))
    assert len(spans) <= 5
    for level, span_start, span_end in spans:
        unit = COUNTS_BY_TYPE.unit(level)
        assert (
            floor_time(unit, span_start)
            == span_start
            < span_end
            == floor_time(unit, span_end)
        )


def test_rejects_range_finer_than_rollup_grain():
    with pytest.raises(ValueError, match="finer than the rollup"):
        split_range_into_spans(COUNTS_BY_TYPE, at("2024-01-01 00:30"), at("2024-02-01"))

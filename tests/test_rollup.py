"""Tests that a stored rollup's views stay exact across changes, flushes, replays and failures."""

from dataclasses import replace

import pandas as pd
import pytest

from stepwell import (
    roll_up,
)
from stepwell.plans.presets import COMMITS_BY_REPO, COUNTS_BY_TYPE, DAILY_COUNTS
from tests.support import (
    at,
    change,
    make_changes_df,
    make_event,
    make_df,
    collect_as_dict,
)

NON_EMPTY_COMMITS_BY_REPO = replace(
    COMMITS_BY_REPO, name="live_commits", keep_empty=False
)
JANUARY = at("2015-01-01")
FEBRUARY = at("2015-02-01")

BACKFILL_EVENTS = [
    make_event("2015-01-31 22:05:00", commits=2),
    make_event("2015-01-31 22:59:59", commits=3),
    make_event("2015-01-31 23:00:00", repo="b/y", commits=4),
    make_event("2015-01-31 23:30:00", "WatchEvent"),
    make_event("2015-02-01 00:00:00", commits=7),
    make_event("2015-02-01 00:10:00", repo=None, commits=1),
]
CHANGE_BATCHES = [
    [change(new=make_event("2015-01-31 22:30:00", commits=10))],
    [
        change(
            BACKFILL_EVENTS[2], make_event("2015-02-01 00:20:00", repo="b/y", commits=6)
        )
    ],
    [
        change(new=make_event("2015-02-01 00:30:00")),
        change(new=make_event("2015-02-01 00:40:00", repo=None, commits=2)),
    ],
    [change(old=BACKFILL_EVENTS[4])],
]
MISSING_ROW = "no row"

# Expected monthly commit totals after the backfill and after each change batch.
EXPECTED_MONTHLY = {
    ("PushEvent", "a/x", JANUARY): [5, 15, 15, 15, 15],
    ("PushEvent", "a/x", FEBRUARY): [7, 7, 7, 7, None],
    ("PushEvent", "b/y", JANUARY): [4, 4, MISSING_ROW, MISSING_ROW, MISSING_ROW],
    ("PushEvent", "b/y", FEBRUARY): [MISSING_ROW, MISSING_ROW, 6, 6, 6],
    ("PushEvent", None, FEBRUARY): [1, 1, 1, 3, 3],
    ("WatchEvent", "a/x", JANUARY): [None] * 5,
}
EXPECTED_MONTHLY_WITH_EMPTY_GROUPS = {
    **EXPECTED_MONTHLY,
    ("PushEvent", "a/x", FEBRUARY): [7, 7, 7, 7, 0],
    ("PushEvent", "b/y", JANUARY): [4, 4, 0, 0, 0],
}


def make_inserts_df(spark, *events):
    return make_changes_df(spark, [change(new=event) for event in events])


def compute_grand_total(rollup, level="monthly"):
    return sum(value or 0 for value in collect_as_dict(rollup.view(level)).values())


@pytest.mark.parametrize(
    ("zone", "day"), [("UTC", "2015-01-01"), ("Asia/Tokyo", "2015-01-02")]
)
def test_timezone_aware_timestamps_are_bucketed_in_definition_timezone(
    spark, zone, day
):
    timestamps = ["2015-01-01 15:00:00Z"] + ["2015-01-01 03:00:00Z"] * (zone == "UTC")
    df = make_df(spark, "t STRING", zip(timestamps)).selectExpr(
        "timestamp(t) AS created_at"
    )
    by_unit_df = roll_up(df, replace(COUNTS_BY_TYPE, keys=[], zone=zone)).where(
        "grain = 'daily'"
    )
    by_date_df = roll_up(df, replace(DAILY_COUNTS, zone=zone))

    assert collect_as_dict(by_unit_df) == {("daily", at(day)): len(timestamps)}
    assert collect_as_dict(by_date_df) == {("daily", at(day).date()): len(timestamps)}

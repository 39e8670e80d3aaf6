"""Tests for the error bounds of approximate aggregates and forecast accuracy on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from stepwell.analytics.estimates import find_heavy_hitters, quantiles_by_grain
from stepwell.analytics.forecast import forecast_weekly_seasonality
from stepwell.analytics.series import Series
from stepwell.jobs import dashboards
from stepwell.jobs.dashboards_sql import GAP_FILLED_HOURS
from stepwell.jobs.shared_sql import (
    DAY_MONTH_GRAINS,
    ENRICHED_EVENTS,
    union_by_grain,
    cut,
    json_text,
)
from tests.support import at, to_multiset, make_df, run_sql


@pytest.fixture(params=["large", "odd"])
def tables(request, tables_root, odd_tables):
    return str(tables_root / "sf0.1") if request.param == "large" else odd_tables


def assert_is_quantile(estimate, fraction, values):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (fraction + 0.01) * len(values)
    assert sum(value <= estimate for value in values) >= (fraction - 0.01) * len(values)


def test_approx_distinct_actors_is_within_tolerance(spark, tables):
    exact_sql = union_by_grain(f"""
        SELECT $grain, type, $bucket, count(*), count(DISTINCT {json_text("actor", "login")})
        FROM repo_events GROUP BY ALL""")
    expected = {row[:-1]: row[-1] for row in to_multiset(run_sql(tables, exact_sql))}
    actual = {
        row[:-1]: row[-1]
        for row in to_multiset(dashboards.approx_distinct_actors(spark, tables))
    }

    assert actual.keys() == expected.keys()
    for group, actor_count in expected.items():
        assert abs(actual[group] - actor_count) <= (
            max(0.05 * actor_count, 2) if actor_count else 0
        )


def test_push_size_quantiles_are_within_rank_error_bound(spark, tables):
    exact_sql = f"WITH {ENRICHED_EVENTS}" + union_by_grain(
        " SELECT $grain, $bucket, list(commits) FROM named_events "
        "WHERE commits IS NOT NULL GROUP BY ALL",
        DAY_MONTH_GRAINS,
    )
    push_sizes = {
        (grain, bucket): values
        for grain, bucket, values in to_multiset(run_sql(tables, exact_sql))
    }
    rows = dashboards.approx_push_size_quantiles(spark, tables).collect()

    assert len(rows) == len(push_sizes)
    for row in rows:
        values = push_sizes[row.grain, row.created_at]
        assert row.sized_events == len(values)
        for estimate, fraction in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_is_quantile(estimate, fraction, values)


def test_quantiles_are_accurate_when_all_values_are_distinct(spark):
    source_df = spark.range(200_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-05' AS time"
    )
    (row,) = quantiles_by_grain(
        source_df, "id", "time", {"daily": "day"}, {"p90": 0.9}
    ).collect()
    assert abs(row.p90 - 180_000) <= 200


def assert_are_heavy_hitters(rows, counts):
    total = counts.total()
    estimates = {item: estimate for _, item, _, estimate in rows}
    assert {reported_total for _, _, reported_total, _ in rows} <= {total}
    assert {
        item for item, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert counts[item] >= 0.005 * total
        assert abs(estimate - counts[item]) <= 0.0025 * total


def test_approx_busiest_repos_finds_all_heavy_hitters(spark, tables):
    exact_sql = f"""WITH {ENRICHED_EVENTS}
        SELECT {cut("month")}, reponame, count(*) FROM named_events
        WHERE reponame IS NOT NULL GROUP BY ALL"""
    counts_by_month = defaultdict(Counter)
    for month, repo_name, count in to_multiset(run_sql(tables, exact_sql)):
        counts_by_month[month][repo_name] = count
    rows = dashboards.approx_busiest_repos(spark, tables).collect()

    for month, counts in counts_by_month.items():
        assert_are_heavy_hitters(
            [row for row in rows if row.created_at == month], counts
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "if(id % 3 = 0, -1, if(id % 50 = 1, -2, if(id % 200 = 2, -3, id)))"
    source_df = spark.range(300_000).selectExpr(
        f"{key_expr} AS key", "TIMESTAMP_NTZ '2024-01-05' AS time"
    )
    result_df = find_heavy_hitters(source_df, "key", "time", "month", 0.01)

    counts = Counter(source_df.select("key").toArrow()["key"].to_pylist())
    assert_are_heavy_hitters(
        result_df.select("time", "item", "total", "estimate").collect(), counts
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_hour_of_week_mean_baseline(
    spark, tables_root, scale
):
    tables = str(tables_root / scale)
    history, held_out = defaultdict(list), {}
    for event_type, hour, count, _ in to_multiset(run_sql(tables, GAP_FILLED_HOURS)):
        if hour < at("2024-03-14"):
            history[event_type, hour.weekday(), hour.hour].append(count)
        else:
            held_out[event_type, hour] = count
    trained_types = {
        event_type for (event_type, *_), counts in history.items() if any(counts)
    }
    rows = dashboards.hourly_volume_forecast(spark, tables).collect()

    assert {(row.type, row.created_at): row.actual_events for row in rows} == {
        (event_type, hour): count
        for (event_type, hour), count in held_out.items()
        if event_type in trained_types
    }
    forecast_sse = baseline_sse = 0.0
    for event_type, hour, actual, predicted in rows:
        assert math.isfinite(predicted) and predicted >= 0
        hour_of_week_counts = history[event_type, hour.weekday(), hour.hour]
        forecast_sse += (actual - predicted) ** 2
        baseline_sse += (
            actual - sum(hour_of_week_counts) / len(hour_of_week_counts)
        ) ** 2
    assert forecast_sse <= baseline_sse


def test_forecast_learns_weekly_pattern_without_data_leakage(spark):
    monday = at("2024-01-01")
    peaks = [
        monday + timedelta(weeks=week, hours=hour)
        for week in range(4)
        for hour in (9, 40)
    ]
    rows = [("steady", hour, 50) for hour in peaks]
    rows += [("steady", at("2024-01-29 03:00"), 9999), ("unseen", at("2024-01-30"), 5)]
    hourly_series = Series(
        make_df(spark, "k STRING, t TIMESTAMP_NTZ, n BIGINT", rows), "k", "t", "n"
    )

    forecast_df = forecast_weekly_seasonality(
        hourly_series, monday, at("2024-01-29"), at("2024-02-04 23:00")
    )

    assert forecast_df.count() == 168
    assert set(
        to_multiset(forecast_df.where("predicted > 0").select("t", "predicted"))
    ) == {
        (at("2024-01-29 09:00"), 50.0),
        (at("2024-01-30 16:00"), 50.0),
    }


def test_quantiles_preserve_large_integer_precision(spark):
    df = make_df(spark, "n BIGINT, t TIMESTAMP_NTZ", [(2**53 + 1, at("2024-01-01"))])
    result_df = quantiles_by_grain(df, "n", "t", {"daily": "day"}, {"p50": 0.5})
    assert result_df.first().p50 == 2**53 + 1

"""Jobs that compute dashboard metrics from rollups rather than from individual events."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.analytics.estimates import find_heavy_hitters, quantiles_by_grain
from stepwell.analytics.forecast import forecast_weekly_seasonality
from stepwell.analytics.lineage import aggregate_fork_trees, find_rename_families
from stepwell.analytics.ranking import compute_daily_shares, top_n_per_group
from stepwell.analytics.series import (
    Series,
    get_day_range,
    fit_linear_trends,
    add_month_over_month_growth,
    add_running_totals,
    detect_spikes,
    add_trailing_24h_total,
)
from stepwell.functions.events import (
    ACTOR_LOGIN,
    COMMITS,
    REPO_NAME,
    extract_repo_owner,
)
from stepwell.functions.sqltext import prevent_inlining
from stepwell.jobs.inputs import get_or_backfill_rollup, read_commit_state
from stepwell.operators.aggregate import roll_up_level
from stepwell.operators.views import get_view_partials
from stepwell.plans.definition import RollupDefinition
from stepwell.plans.measures import Count, DistinctEstimate, Measure, Sum
from stepwell.plans.presets import (
    ALL_TIME_COMMITS,
    COMMITS_BY_REPO,
    COUNTS_BY_TYPE,
    DAY_MONTH,
)
from stepwell.sources.tables import read_table

FIRST_HOUR = datetime(2023, 11, 1)
LAST_HOUR = datetime(2024, 3, 27, 23)
"""Default time range for hourly series."""


def top_repos_monthly(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each month's top repositories by commit count, using the live monthly view."""
    commits = _read_live_commits(spark, data_dir, "monthly")
    totals = Series.summed(commits, "reponame", "created_at", "num_commits").rows
    return top_n_per_group(
        totals, per="created_at", key="reponame", measure="num_commits", places=places
    )


def type_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's share of daily events and its peak hour."""
    hourly_counts = _build_hourly_count_series(spark, data_dir).rows
    return compute_daily_shares(
        hourly_counts, key="type", time="created_at", measure="countstar"
    )


def hourly_series_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = FIRST_HOUR,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Gap-fill the hourly counts for each event type and add a trailing 24-hour total."""
    return add_trailing_24h_total(
        _build_hourly_count_series(spark, data_dir), first, last
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: datetime = FIRST_HOUR,
    forecast_from: datetime = datetime(2024, 3, 14),
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Fit weekly seasonality per event type; return predicted and actual holdout hourly counts."""
    hourly_series = _build_hourly_count_series(spark, data_dir)
    return forecast_weekly_seasonality(
        hourly_series, train_from, forecast_from, last
    ).withColumnsRenamed({"actual": "actual_events", "predicted": "predicted_events"})


def repo_running_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's daily commits with rolling seven-day and cumulative totals."""
    commits = _read_live_commits(spark, data_dir, "daily")
    daily_series = Series.summed(commits, "reponame", "created_at", "num_commits")
    return add_running_totals(daily_series, days=7).withColumnsRenamed(
        {"recent": "commits_7d", "running": "running_commits"}
    )


def owner_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live monthly view by owner and compute month-over-month commit growth."""
    commits = _read_live_commits(spark, data_dir, "monthly")
    commits_with_owner = commits.selectExpr(
        "*", f"{extract_repo_owner('reponame')} AS owner"
    )
    monthly_series = Series.summed(
        commits_with_owner, "owner", "created_at", "num_commits"
    )
    return add_month_over_month_growth(monthly_series).withColumnRenamed(
        "previous", "previous_commits"
    )


def commits_per_push_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily temp views of two rollups to report pushes, commits and active repos."""
    events = read_table(spark, data_dir, "repo_events")
    for definition in (COUNTS_BY_TYPE, COMMITS_BY_REPO):
        view = roll_up_level(events, definition, "daily")
        view.createOrReplaceTempView(definition.view_names["daily"])
    return spark.sql("""
        SELECT created_at, pushes, num_commits, active_repos,
               num_commits / pushes AS commits_per_push
        FROM (SELECT created_at, countstar AS pushes FROM by_type_daily WHERE type = 'PushEvent')
        JOIN (
            SELECT created_at, sum(num_commits) AS num_commits, count(reponame) AS active_repos
            FROM by_type_repo_daily
            WHERE type = 'PushEvent'
            GROUP BY created_at
        ) USING (created_at)
    """)


def range_totals_mixed_grains(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2023, 11, 20, 7),
    end: datetime = datetime(2024, 3, 12, 18),
    store_path: str | None = None,
) -> DataFrame:
    """Sum commits over an hour-aligned range using a rollup's monthly, daily and hourly grains."""
    rollup = get_or_backfill_rollup(spark, data_dir, COMMITS_BY_REPO, store_path)
    return rollup.total_between(start, end)


def repo_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a repository's event count exceeds ten times its prior 28-day mean."""
    events = read_table(spark, data_dir, "repo_events")
    first_day, _ = get_day_range(events, "created_at")
    daily_series = _build_daily_repo_series(events, "countstar", Count())
    return detect_spikes(daily_series, first_day).withColumnRenamed(
        "prior", "prior_events"
    )


def repo_commit_trend(
    spark: SparkSession, data_dir: str, *, active_days: int = 5
) -> DataFrame:
    """Fit a linear trend to each active repository's daily commits to measure growth or decline."""
    events = read_table(spark, data_dir, "repo_events")
    daily_series = _build_daily_repo_series(events, "num_commits", Sum(COMMITS))
    trends = fit_linear_trends(daily_series, *get_day_range(events, "created_at"))
    return trends.where(f"active_days >= {active_days}")


def approx_distinct_actors(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Estimate distinct actors by type per hour, day and month from stored hourly sketches."""
    measures = {"countstar": Count(), "actors": DistinctEstimate(ACTOR_LOGIN)}
    definition = replace(COUNTS_BY_TYPE, name="actors_by_type", measures=measures)
    return get_or_backfill_rollup(spark, data_dir, definition, store_path).views()


def approx_push_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of commits per event for each day and month."""
    events = read_table(spark, data_dir, "repo_events")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = quantiles_by_grain(events, COMMITS, "created_at", DAY_MONTH, quantiles)
    return estimates.withColumnRenamed("values", "sized_events")


def approx_busiest_repos(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find each month's heavy-hitter repositories, which skew a rollup, without exact counts."""
    events = read_table(spark, data_dir, "repo_events")
    return find_heavy_hitters(
        events, REPO_NAME, "created_at", "month", share
    ).selectExpr(
        "created_at",
        "item AS reponame",
        "total AS month_events",
        "estimate AS estimated_events",
    )


def repo_rename_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rename chains and sum commits across each repository's old and new names."""
    monthly_commits = _read_live_commits(spark, data_dir, "monthly")
    repo_commits = monthly_commits.groupBy("reponame").agg(
        F.sum("num_commits").alias("num_commits")
    )
    return find_rename_families(
        read_table(spark, data_dir, "event_changes"), repo_commits
    )


def fork_tree_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up commits from direct and transitive forks to their root repository."""
    events = read_table(spark, data_dir, "repo_events")
    return aggregate_fork_trees(
        events, roll_up_level(events, ALL_TIME_COMMITS, "overall")
    )


def _read_live_commits(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Return a live view's partial aggregates. Summing them directly avoids the view's shuffle."""
    return get_view_partials(read_commit_state(spark, data_dir), [level])


def _build_hourly_count_series(spark: SparkSession, data_dir: str) -> Series:
    counts = roll_up_level(
        read_table(spark, data_dir, "repo_events"), COUNTS_BY_TYPE, "hourly"
    )
    return Series(counts, key="type", time="created_at", measure="countstar")


def _build_daily_repo_series(events: DataFrame, name: str, measure: Measure) -> Series:
    definition = RollupDefinition(
        name="by_repo",
        keys=["reponame"],
        bucket="created_at",
        levels={"daily": "day"},
        measures={name: measure},
    )
    events_with_repo = events.selectExpr(
        "*", f"{prevent_inlining(REPO_NAME)} AS reponame"
    )
    totals = roll_up_level(
        events_with_repo.where("reponame IS NOT NULL"), definition, "daily"
    )
    return Series(totals, key="reponame", time="created_at", measure=name)

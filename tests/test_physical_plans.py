"""Regression tests for the physical plan properties that matter at scale."""

import re

import pytest

from stepwell import roll_up
from stepwell.jobs import change_feed, dashboards, flushing
from stepwell.operators.aggregate import compute_net_deltas
from stepwell.operators.changes import (
    prune_image_fields,
    build_rejection_notices,
    to_signed_rows,
)
from stepwell.plans.presets import COMMITS_BY_REPO, COUNTS_BY_TYPE
from stepwell.sources.archive_lines import parse_lines
from stepwell.sources.tables import read_table
from tests.support import change, get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange \w+", plan))


def get_read_schemas(plan):
    return re.findall(r"ReadSchema: (\S+)", plan)


def test_rollup_levels_share_one_pruned_scan_and_parse_json_once(spark, sample_tables):
    plan = get_executed_plan(
        roll_up(read_table(spark, sample_tables, "repo_events"), COMMITS_BY_REPO)
    )
    assert get_read_schemas(plan) == [
        "struct<type:string,created_at:timestamp_ntz,repo:string,payload:string>"
    ]
    assert (plan.count("from_json("), count_shuffles(plan)) == (2, 2)
    assert "partial_sum" in plan


def test_net_deltas_read_only_required_image_fields(spark, sample_tables):
    changes_df = read_table(spark, sample_tables, "event_changes")
    plan = get_executed_plan(
        compute_net_deltas(to_signed_rows(changes_df), COUNTS_BY_TYPE)
    )
    (schema,) = get_read_schemas(plan)
    assert "payload" not in schema
    assert count_shuffles(plan) == 1


def test_image_field_pruning_is_pushed_down_to_scan(spark, sample_tables):
    changes_df = read_table(spark, sample_tables, "event_changes")
    (schema,) = get_read_schemas(
        get_executed_plan(prune_image_fields(changes_df, [COUNTS_BY_TYPE]))
    )
    assert "created_at" in schema
    assert "payload" not in schema


def test_rejection_notices_do_not_read_full_row_images(spark, sample_tables):
    changes_df = read_table(spark, sample_tables, "event_changes")
    assert "payload" not in get_executed_plan(build_rejection_notices(changes_df))


def test_change_feed_audit_scans_each_table_once(spark, sample_tables):
    plan = get_executed_plan(change_feed.change_feed_audit(spark, sample_tables))
    assert len(get_read_schemas(plan)) == 2


def test_three_live_views_share_two_scans_and_one_shuffle(spark, sample_tables):
    plan = get_executed_plan(flushing.commit_live_views(spark, sample_tables))
    assert (len(get_read_schemas(plan)), count_shuffles(plan)) == (2, 1)


def test_range_read_pushes_predicates_down_to_both_scans(spark, sample_tables):
    plan = get_executed_plan(flushing.commit_view_range_read(spark, sample_tables))
    assert (
        plan.count("EqualTo(type,PushEvent)") == plan.count("LessThan(created_at") == 2
    )


def test_filtering_parsed_lines_does_not_reparse_json(spark, sample_tables):
    parsed_df = parse_lines(read_table(spark, sample_tables, "archive_lines"))
    assert (
        get_executed_plan(parsed_df.where("reason IS NULL AND public")).count(
            "from_json("
        )
        == 1
    )


def test_line_field_casts_use_whole_stage_codegen(spark, sample_tables):
    plan = get_executed_plan(
        parse_lines(read_table(spark, sample_tables, "archive_lines"))
    )
    (cast_node,) = [node for node in plan.splitlines() if "AS github_id" in node]
    assert re.search(r"\*\(\d+\) Project", cast_node)


def test_top_repos_applies_window_group_limit_before_shuffle(spark, sample_tables):
    plan = get_executed_plan(dashboards.top_repos_monthly(spark, sample_tables))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)

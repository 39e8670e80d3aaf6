"""End-to-end CLI tests, from loading raw archives to running a query."""

import json

import pytest

from stepwell.cli import main
from stepwell.jobs.catalog import JOBS
from tests.support import (
    change,
    make_event,
    gzip_lines,
    line,
    collect_as_dict,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_load_define_apply_flush_and_query(spark, run, tmp_path):
    store_dir = tmp_path / "store"
    archive_dir = tmp_path / "archives"
    feed_path = tmp_path / "feed.parquet"
    archive_dir.mkdir()
    (archive_dir / "2024-03-27-0.json.gz").write_bytes(gzip_lines([line(1), line(2)]))
    write_table(
        feed_path,
        "event_changes",
        [change(new=make_event("2024-03-01", "WikiEvent"), row_id=-1)],
    )

    assert "2024-03-27-1.json.gz" in run(
        "load", store_dir, archive_dir, "2024-03-27", "2024-03-27"
    )
    assert "by_type_monthly" in run("define", store_dir, "by_type")
    (archive_dir / "2024-03-27-1.json.gz").write_bytes(gzip_lines([line(3)]))
    run("watch", store_dir, archive_dir, tmp_path / "checkpoint", "--once")
    run("apply", store_dir, feed_path)
    assert json.loads(run("flush", store_dir, "by_type", "hourly"))["prunes"] == 2
    assert json.loads(run("status", store_dir))["queued_parts"]["daily"] == 1
    assert main(["apply", str(store_dir), str(feed_path), "--rollup", "by_type"]) == 1
    run(
        "sql",
        store_dir,
        "SELECT type, countstar FROM by_type_monthly",
        "--output",
        tmp_path / "out",
    )

    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_as_dict(result_df) == {("PushEvent",): 3, ("WikiEvent",): 1}


def test_defines_rollup_from_json_file_on_custom_source(run, sample_tables, tmp_path):
    definition = {
        "name": "orders",
        "bucket": "o_orderdate",
        "levels": {"yearly": "year"},
        "measures": {"placed": {"kind": "Count"}},
    }
    (tmp_path / "orders.json").write_text(json.dumps(definition))
    run(
        "define",
        tmp_path,
        tmp_path / "orders.json",
        "--source",
        f"{sample_tables}/orders.parquet",
    )
    assert "placed" in run("sql", tmp_path, "SELECT * FROM orders_yearly")


def test_follow_applies_change_files_to_rollup_with_custom_source(run, tmp_path):
    store_dir = tmp_path / "store"
    source_path = tmp_path / "events.parquet"
    changes_dir = tmp_path / "inbox"
    write_table(source_path, "repo_events", [make_event("2024-03-01")] * 40)
    write_table(
        changes_dir / "1.parquet",
        "event_changes",
        [change(new=make_event("2024-03-01"))] * 2,
    )

    run("define", store_dir, "daily_counts", "--source", source_path)
    run(
        "follow",
        store_dir,
        changes_dir,
        tmp_path / "checkpoint",
        "daily_counts",
        "--once",
    )

    assert "42" in run("sql", store_dir, "SELECT value FROM daily_counts_daily")


def test_lists_and_runs_jobs(run, sample_tables):
    assert len(run("jobs").splitlines()) == len(JOBS)
    assert "file_hour" in run("run", "archive_missing_hours", sample_tables)


@pytest.mark.usefixtures("spark")
def test_unknown_rollup_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["flush", str(tmp_path), "nothing"]) == 1
    assert "has no rollup 'nothing'" in capsys.readouterr().err

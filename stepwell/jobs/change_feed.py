"""Jobs that preprocess, audit and profile the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.buckets import truncate_time
from stepwell.functions.events import COMMITS, REPO_NAME
from stepwell.operators.changes import to_signed_rows
from stepwell.operators.feed_reports import profile_lateness, compute_view_history
from stepwell.operators.history import audit_images, compute_net_changes
from stepwell.operators.transactions import get_rejections_with_txn_size
from stepwell.plans.measures import SIGN_COLUMN
from stepwell.plans.presets import COUNTS_BY_TYPE
from stepwell.sources.tables import read_table
from stepwell.storage.store import PART, Store


def change_deltas(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Enqueue one unaggregated, signed hourly delta per row image, with its ``change_id``."""
    deltas_df = to_signed_rows(read_table(spark, data_dir, "event_changes")).selectExpr(
        "change_id",
        f"CAST({SIGN_COLUMN} AS BIGINT) AS countstar_diff",
        "type",
        f"{REPO_NAME} AS reponame",
        f"{truncate_time('hour', 'created_at')} AS created_at",
        f"{SIGN_COLUMN} * {COMMITS} AS num_commits_diff",
    )
    return Store(spark, store_path).append("change-deltas", deltas_df)


def change_refusals(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Quarantine and return truncations and other changes that no rollup can apply."""
    rejected_df = get_rejections_with_txn_size(
        read_table(spark, data_dir, "event_changes")
    )
    stored_df = Store(spark, store_path).append("refused-changes", rejected_df)
    return stored_df.select(
        "change_id", "batch_no", "txn_id", "op", "reason", "txn_changes"
    )


def change_netting(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Compact each row's changes into one net change and store it, to reduce work for rollups."""
    net_changes_df = compute_net_changes(read_table(spark, data_dir, "event_changes"))
    store = Store(spark, store_path)
    staged = store.stage(
        "net-changes", net_changes_df.selectExpr("*", f"op <> 'NONE' AS {PART}")
    )
    with store.begin() as txn:
        txn.add(staged.only(lambda part: part.label == "true"))
    return store.scan(staged).selectExpr(
        "row_id",
        "op AS net_op",
        "changes",
        "old_row.type AS old_type",
        "old_row.created_at AS old_created_at",
        "new_row.type AS new_type",
        "new_row.created_at AS new_created_at",
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before-images against prior row state and count the results per batch and operation.

    Rollups do not validate before-images, so an incorrect one silently corrupts all of them.
    """
    audit_df = audit_images(
        read_table(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "event_changes"),
    )
    return audit_df.groupBy("batch_no", "op", "verdict").agg(
        F.expr("count(1) AS changes"), F.expr("min(change_id) AS first_change_id")
    )


def type_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive monthly counts by event type as of the end of each change batch."""
    events_df = read_table(spark, data_dir, "repo_events")
    changes_df = read_table(spark, data_dir, "event_changes")
    return compute_view_history(events_df, changes_df, COUNTS_BY_TYPE, "monthly").where(
        "countstar > 0"
    )


def late_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each batch's changes arrive and how many time buckets a flush must update."""
    return profile_lateness(read_table(spark, data_dir, "event_changes"))

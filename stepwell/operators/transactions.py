"""Transaction-level operations on a change feed, keyed by ``txn_id``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.operators.changes import REJECTION_REASON_SQL
from stepwell.operators.skew import salted_join, with_group_aggregates

MAX_BROADCAST_IDS = 1_000_000


def get_rejections_with_txn_size(changes: DataFrame) -> DataFrame:
    """Return the rejected changes with their ``reason`` and transaction size, ``txn_changes``."""
    with_reason_df = changes.selectExpr("*", f"{REJECTION_REASON_SQL} AS reason")
    rejected_txn_ids_df = (
        with_reason_df.where("reason IS NOT NULL").select("txn_id").distinct()
    )
    _, affected_df = split_by_outcome(with_reason_df, rejected_txn_ids_df)
    with_txn_size_df = with_group_aggregates(
        affected_df, group="txn_id", spread_by="change_id", txn_changes=("count", "1")
    )
    return with_txn_size_df.where("reason IS NOT NULL")


def find_aborted_transactions(changes: DataFrame) -> DataFrame:
    """Return an ``error`` and the first truncate's ``change_id`` for each truncating transaction."""
    return (
        changes.where("op = 'TRUNCATE'")
        .groupBy("txn_id")
        .agg(F.expr("min(change_id) AS change_id"))
        .selectExpr("*", "'a table that feeds a rollup cannot be truncated' AS error")
    )


def split_by_outcome(
    changes: DataFrame, aborted: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> tuple[DataFrame, DataFrame]:
    """Split changes into ``(committed, aborted)`` by whether their ``txn_id`` is in ``aborted``.

    Aborts are rare, so their ids are normally broadcast to avoid shuffling the feed. Above
    ``max_broadcast_ids`` a salted join is used, since one transaction may hold much of the feed.
    """
    aborted_ids_df = aborted.select("txn_id")
    if aborted_ids_df.count() <= max_broadcast_ids:
        join_aborted = partial(changes.join, F.broadcast(aborted_ids_df), "txn_id")
    else:
        join_aborted = partial(
            salted_join, changes, aborted_ids_df, "txn_id", spread_by="change_id"
        )
    return join_aborted("left_anti"), join_aborted("left_semi")

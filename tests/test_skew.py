"""Tests that the skew-safe operators match the equivalent plain window functions."""

from collections import Counter

import pytest

from stepwell.operators.skew import salted_join, with_group_aggregates, with_lag
from stepwell.operators.transactions import find_aborted_transactions, split_by_outcome
from stepwell.sources.tables import read_table
from tests.support import to_multiset, change, make_changes_df, make_event


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows on one hot key, the rest in small groups, some nulls."""
    return spark.range(-1500, 1500).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pmod(hash(id), 400)) AS owner",
        "if(id % 7 = 0, NULL, pmod(hash(id), 50)) AS value",
    )


@pytest.mark.parametrize("function", ["count", "sum", "min", "max"])
def test_group_aggregate_matches_window_aggregate(rows, function):
    salted_df = with_group_aggregates(
        rows, group="owner", spread_by="id", found=(function, "value")
    )
    expected_df = rows.selectExpr(
        "*", f"{function}(value) OVER (PARTITION BY owner) AS found"
    )
    assert to_multiset(salted_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


def test_lag_matches_window_lag_across_block_boundaries(rows):
    blocks_df = rows.selectExpr(
        "*", "shiftright(id, 8) AS outer_block", "shiftright(id, 4) AS block"
    )
    order = [["outer_block"], ["block"], ["id"]]
    lagged_df = with_lag(blocks_df, "found", "value", group="owner", order=order)
    expected_df = rows.selectExpr(
        "*", "lag(value) OVER (PARTITION BY owner ORDER BY id) AS found"
    )
    assert to_multiset(lagged_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


@pytest.mark.usefixtures("many_tasks")
def test_hot_key_is_distributed_across_partitions(rows):
    for result_df in (
        with_group_aggregates(
            rows.hint("merge"), group="owner", spread_by="id", n=("count", "1")
        ),
        salted_join(
            rows.hint("merge"), rows.selectExpr("id AS owner"), "owner", "left", "id"
        ),
        with_lag(rows, "before", "value", group="owner", order=[["id >> 4"], ["id"]]),
    ):
        partition_sizes = Counter(
            pid
            for pid, *_ in to_multiset(
                result_df.selectExpr("spark_partition_id()", "*")
            )
        )
        assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_split_by_outcome_matches_for_broadcast_and_salted_joins(spark, odd_tables):
    changes_df = read_table(spark, odd_tables, "event_changes")
    aborted_df = find_aborted_transactions(changes_df)
    broadcast_result, salted_result = (
        [
            to_multiset(df.select("change_id"))
            for df in split_by_outcome(changes_df, aborted_df, broadcast_threshold)
        ]
        for broadcast_threshold in (1000, 0)
    )
    assert broadcast_result == salted_result
    assert all(broadcast_result)


@pytest.mark.parametrize("most_to_broadcast", [1000, 0])
def test_truncate_in_another_batch_aborts_transaction(spark, most_to_broadcast):
    aborted_df = find_aborted_transactions(
        make_changes_df(spark, [change(op="TRUNCATE", txn_id=7)])
    )
    later_batch_df = make_changes_df(
        spark, [change(new=make_event("2024-01-01"), txn_id=txn) for txn in (7, 8)]
    )
    outcome_dfs = split_by_outcome(later_batch_df, aborted_df, most_to_broadcast)
    assert [[row.txn_id for row in df.collect()] for df in outcome_dfs] == [[8], [7]]

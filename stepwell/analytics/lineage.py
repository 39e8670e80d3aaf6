"""Aggregate totals across repositories related by renames or forks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.analytics.graphs import connected_components, find_tree_roots
from stepwell.functions.events import FORK_NAME, REPO_NAME
from stepwell.functions.json_values import json_text
from stepwell.operators.skew import with_group_aggregates
from stepwell.storage.scratch import materialize


def find_rename_families(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each renamed ``reponame`` with its ``family``, ``family_size`` and ``family_commits``.

    A family is a connected component of the undirected rename graph, identified by its smallest
    name. ``commits`` has one row per ``reponame`` with its ``num_commits``.
    """
    renames = changes.where(
        "op = 'UPDATE' AND old_row.repo <> new_row.repo"
    ).selectExpr(
        f"{json_text('old_row.repo', 'name')} AS old_name",
        f"{json_text('new_row.repo', 'name')} AS new_name",
    )
    members = connected_components(renames).toDF("reponame", "family")
    return with_group_aggregates(
        materialize(members.join(commits, "reponame", "left")),
        group="family",
        spread_by="reponame",
        family_size=("count", "1"),
        family_commits=("sum", "coalesce(num_commits, 0)"),
    ).select("reponame", "family", "family_size", "family_commits")


def extract_fork_parents(events: DataFrame) -> DataFrame:
    """Return each fork as ``node`` with the ``parent`` from its earliest fork event."""
    return (
        events.where("type = 'ForkEvent'")
        .selectExpr(
            "created_at",
            "id",
            f"inline(array(struct({FORK_NAME} AS node, {REPO_NAME} AS parent)))",
        )
        .where("node <> parent")
        .groupBy("node")
        .agg(F.expr("min_by(parent, struct(created_at, id)) AS parent"))
    )


def aggregate_fork_trees(events: DataFrame, commits: DataFrame) -> DataFrame:
    """Return total ``forks``, maximum ``depth`` and total ``num_commits`` per ``root_repo`` tree.

    ``commits`` has one row per ``reponame`` with its ``num_commits``.
    """
    forks = find_tree_roots(extract_fork_parents(events)).toDF(
        "reponame", "root_repo", "depth"
    )
    roots = forks.selectExpr(
        "root_repo AS reponame", "root_repo", "0L AS depth"
    ).distinct()
    # Use a null-safe join: plain equality adds a not-null filter that parses each name twice.
    return (
        forks.unionByName(roots)
        .alias("member")
        .join(
            commits.alias("total"), F.expr("member.reponame <=> total.reponame"), "left"
        )
        .groupBy("root_repo")
        .agg(
            F.expr("count_if(depth > 0) AS forks"),
            F.expr("CAST(max(depth) AS INT) AS depth"),
            F.expr("coalesce(sum(num_commits), 0) AS num_commits"),
        )
    )

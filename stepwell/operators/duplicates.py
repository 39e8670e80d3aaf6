"""Detect duplicate rows in the event table caused by repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.digest import row_hash
from stepwell.operators.skew import with_group_aggregates
from stepwell.sources.tables import EVENT_FIELDS


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return each duplicated ``github_id`` with its ``copies``, distinct ``versions`` and id range."""
    return (
        events.selectExpr("github_id", "id", f"{row_hash(EVENT_FIELDS)} AS content")
        .groupBy("github_id")
        .agg(
            F.expr("count(1) AS copies"),
            F.expr("count(DISTINCT content) AS versions"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
        .where("copies > 1")
    )


def find_redundant_row_ids(events: DataFrame) -> DataFrame:
    """Return the ``id`` of every row except the first one loaded for its ``github_id``."""
    ids = events.select("github_id", "id")
    with_first_id = with_group_aggregates(
        ids, group="github_id", spread_by="id", first_id=("min", "id")
    )
    return with_first_id.where("id > first_id").select("id")

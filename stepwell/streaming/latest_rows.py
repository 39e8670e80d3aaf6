"""Streaming upserts from a change stream whose batches may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stepwell.storage.latest_rows import LatestRows
from stepwell.streaming.deliveries import Trigger, for_each_micro_batch


def upsert_latest_rows(
    changes: DataFrame,
    table: LatestRows,
    checkpoint: str,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into ``table``. Replaying a micro-batch has no effect."""
    table.declare(changes)
    return for_each_micro_batch(
        changes, checkpoint, lambda batch_df, _: table.upsert(batch_df), trigger
    )

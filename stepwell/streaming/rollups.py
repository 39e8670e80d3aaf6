"""Incremental maintenance of rollups from a stream."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import filterfalse

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stepwell.operators.changes import as_additions, prune_image_fields
from stepwell.plans.flush_policy import DEFAULT_FLUSH_SCHEDULE, FlushSchedule
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import Batch
from stepwell.streaming.deliveries import Trigger, for_each_micro_batch


def maintain_deferred(
    changes: DataFrame,
    rollups: Sequence[Rollup],
    checkpoint: str,
    *,
    flush_every: FlushSchedule = DEFAULT_FLUSH_SCHEDULE,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Queue each micro-batch of a change stream for every rollup, and flush on a schedule.

    Each rollup commits independently and records the batch ID, so if the query stops between two
    rollups, the replayed micro-batch is applied only to the remaining ones.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if len(rollups) > 1:
            batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for rollup in rollups:
                rollup.apply(batch_df, batch)
                rollup.flush_due(flush_every)
        finally:
            batch_df.unpersist()

    pruned_df = prune_image_fields(changes, [rollup.definition for rollup in rollups])
    return for_each_micro_batch(pruned_df, checkpoint, process_batch, trigger)


def maintain_eagerly(
    source_df: DataFrame,
    rollup: Rollup,
    checkpoint: str,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of an append-only source stream directly into the totals."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        rollup.absorb(as_additions(batch_df), batch)

    pruned_df = source_df.drop(
        *filterfalse(rollup.definition.may_use, source_df.columns)
    )
    return for_each_micro_batch(pruned_df, checkpoint, process_batch, trigger)

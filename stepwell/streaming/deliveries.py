"""Exactly-once processing of a stream's micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stepwell.storage.store import Batch

Trigger = Mapping[str, Any]
"""Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
"""Process all available data, then stop."""

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def for_each_micro_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, Batch], None],
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ``Batch`` identifier.

    After a failure Spark replays the last micro-batch with the same identifier, so a handler that
    commits the identifier together with its output is idempotent. The feed is named after the query
    ID, which is stored in the checkpoint, because batch IDs restart with a new checkpoint.
    """

    def on_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(batch_df, Batch(batch_id, feed=f"stream-{query_id or checkpoint}"))

    writer = stream_df.writeStream.option("checkpointLocation", str(checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(on_micro_batch).start()

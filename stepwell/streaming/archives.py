"""Streaming ingestion of archives as they arrive in a folder."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stepwell.ingest.loader import ArchiveLoader
from stepwell.plans.flush_policy import DEFAULT_FLUSH_SCHEDULE, FlushSchedule
from stepwell.sources.archive_folder import LISTING_SCHEMA
from stepwell.sources.archive_names import ARCHIVE_SUFFIX
from stepwell.sources.raw_files import FILE_NAME_SQL, is_hidden
from stepwell.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS
from stepwell.storage.filesystem import Folder
from stepwell.storage.store import Batch
from stepwell.streaming.deliveries import Trigger, for_each_micro_batch

logger = logging.getLogger(__name__)

MICRO_BATCHES_PER_COMPACTION = 16


def ingest_arrivals(
    folder: str,
    loader: ArchiveLoader,
    checkpoint: str,
    *,
    flush_every: FlushSchedule = DEFAULT_FLUSH_SCHEDULE,
    compact_every: int = MICRO_BATCHES_PER_COMPACTION,
    reconcile_seconds: float = 30,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Load every ``.json.gz`` file that appears in ``folder``, and flush the table's rollups.

    The stream carries file names rather than lines, so a corrupt file is recorded in the ledger
    instead of failing the query. The ledger also makes replayed micro-batches idempotent.
    Producers must write under another suffix and rename, as each name is processed only once.

    Spark's file source skips empty and hidden files. The folder is listed at startup and every
    ``reconcile_seconds`` to find those files and add them to the stream.
    """

    def process_batch(listing_df: DataFrame, _: Batch) -> None:
        loader.load_listed(folder, listing_df)
        loader.table.compact(compact_every, again=False)
        for rollup in loader.table.rollups():
            rollup.flush_due(flush_every)

    watcher = _FolderWatcher(
        loader.table.store.spark, folder, f"{checkpoint}/overlooked-files"
    )
    watcher.note_overlooked()
    query = for_each_micro_batch(
        watcher.arrivals(loader.files_per_commit), checkpoint, process_batch, trigger
    )
    if not (trigger or {}).get("availableNow"):
        threading.Thread(
            target=watcher.follow, args=(query, reconcile_seconds), daemon=True
        ).start()
    return query


class _FolderWatcher:
    """Watches an archive folder, writing a marker file for each archive that Spark skips."""

    def __init__(self, spark: SparkSession, folder: str, marker_folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._notes = Folder(spark, marker_folder)
        self._notes.create()

    def arrivals(self, max_files_per_trigger: int) -> DataFrame:
        source_options = {
            "maxFilesPerTrigger": max_files_per_trigger,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        }
        visible_files_df = (
            self._spark.readStream.format("binaryFile")
            .schema(
                "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
            )
            .options(pathGlobFilter=f"[^._]*{ARCHIVE_SUFFIX}", **source_options)
            .load(self._folder.path)
            .selectExpr(
                f"{FILE_NAME_SQL} AS file_name",
                "length",
                "unix_millis(modificationTime)",
            )
        )
        marker_reader = self._spark.readStream.schema(LISTING_SCHEMA).options(
            **source_options
        )
        return marker_reader.json(self._notes.path, pathGlobFilter="*.json").union(
            visible_files_df
        )

    def note_overlooked(self) -> None:
        for name, (size, modified_ms) in self._folder.files(ARCHIVE_SUFFIX).items():
            if is_hidden(name) or not size:
                marker = {
                    "file_name": name,
                    "file_bytes": size,
                    "modified_ms": modified_ms,
                }
                marker_name = f"{hashlib.sha256(name.encode()).hexdigest()}.json"
                if not self._notes.has(marker_name):
                    self._notes.publish(marker_name, json.dumps(marker).encode())

    def follow(self, query: StreamingQuery, poll_seconds: float) -> None:
        """Poll for skipped files and record them until the query terminates."""
        with suppress(StreamingQueryException):
            while not query.awaitTermination(poll_seconds):
                try:
                    self.note_overlooked()
                except (Py4JJavaError, OSError):
                    logger.exception(
                        "could not list %s; trying again later", self._folder.path
                    )

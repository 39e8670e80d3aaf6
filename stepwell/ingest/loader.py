"""Load archives into the event table.

Each commit atomically writes the events from a batch of files, the deltas for the table's rollups,
and one ledger row per file. An interrupted load therefore never leaves a file partially loaded,
and rerunning it resumes with the remaining files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepwell.ingest.outcomes import add_file_outcomes, validate_lines
from stepwell.sources.archive_folder import (
    Archives,
    list_folder,
    read_archives,
    with_integrity_status,
)
from stepwell.sources.archive_names import FILE_HOUR_SQL, DayRange
from stepwell.sources.tables import EVENT_FIELDS
from stepwell.storage.event_table import EventTable
from stepwell.storage.filesystem import FileStatus
from stepwell.storage.housekeeping import compact_log
from stepwell.storage.scratch import working_tables
from stepwell.storage.store import ConcurrentChange, Snapshot, Staged, Transaction

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "load_no BIGINT, file_name STRING, file_bytes BIGINT, modified_ms BIGINT, status STRING, "
    "loaded_rows BIGINT, skipped_lines BIGINT, discarded_lines BIGINT, error STRING, seconds DOUBLE"
)

FILES_PER_COMMIT = 4096
BYTES_PER_COMMIT = 256 << 30
"""Compressed bytes per commit: enough to saturate a large cluster while bounding retry work."""

_MAX_BROADCAST_FILE_NAMES = 100_000

_ALREADY_PROCESSED_CONDITION = """listed.file_name = tried.file_name AND (
    tried.status = 'loaded'
    OR listed.file_bytes = tried.file_bytes AND listed.modified_ms = tried.modified_ms
)"""


class ArchiveLoader:
    """Appends archives to an event table.

    If a line fails a check defined by one of the table's rollups, its whole file is rejected, as
    with any other invalid line.

    Args:
        new_events_only: Skip events whose ``github_id`` is already in the table. Duplicates within
            a load are removed by keeping the first line of the earliest hour.
        timed: Record the task time spent on each file in the ledger's ``seconds`` column.
    """

    def __init__(
        self,
        table: EventTable,
        *,
        files_per_commit: int = FILES_PER_COMMIT,
        bytes_per_commit: int = BYTES_PER_COMMIT,
        new_events_only: bool = False,
        timed: bool = False,
    ) -> None:
        self.table = table
        self.files_per_commit = files_per_commit
        self._bytes_per_commit = bytes_per_commit
        self._new_events_only = new_events_only
        self._timed = timed
        self._store = table.store
        self._ledger_table = f"{table.name}-files"

    def ledger(self) -> DataFrame:
        """Return one row per file load attempt. Later attempts have a higher ``load_no``."""
        name = self._ledger_table
        schema = StructType.fromDDL(LEDGER_SCHEMA)
        return self._store.scan(
            Staged(name, schema, self._store.snapshot().parts(name))
        )

    def load_days(self, folder: str, days: DayRange, *, again: bool = False) -> None:
        """Load the archives in ``folder`` that fall within a date range.

        Already processed files are skipped unless ``again`` is set, which appends them again.
        """
        listing_df = list_folder(self._store.spark, folder).where(days.covers())
        self.load_listed(folder, listing_df, again=again)

    def load_listed(
        self, folder: str, listing_df: DataFrame, *, again: bool = False
    ) -> None:
        """Load the listed files from ``folder``, oldest hour first, one batch per commit.

        A previously failed file is retried only if its size or modification time has changed, or
        if it could not be read.
        """
        expected_load_count = self._loads_in(self._store.snapshot())
        if not again:
            attempts_df = self.ledger().alias("tried")
            listing_df = listing_df.alias("listed").join(
                attempts_df, F.expr(_ALREADY_PROCESSED_CONDITION), "left_anti"
            )
        # Only file metadata is collected to the driver, as Spark itself does when planning a scan.
        sort_key = f"coalesce(CAST({FILE_HOUR_SQL} AS STRING), file_name)"
        files = listing_df.selectExpr(
            sort_key, "file_name", "file_bytes", "modified_ms"
        ).collect()
        for batch in self._groups(
            (name, FileStatus(*metadata)) for _, name, *metadata in sorted(files)
        ):
            with self._store.begin() as txn:
                if self._loads_in(txn.base) != expected_load_count:
                    raise ConcurrentChange(
                        "another load may have taken the same files; run again"
                    )
                self.stage(txn, read_archives(self._store.spark, folder, batch))
            expected_load_count += 1
        compact_log(self._store, self._ledger_table)

    def load(self, archives: Archives) -> DataFrame:
        """Load archives in a single commit and return the inserted rows."""
        with self._store.begin() as txn:
            return self.stage(txn, archives)

    def stage(self, txn: Transaction, archives: Archives) -> DataFrame:
        """Stage the writes of :meth:`load` in an existing transaction."""
        checks = {
            name: condition
            for rollup in self.table.rollups()
            for name, condition in rollup.definition.bound_checks(
                self._store.spark
            ).items()
        }
        parsed_df = validate_lines(archives.lines, checks).drop("line")
        if self._timed:
            parsed_df = _add_task_timestamps(parsed_df)
        with working_tables(self._store.spark) as materialize:
            # A file's status depends on all its lines, so materialize them to avoid a second read.
            parsed_df = materialize(parsed_df)
            files_df = archives.files
            if "intact" not in files_df.columns:
                files_df, parsed_df = with_integrity_status(
                    files_df, parsed_df
                ), parsed_df.where("verdict IS NULL")
            accepted_files_df = self._record_outcomes(txn, files_df, parsed_df)
            events_df = parsed_df.where("reason IS NULL").join(
                accepted_files_df, "file_name", "left_semi"
            )
            if self._new_events_only:
                events_df = _deduplicate_new_events(events_df, self.table.read())
            return self.table.insert(txn, events_df)

    def _groups(
        self, files: Iterable[tuple[str, FileStatus]]
    ) -> Iterator[dict[str, FileStatus]]:
        batch, batch_bytes = {}, 0
        for name, status in files:
            batch[name] = status
            batch_bytes += status.size
            if (
                len(batch) >= self.files_per_commit
                or batch_bytes >= self._bytes_per_commit
            ):
                yield batch
                batch, batch_bytes = {}, 0
        if batch:
            yield batch

    def _loads_in(self, snapshot: Snapshot) -> int:
        return snapshot.settings.get(self._ledger_table, {}).get("loads", 0)

    def _record_outcomes(
        self, txn: Transaction, files_df: DataFrame, parsed_df: DataFrame
    ) -> DataFrame:
        """Write each file's outcome to the ledger and return the names of the accepted files."""
        outcomes_df = add_file_outcomes(files_df, parsed_df)
        if self._timed:
            outcomes_df = _add_load_durations(outcomes_df, parsed_df)
        load_no = self._loads_in(txn.base) + 1
        txn.revise(self._ledger_table, loads=load_no)
        observation = Observation()
        entries_df = (
            outcomes_df.selectExpr("*", f"{load_no}L AS load_no")
            .to(StructType.fromDDL(LEDGER_SCHEMA))
            .observe(
                observation,
                F.expr("count(1) AS files"),
                F.expr("count(error) AS failed"),
            )
        )
        written = txn.write(self._ledger_table, entries_df)
        metrics = observation.get
        if metrics["failed"]:
            logger.warning(
                "%d of %d archives did not load; their errors are in %s",
                metrics["failed"],
                metrics["files"],
                self._store.location(*written.parts),
            )
        file_names_df = (
            self._store.scan(written).where("status = 'loaded'").select("file_name")
        )
        return (
            F.broadcast(file_names_df)
            if metrics["files"] <= _MAX_BROADCAST_FILE_NAMES
            else file_names_df
        )


def load_folder(
    folder: str, table: EventTable, first_day: str, last_day: str
) -> DataFrame:
    """Load the archives in an inclusive ``YYYY-MM-DD`` date range and return their ledger rows."""
    days = DayRange.parse(first_day, last_day)
    loader = ArchiveLoader(table)
    loader.load_days(folder, days)
    return loader.ledger().where(days.covers())


def _deduplicate_new_events(events_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    value_columns = ", ".join(
        name for name in [*EVENT_FIELDS, "file_name"] if name != "github_id"
    )
    first_event_expr = f"min_by(struct({value_columns}), struct({FILE_HOUR_SQL}, file_name, line_id)) AS event"
    return (
        events_df.groupBy("github_id")
        .agg(F.expr(first_event_expr))
        .join(existing_df.select("github_id").distinct(), "github_id", "left_anti")
        .select("github_id", "event.*")
    )


def _add_task_timestamps(parsed_df: DataFrame) -> DataFrame:
    """Add each line's partition ID and the task's ``nanoTime`` reading just after parsing."""
    return parsed_df.selectExpr(
        "*",
        "spark_partition_id() AS task",
        "CAST(java_method('java.lang.System', 'nanoTime') AS BIGINT) AS nanos",
    )


def _add_load_durations(outcomes_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add ``seconds`` per file: decompression time plus each task's first-to-last-line time."""
    parse_times_df = (
        parsed_df.groupBy("file_name", "task")
        .agg(F.expr("max(nanos) - min(nanos) AS nanos"))
        .groupBy("file_name")
        .agg(F.expr("sum(nanos) / 1e9 AS parse_seconds"))
    )
    inflate_seconds_expr = (
        "inflate_seconds" if "inflate_seconds" in outcomes_df.columns else "0"
    )
    return outcomes_df.join(parse_times_df, "file_name", "left").selectExpr(
        "*", f"{inflate_seconds_expr} + coalesce(parse_seconds, 0) AS seconds"
    )

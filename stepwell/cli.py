"""Load archives, define and maintain rollups, and query them, from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from stepwell.ingest.loader import ArchiveLoader
from stepwell.ingest.reports import build_hourly_report, get_latest_attempts
from stepwell.jobs.catalog import JOBS
from stepwell.plans.definition import RollupDefinition
from stepwell.plans.flush_policy import DEFAULT_FLUSH_SCHEDULE, FlushPolicy
from stepwell.plans.presets import (
    ALL_TIME_COMMITS,
    COMMITS_BY_REPO,
    COUNTS_BY_TYPE,
    DAILY_COUNTS,
)
from stepwell.session import build_session
from stepwell.sources.archive_names import DayRange
from stepwell.sources.tables import read_table_stream
from stepwell.storage.event_table import EventTable
from stepwell.storage.layout import get_queue_parts
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import ConcurrentChange, Store
from stepwell.streaming.archives import ingest_arrivals
from stepwell.streaming.deliveries import AVAILABLE_NOW_TRIGGER
from stepwell.streaming.rollups import maintain_deferred

PRESETS = {
    definition.name: definition
    for definition in (COUNTS_BY_TYPE, COMMITS_BY_REPO, DAILY_COUNTS, ALL_TIME_COMMITS)
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = options.command(options)
    except (ValueError, LookupError, OSError, ConcurrentChange) as problem:
        print(f"stepwell: {problem}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0


def load(options: argparse.Namespace) -> DataFrame:
    """Load a range of days from a folder of archives; report the hours that failed, and totals."""
    days = DayRange.parse(options.first_day, options.last_day)
    loader = ArchiveLoader(
        _open_event_table(options), new_events_only=options.new_events_only
    )
    loader.load_days(options.folder, days, again=options.again)
    report = build_hourly_report(get_latest_attempts(loader.ledger()), days)
    return report.where("status <> 'loaded'").orderBy("file_name")


def watch(options: argparse.Namespace) -> None:
    """Load archives as they arrive in a folder."""
    loader = ArchiveLoader(_open_event_table(options))
    ingest_arrivals(
        options.folder, loader, options.checkpoint, **_get_streaming_options(options)
    ).awaitTermination()


def define(options: argparse.Namespace) -> None:
    """Backfill a rollup on the store's event table, or on any Parquet table."""
    definition = PRESETS.get(options.definition) or RollupDefinition.from_dict(
        json.loads(Path(options.definition).read_text())
    )
    if options.source:
        store = _store(options)
        Rollup.create(store, definition, store.spark.read.parquet(options.source))
    else:
        _open_event_table(options).add_rollup(definition)
    print("views:", ", ".join(definition.view_names.values()))


def apply(options: argparse.Namespace) -> None:
    """Apply a Parquet change feed to the event table and its rollups, or to one other rollup."""
    store = _store(options)
    changes = store.spark.read.parquet(options.changes)
    if options.rollup:
        _open_standalone_rollup(store, options.rollup).apply_batches(changes)
    else:
        EventTable(store).merge_changes(changes)


def follow(options: argparse.Namespace) -> None:
    """Keep rollups that have a source of their own current from arriving change files."""
    store = _store(options)
    rollups = [_open_standalone_rollup(store, name) for name in options.rollups]
    changes = read_table_stream(store.spark, options.changes, "event_changes")
    maintain_deferred(
        changes, rollups, options.checkpoint, **_get_streaming_options(options)
    ).awaitTermination()


def flush(options: argparse.Namespace) -> None:
    """Merge a rollup's queued deltas into its totals."""
    rollup = Rollup.open(_store(options), options.rollup)
    for report in rollup.flush(*options.levels, since=options.since, wait=options.wait):
        print(json.dumps(report._asdict()))


def status(options: argparse.Namespace) -> None:
    """Show each rollup's queued parts and what its last flush did, without running a job."""
    store = _store(options)
    for name in Rollup.names_in(store):
        rollup = Rollup.open(store, name)
        parts, last_flush = rollup.parts(), store.snapshot().settings[name].get(
            "last_flush"
        )
        queued = {
            level: len(get_queue_parts(parts, [level]))
            for level in rollup.definition.levels
        }
        print(
            json.dumps(
                {"rollup": name, "queued_parts": queued, "last_flush": last_flush}
            )
        )


def sql(options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the views of the store's rollups."""
    store = _store(options)
    for name in Rollup.names_in(store):
        Rollup.open(store, name).register_views()
    return store.spark.sql(options.query)


def jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:<29}{_get_docstring_summary(job)}")


def run(options: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of input tables."""
    job = JOBS[options.job]
    if options.store and "store_path" not in inspect.signature(job).parameters:
        raise ValueError(f"job {options.job} stores nothing, so it takes no --store")
    settings = {"store_path": options.store} if options.store else {}
    return job(build_session(), options.data_dir, **settings)


def _store(options: argparse.Namespace) -> Store:
    return Store(build_session(), options.store)


def _open_event_table(options: argparse.Namespace) -> EventTable:
    return EventTable.create(_store(options), exist_ok=True)


def _open_standalone_rollup(store: Store, name: str) -> Rollup:
    """A rollup that gets no deltas from an event table, where changes would count twice."""
    if any(
        name in own.get("rollups", []) for own in store.snapshot().settings.values()
    ):
        raise ValueError(
            f"rollup {name!r} follows an event table; apply the changes to the table"
        )
    return Rollup.open(store, name)


def _get_streaming_options(options: argparse.Namespace) -> dict[str, Any]:
    return {
        "flush_every": FlushPolicy(options.flush_every, defer_late=options.defer_late),
        "trigger": (
            AVAILABLE_NOW_TRIGGER
            if options.once
            else {"processingTime": options.interval}
        ),
    }


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stepwell", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., object], **positional: str
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, meaning in positional.items():
            subparser.add_argument(name, help=meaning)
        return subparser

    store = "folder of the store"
    folder = "folder of YYYY-MM-DD-H.json.gz files"
    progress = "folder for the stream's progress"

    loading = add(
        load, store=store, folder=folder, first_day="YYYY-MM-DD", last_day="YYYY-MM-DD"
    )
    loading.add_argument(
        "--new-events-only", action="store_true", help="leave out known events"
    )
    loading.add_argument(
        "--again", action="store_true", help="load finished files once more"
    )

    watching = add(watch, store=store, folder=folder, checkpoint=progress)

    defining = add(
        define, store=store, definition=f"a JSON file, or one of {', '.join(PRESETS)}"
    )
    defining.add_argument(
        "--source", help="Parquet table to use instead of the event table"
    )

    applying = add(apply, store=store, changes="Parquet table of changes")
    applying.add_argument("--rollup", help="a rollup that was defined with --source")

    following = add(
        follow, store=store, changes="folder of Parquet changes", checkpoint=progress
    )
    following.add_argument(
        "rollups", nargs="+", help="rollups that were defined with --source"
    )

    flushing = add(flush, store=store, rollup="name of the rollup")
    flushing.add_argument("levels", nargs="*", help="levels to flush; all by default")
    flushing.add_argument(
        "--since", type=datetime.fromisoformat, help="leave older deltas queued"
    )
    flushing.add_argument(
        "--wait", action="store_true", help="retry if another flush wins"
    )

    querying = add(sql, store=store, query="a query on views named <rollup>_<level>")

    add(status, store=store)
    add(jobs)

    running = add(run)
    running.add_argument("job", choices=JOBS, metavar="job", help="name of the job")
    running.add_argument("data_dir", help="folder of <table>.parquet inputs")
    running.add_argument("--store", help="folder in which to keep what the job stores")

    for streaming in (watching, following):
        streaming.add_argument(
            "--interval", default="1 minute", help="how often to look for files"
        )
        streaming.add_argument(
            "--once", action="store_true", help="take what is there, then stop"
        )
        streaming.add_argument(
            "--defer-late", action="store_true", help="flush old periods seldom"
        )
        streaming.add_argument(
            "--flush-every",
            type=int,
            default=DEFAULT_FLUSH_SCHEDULE,
            help="deliveries per flush",
        )
    for reporting in (loading, querying, running):
        reporting.add_argument("--output", help="write the result here as Parquet")
        reporting.add_argument(
            "--rows", type=int, default=50, help="rows to print otherwise"
        )
    return parser

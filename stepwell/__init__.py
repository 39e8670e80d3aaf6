"""Stepwell: exact, incrementally maintained rollups of event data on Spark."""

from stepwell.ingest.loader import ArchiveLoader, load_folder
from stepwell.operators.aggregate import roll_up, roll_up_level
from stepwell.operators.snapshots import changes_between
from stepwell.operators.views import RollupState
from stepwell.plans.definition import InvalidDefinition, RollupDefinition
from stepwell.plans.flush_policy import FlushPolicy
from stepwell.plans.measures import Average, Count, DistinctEstimate, Sum, Touches
from stepwell.session import build_session
from stepwell.sources.archive_names import DayRange
from stepwell.storage.event_table import EventTable
from stepwell.storage.latest_rows import LatestRows
from stepwell.storage.rollup import FlushReport, RefusedChanges, Rollup
from stepwell.storage.table import Table

__all__ = [
    "ArchiveLoader",
    "Average",
    "Count",
    "DayRange",
    "DistinctEstimate",
    "EventTable",
    "FlushPolicy",
    "FlushReport",
    "InvalidDefinition",
    "LatestRows",
    "RefusedChanges",
    "Rollup",
    "RollupDefinition",
    "RollupState",
    "Sum",
    "Table",
    "Touches",
    "build_session",
    "changes_between",
    "load_folder",
    "roll_up",
    "roll_up_level",
]

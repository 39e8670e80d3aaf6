"""Stored table with an arbitrary schema whose writes also update its rollups."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import Any, NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepwell.concurrency import run_concurrently
from stepwell.functions.buckets import local_time_exprs
from stepwell.functions.sqltext import quoted
from stepwell.operators.aggregate import compute_net_deltas
from stepwell.operators.changes import as_additions, as_retractions
from stepwell.plans.definition import RollupDefinition
from stepwell.session import default_setting
from stepwell.storage.housekeeping import SET_ASIDE_LABEL, find_mergeable_parts
from stepwell.storage.layout import period_label_sql
from stepwell.storage.rollup import RefusedChanges, Rollup
from stepwell.storage.row_marks import (
    SELECTED_COLUMN,
    RowFilter,
    estimate_selected_fraction,
    extract_marked_files,
)
from stepwell.storage.store import PART, Staged, Store, Transaction

logger = logging.getLogger(__name__)

_COMPACTED_SUFFIX = ".compacted"

_MAX_SET_ASIDE_FRACTION = 0.5
"""Above this fraction of selected rows, rescanning the files is cheaper than copying the rows."""

_CONCURRENT_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", 16)
"""Stored files span few periods, so a task can write to each partition without sorting its rows."""

Functions = Mapping[str, Callable[..., Any]]


class Table:
    """A table that requires no primary key, together with its rollups.

    Every write queues its deltas for the table's rollups in the same commit, so reads of the table
    and its rollups are always consistent. Updates and deletes rewrite only the files that contain
    matching rows, without shuffling them.

    Args:
        functions: User-defined functions, keyed by rollup name and then by function name. Required
            to write to a table whose UDF-based rollups were added through another instance.
    """

    def __init__(
        self, store: Store, name: str, functions: Mapping[str, Functions] | None = None
    ) -> None:
        if "rollups" not in store.snapshot().settings.get(name, {}):
            raise LookupError(f"{store.path} has no table {name!r}")
        self.store = store
        self.name = name
        self.schema = StructType.fromJson(store.snapshot().schemas[name]).toNullable()
        self._functions = dict(functions or {})

    @classmethod
    def from_rows(
        cls,
        store: Store,
        name: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        partition_unit: str = "month",
    ) -> Table:
        """Create a table from ``rows``, optionally partitioned by the period of a time column."""
        with store.begin() as change:
            declare_table(
                change, Staged(name, rows.schema, []), partition_by, partition_unit
            )
            _write_by_period(change, name, rows)
        return Table(store, name)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.store.read(self.name)

    def rollups(self) -> list[Rollup]:
        """Return the rollups registered on this table."""
        return [
            self._rollup(name)
            for name in self.store.snapshot().settings[self.name]["rollups"]
        ]

    def add_rollup(
        self, definition: RollupDefinition, *, exist_ok: bool = False
    ) -> Rollup:
        """Backfill a rollup from the table and register it for incremental updates."""
        rollup = Rollup(self.store, definition)
        is_registered = (
            rollup.name in self.store.snapshot().settings[self.name]["rollups"]
        )
        if not (exist_ok and is_registered and rollup.is_stored()):
            with self.store.begin() as change:
                rollup.backfill(
                    change, self.store.read(self.name, change.base.parts(self.name))
                )
                rollup_names = [*change.settings(self.name)["rollups"], rollup.name]
                change.revise(self.name, rollups=rollup_names)
        self._functions[rollup.name] = definition.functions
        return rollup

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows without deduplicating, and return them as stored."""
        with self.store.begin() as change:
            return self.insert(change, rows)

    def insert(self, change: Transaction, rows: DataFrame) -> DataFrame:
        """Like :meth:`append`, but within an existing transaction."""
        stored_df = self.store.scan(self._write(change, rows))
        self._queue_deltas(change, as_additions(stored_df))
        return stored_df

    def update(self, condition: str, assignments: Mapping[str, str]) -> None:
        """Update the rows matching ``condition``, evaluating ``assignments`` on the old values.

        Both are Spark SQL. Each is evaluated once per row, so it may depend on the current time.
        """
        if unknown_columns := assignments.keys() - set(self.schema.names):
            raise ValueError(
                f"table {self.name!r} has no column {min(unknown_columns)!r}"
            )
        new_values = {
            name: F.expr(value).cast(self.schema[name].dataType)
            for name, value in assignments.items()
        }
        with self.store.begin() as change:
            self._replace(
                change,
                lambda rows: rows.where(condition),
                lambda rows: rows.withColumns(new_values),
            )

    def delete(self, condition: str) -> None:
        """Delete the rows matching a Spark SQL condition."""
        with self.store.begin() as change:
            self._replace(change, lambda rows: rows.where(condition))

    def truncate(self) -> NoReturn:
        """Always raise, because a truncation provides no rows for the rollups to retract."""
        logger.warning("table %s refused a truncation", self.name)
        raise RefusedChanges(
            f"table {self.name!r} cannot be truncated; delete its rows instead"
        )

    def compact(self, min_parts: int = 2, *, again: bool = True) -> None:
        """Compact each period that has at least ``min_parts`` parts into a single part.

        If ``again`` is false, previously compacted parts are skipped, so no row is rewritten twice.
        """
        with self.store.begin() as change:
            parts = [
                part for part in change.base.parts(self.name) if not part.is_shared
            ]
            candidates = {
                part._replace(label=part.label.removesuffix(_COMPACTED_SUFFIX)): part
                for part in parts
                if again or not part.label.endswith(_COMPACTED_SUFFIX)
            }
            if parts_to_merge := [
                candidates[part] for part in find_mergeable_parts(candidates, min_parts)
            ]:
                rows = _with_period_partition(
                    change, self.name, self.store.read(self.name, parts_to_merge)
                )
                merged = self.store.stage(self.name, rows.hint("rebalance", PART))
                compacted_parts = [
                    part._replace(label=part.label + _COMPACTED_SUFFIX)
                    for part in merged.parts
                ]
                change.drop(parts_to_merge)
                change.add(merged._replace(parts=compacted_parts))

    def _replace(
        self,
        change: Transaction,
        row_filter: RowFilter,
        transform: RowFilter | None = None,
    ) -> None:
        """Delete the rows selected by ``row_filter``, or replace them using ``transform``."""

        def apply_changes(matched_df: DataFrame) -> None:
            signed_df = as_retractions(matched_df)
            if transform is not None:
                stored_df = self.store.scan(self._write(change, transform(matched_df)))
                signed_df = signed_df.unionByName(as_additions(stored_df))
            self._queue_deltas(change, signed_df)

        required_columns = (
            self._rollup_columns(change) if transform is None else self.schema.names
        )
        for rows in extract_marked_files(change, self.name, row_filter):
            change.revise(self.name)
            if (
                required_columns
                and estimate_selected_fraction(rows) <= _MAX_SET_ASIDE_FRACTION
            ):
                apply_changes(self._set_aside_chosen(change, rows, required_columns))
                continue
            unmatched_df, matched_df = (
                rows.where(f"{negation} {SELECTED_COLUMN}").drop(SELECTED_COLUMN)
                for negation in ("NOT", "")
            )
            write_unmatched = partial(_write_by_period, change, self.name, unmatched_df)
            run_concurrently(
                self.store.spark, [write_unmatched, partial(apply_changes, matched_df)]
            )

    def _set_aside_chosen(
        self, change: Transaction, rows: DataFrame, required_columns: Collection[str]
    ) -> DataFrame:
        """In a single pass, write back the unselected rows and return a copy of the selected ones.

        Columns outside ``required_columns`` are null in the copy.
        """
        is_retained = ~F.col(SELECTED_COLUMN)
        unused_columns = [
            name for name in self.schema.names if name not in required_columns
        ]
        labelled_df = (
            _with_period_partition(change, self.name, rows)
            .withColumns(
                {
                    name: F.when(is_retained, F.col(quoted(name)))
                    for name in unused_columns
                }
            )
            .withColumn(
                PART, F.when(is_retained, F.col(PART)).otherwise(SET_ASIDE_LABEL)
            )
            .drop(SELECTED_COLUMN)
        )
        with default_setting(self.store.spark, *_CONCURRENT_WRITERS_SETTING):
            staged = self.store.stage(self.name, labelled_df)
        # Restore the original schema: computed columns lose metadata that the table must keep.
        staged = staged._replace(schema=rows.drop(SELECTED_COLUMN).schema)
        change.add(staged.only(lambda part: part.label != SET_ASIDE_LABEL))
        return self.store.scan(staged.only(lambda part: part.label == SET_ASIDE_LABEL))

    def _write(self, change: Transaction, rows: DataFrame) -> Staged:
        """Conform new rows to the table's schema and write them."""
        change.revise(self.name)
        return _write_by_period(change, self.name, rows.to(self.schema))

    def _queue_deltas(self, change: Transaction, signed_df: DataFrame) -> None:
        def enqueue(rollup: Rollup) -> None:
            change.add(
                rollup.stage_deltas(compute_net_deltas(signed_df, rollup.definition))
            )

        rollups = map(self._rollup, change.settings(self.name)["rollups"])
        run_concurrently(
            self.store.spark, [partial(enqueue, rollup) for rollup in rollups]
        )

    def _rollup_columns(self, change: Transaction) -> list[str]:
        """Return the columns that any of the table's rollups may read."""
        rollup_names = change.settings(self.name)["rollups"]
        definitions = [self._rollup(name).definition for name in rollup_names]
        return [
            name
            for name in self.schema.names
            if any(definition.may_use(name) for definition in definitions)
        ]

    def _rollup(self, name: str) -> Rollup:
        return Rollup.open(self.store, name, self._functions.get(name))


def declare_table(
    change: Transaction, staged: Staged, partition_by: str | None, partition_unit: str
) -> None:
    """Create a table that supports rollups, within the transaction ``change``."""
    change.require_absent(staged.table)
    change.add(staged)
    partitioning = {"partition_by": partition_by, "partition_unit": partition_unit}
    change.revise(staged.table, rollups=[], **partitioning)


def _write_by_period(change: Transaction, table: str, rows: DataFrame) -> Staged:
    return change.write(table, _with_period_partition(change, table, rows))


def _with_period_partition(
    change: Transaction, table: str, rows: DataFrame
) -> DataFrame:
    settings = change.settings(table)
    period_sql = "'all'"
    if column := settings["partition_by"]:
        time_sql = local_time_exprs(rows.schema, "UTC").get(column, quoted(column))
        period_sql = period_label_sql(settings["partition_unit"], time_sql)
    return rows.selectExpr("*", f"{period_sql} AS {PART}")

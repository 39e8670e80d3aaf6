"""Persistent event table with surrogate keys, not-null constraints and merge by id."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepwell.concurrency import run_concurrently
from stepwell.functions.buckets import UNITS
from stepwell.operators.history import (
    get_latest_versions,
    to_row_versions,
    get_surviving_rows,
    filter_invalid_changes,
)
from stepwell.sources.tables import EVENT_CONTENT_SCHEMA, JSON_FIELDS, REQUIRED_FIELDS
from stepwell.storage.filesystem import Folder
from stepwell.storage.scratch import materialize
from stepwell.storage.store import Staged, Store, Transaction
from stepwell.storage.table import Functions, Table, declare_table

logger = logging.getLogger(__name__)

SCHEMA = f"id BIGINT, {EVENT_CONTENT_SCHEMA}, file_name STRING"
"""The surrogate key, the event columns and the source archive name, if any."""

_NULL_FILE_NAME_SQL = "CAST(NULL AS STRING) AS file_name"


class EventTable(Table):
    """A table of events with unique ids, partitioned by event time."""

    def __init__(
        self,
        store: Store,
        name: str = "events",
        functions: Mapping[str, Functions] | None = None,
    ) -> None:
        if "last_id" not in store.snapshot().settings.get(name, {}):
            raise LookupError(f"{store.path} has no event table {name!r}")
        super().__init__(store, name, functions)

    @classmethod
    def create(
        cls,
        store: Store,
        name: str = "events",
        *,
        copy_of: str | None = None,
        partition_unit: str = "month",
        exist_ok: bool = False,
    ) -> EventTable:
        """Create an empty table, or a shallow clone of the Parquet event table at ``copy_of``.

        The clone is copy-on-write: it references each source file until that file needs rewriting
        and never modifies the source. Only a source with partition folders is copied eagerly. With
        ``exist_ok``, an existing table is returned unchanged.
        """
        if exist_ok and name in store.snapshot().schemas:
            return cls(store, name)
        if partition_unit not in UNITS:
            raise ValueError(f"partition_unit must be one of {', '.join(UNITS)}")
        staged = Staged(name, StructType.fromDDL(SCHEMA), [])
        last_id = 0
        if copy_of is not None:
            staged = store.share(name, SCHEMA, copy_of)
            if any("=" in entry for entry in Folder(store.spark, copy_of).names()):
                staged = store.stage(name, store.scan(staged).to(staged.schema))
            (last_id,) = store.scan(staged).selectExpr("greatest(max(id), 0)").first()
        with store.begin() as txn:
            declare_table(txn, staged, "created_at", partition_unit)
            txn.revise(name, last_id=last_id)
        return cls(store, name)

    @property
    def last_id(self) -> int:
        """The highest id ever stored in the table, or 0 if there is none."""
        return self.store.snapshot().settings[self.name]["last_id"]

    def insert(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Insert events with new ids in a transaction. A null required field raises an error.

        Ids are unique and greater than all earlier ids, but not consecutive: each task assigns ids
        from its own range to avoid a shuffle. They are read back rather than recomputed.
        """
        with_ids_df = df.selectExpr(
            f"{txn.settings(self.name)['last_id']}L + 1 + monotonically_increasing_id() AS id",
            *(
                f"{_require_non_null_sql(name, name)} AS {name}"
                for name in REQUIRED_FIELDS
            ),
            *JSON_FIELDS,
            "file_name" if "file_name" in df.columns else _NULL_FILE_NAME_SQL,
        )
        return super().insert(txn, with_ids_df)

    def update(self, condition: str, assignments: Mapping[str, str]) -> None:
        """Update matching events. Ids are immutable and required fields cannot be set to null."""
        if "id" in assignments:
            raise ValueError("an event's id cannot be updated")
        checked_assignments = {
            name: _require_non_null_sql(name, expr) if name in REQUIRED_FIELDS else expr
            for name, expr in assignments.items()
        }
        super().update(condition, checked_assignments)

    def delete_ids(self, ids_df: DataFrame) -> None:
        """Delete the rows whose ``id`` is in ``ids_df``."""
        with self.store.begin() as txn:
            self._remove_ids(txn, materialize(ids_df.select("id")))

    def merge_changes(self, changes_df: DataFrame) -> DataFrame:
        """Apply the latest change per row from a change feed and return the invalid changes.

        Rollups retract the rows actually stored in the table rather than the feed's before images,
        so merging a feed is idempotent.
        """
        store = self.store
        latest_df, staged_invalid = run_concurrently(
            store.spark,
            [
                lambda: materialize(get_latest_versions(to_row_versions(changes_df))),
                lambda: store.stage(
                    f"{self.name}-unusable-changes", filter_invalid_changes(changes_df)
                ),
            ],
        )
        for part in staged_invalid.parts:
            logger.warning("unusable changes are listed in %s", store.location(part))
        with store.begin() as txn:
            self._remove_ids(txn, latest_df.selectExpr("row_id AS id"))
            super().insert(
                txn, get_surviving_rows(latest_df).selectExpr("*", _NULL_FILE_NAME_SQL)
            )
            txn.add(staged_invalid)
        return store.scan(staged_invalid)

    def _remove_ids(self, txn: Transaction, ids_df: DataFrame) -> None:
        self._replace(txn, lambda df: df.join(ids_df, "id", "left_semi"))

    def _write(self, txn: Transaction, df: DataFrame) -> Staged:
        observation = Observation()
        staged = super()._write(
            txn, df.observe(observation, F.expr("max(id) AS last_id"))
        )
        last_id = max(
            txn.settings(self.name)["last_id"], observation.get["last_id"] or 0
        )
        txn.revise(self.name, last_id=last_id)
        return staged


def _require_non_null_sql(name: str, expr: str) -> str:
    return f"coalesce({expr}, raise_error('an event needs a {name}'))"

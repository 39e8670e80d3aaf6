"""Merge-on-read table of the latest state of each changed row, tolerating out-of-order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stepwell.operators.history import get_latest_versions, to_row_versions
from stepwell.storage.housekeeping import find_mergeable_parts
from stepwell.storage.store import PART, Store, Transaction

# Ranges of consecutive ids share a shard, so changes to recent rows touch few shards. Hashing
# distributes ranges that differ only in high bits, like those from the event table's load tasks.
_SHARD_SQL = "pmod(xxhash64(row_id >> 20), 256)"


class LatestRows:
    """Stores the latest change position, ``is_deleted`` and ``new_row`` for each ``row_id``.

    Deleted rows are kept as tombstones and every row records its change position, so late or
    replayed older changes are ignored. Upserts only append their own rows, and reads resolve the
    latest version. A shard is compacted once ``merge_every`` upserts have written to it.
    """

    def __init__(self, store: Store, name: str, *, merge_every: int = 8) -> None:
        self.store = store
        self.name = name
        self._merge_every = max(merge_every, 2)

    def declare(self, changes_df: DataFrame) -> None:
        """Register a schema based on ``changes_df`` so the table is readable before any upsert."""
        self.store.declare(self.name, to_row_versions(changes_df).schema)

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert the latest valid change per row. Newer stored versions take precedence."""
        with self.store.begin() as txn:
            self._write(txn, to_row_versions(changes_df))
        with self.store.begin() as txn:
            if parts_to_compact := find_mergeable_parts(
                txn.base.parts(self.name), self._merge_every
            ):
                txn.drop(parts_to_compact)
                self._write(txn, self.store.read(self.name, parts_to_compact))

    def read(self) -> DataFrame:
        """Return the latest row per ``row_id``. Single-part shards are read without a shuffle."""
        parts = self.store.snapshot().parts(self.name)
        uncompacted_parts = find_mergeable_parts(parts, 2)
        compacted_df = self.store.read(
            self.name, sorted(set(parts) - set(uncompacted_parts))
        )
        return compacted_df.unionByName(
            get_latest_versions(self.store.read(self.name, uncompacted_parts))
        )

    def _write(self, txn: Transaction, versions_df: DataFrame) -> None:
        sharded_df = get_latest_versions(versions_df).selectExpr(
            "*", f"{_SHARD_SQL} AS {PART}"
        )
        txn.write(self.name, sharded_df.hint("rebalance", PART))

"""Maintenance for long-lived stores: compact small parts and find unreferenced files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from contextlib import suppress
from itertools import count
from posixpath import dirname

from stepwell.storage.filesystem import Folder
from stepwell.storage.store import PART, ConcurrentChange, Part, Store

SET_ASIDE_LABEL = "set-aside"
"""Partition label for rows removed from a table by a rewrite. No commit references them."""

_MERGED_LABEL_PREFIX = "merged."


def find_mergeable_parts(parts: Collection[Part], min_parts: int) -> list[Part]:
    """Return compaction candidates: parts whose label occurs at least ``min_parts`` times."""
    label_counts = Counter(part.label for part in parts)
    return [part for part in parts if label_counts[part.label] >= min_parts]


def compact_log(store: Store, table: str, parts_per_merge: int = 16) -> None:
    """Run tiered compaction on an append-only table, merging each tier once it is full.

    After n appends, both the part count and the number of rewrites per row are O(log n). A merge
    that conflicts with a concurrent compaction is skipped and left to the other writer.
    """
    for tier in count():
        with suppress(ConcurrentChange), store.begin() as txn:
            parts = [part for part in txn.base.parts(table) if _get_tier(part) == tier]
            if len(parts) < max(parts_per_merge, 2):
                return
            merged = store.stage(table, store.read(table, parts).hint("rebalance"))
            promoted_parts = [
                part._replace(label=f"{_MERGED_LABEL_PREFIX}{tier + 1}")
                for part in merged.parts
            ]
            txn.drop(parts)
            txn.add(merged._replace(parts=promoted_parts))


def find_superseded_paths(store: Store, keep_commits: int = 1) -> list[str]:
    """Return store-owned paths referenced only by commits older than the last ``keep_commits``.

    They are safe to delete once no running query reads them. Deletion is left to the caller.
    """
    versions = store.versions()
    cutoff = max(len(versions) - max(keep_commits, 1), 0)
    old_paths = _get_owned_paths(store, versions[:cutoff])
    retained_paths = _get_owned_paths(store, versions[cutoff:])
    root = Folder(store.spark, store.path)
    # A folder may be dropped from the table while some of its files remain as individual parts.
    for folder in (
        old_paths & {dirname(path) for path in retained_paths} - retained_paths
    ):
        old_paths.remove(folder)
        old_paths.update(f"{folder}/{name}" for name in root.names(folder))
    all_paths = old_paths | retained_paths
    return sorted(
        root.child(path)
        for path in old_paths - retained_paths
        if dirname(path) not in all_paths
    )


def find_orphaned_folders(store: Store) -> list[str]:
    """Return table data folders that contain no part referenced by a recorded commit.

    These are left over from failed jobs or hold rows removed by a rewrite. A running job may still
    be using them, so delete them only when no jobs are running.
    """
    referenced = {
        "/".join(path.split("/")[:2])
        for path in _get_owned_paths(store, store.versions())
    }
    root = Folder(store.spark, store.path)
    tables = [
        name for name in store.snapshot().schemas if root.has(name) and name[0] != "_"
    ]
    data_folders = (f"{table}/{name}" for table in tables for name in root.names(table))
    candidates = (
        f"{path}/{PART}={SET_ASIDE_LABEL}" if path in referenced else path
        for path in data_folders
    )
    return [root.child(folder) for folder in candidates if root.has(folder)]


def _get_owned_paths(store: Store, versions: Collection[int]) -> set[str]:
    parts = (
        part for version in versions for part in store.snapshot_at(version).all_parts
    )
    return {part.path for part in parts if not part.is_shared}


def _get_tier(part: Part) -> int:
    return (
        int(part.label.removeprefix(_MERGED_LABEL_PREFIX))
        if part.label.startswith(_MERGED_LABEL_PREFIX)
        else 0
    )

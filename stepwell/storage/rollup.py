"""A persisted rollup that is backfilled once and then maintained incrementally from changes."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from stepwell.functions.buckets import truncate_time
from stepwell.functions.sqltext import literal, literal_list, quoted
from stepwell.operators.aggregate import (
    aggregate_all_levels,
    merge_partials,
    compute_net_deltas,
)
from stepwell.operators.flush import get_reached_levels, merge_queues
from stepwell.operators.repair import (
    recompute_coarser_totals,
    compute_correction_deltas,
)
from stepwell.operators.views import STORED_COLUMN, RollupState
from stepwell.plans.definition import DELTA_COUNT_COLUMN, GRAIN_COLUMN, RollupDefinition
from stepwell.plans.flush_policy import FlushPolicy, FlushSchedule
from stepwell.plans.ranges import get_enclosing_span
from stepwell.storage.filesystem import Folder
from stepwell.storage.housekeeping import find_mergeable_parts, compact_log
from stepwell.storage.layout import (
    is_partitioned,
    may_overlap_span,
    get_queue_parts,
    rows_in,
    stage_partial,
    get_part_tag,
    get_totals_parts,
    find_affected_parts,
    select_layers_to_compact,
)
from stepwell.storage.rollup_reader import RollupReader
from stepwell.storage.staged_changes import (
    StagedChanges,
    get_notices_table_name,
    stage_changes,
)
from stepwell.storage.store import (
    DEFAULT_FEED,
    Batch,
    ConcurrentChange,
    Part,
    Staged,
    Store,
    Transaction,
)

logger = logging.getLogger(__name__)

_LATE_TAG = "late"
_MIN_BATCH_NO = -(2**63)
_MAX_BROADCAST_KEYS = 1_000_000


class RefusedChanges(ValueError):
    """A batch contained a truncation or another change that cannot be applied. Nothing was committed."""


class FlushReport(NamedTuple):
    """Flush metrics for one level: groups inserted, groups updated and row-level deltas consumed."""

    grain: str
    flushed: bool = False
    inserts: int = 0
    updates: int = 0
    prunes: int = 0


@dataclass(frozen=True)
class PendingFlush:
    """A flush whose output is staged but not visible to readers until it is committed."""

    rollup_name: str
    change: Transaction
    reports: list[FlushReport]

    def commit(self) -> list[FlushReport]:
        """Atomically publish the new totals and drop the merged deltas."""
        self.change.commit()
        for report in self.reports:
            logger.info("rollup %s: %s", self.rollup_name, report)
        return self.reports


class Rollup(RollupReader):
    """Totals and delta queues for every level of a rollup definition.

    Writers only append deltas, so write cost scales with batch size. Views are always exact; a
    flush affects read performance but never query results.
    """

    @classmethod
    def create(
        cls,
        store: Store,
        definition: RollupDefinition,
        source_df: DataFrame,
        *,
        source_holds: Batch | None = None,
        exist_ok: bool = False,
    ) -> Rollup:
        """Create a rollup and backfill it from ``source_df``.

        If the source is a snapshot of a changing table, ``source_holds`` is the last batch it
        includes; that batch and all earlier ones from its feed are then skipped, including in
        streams. With ``exist_ok``, an existing rollup with the same definition is returned as is.
        """
        rollup = cls(store, definition)
        if exist_ok and rollup.is_stored():
            return rollup
        with store.begin() as txn:
            rollup.backfill(txn, source_df)
            if source_holds is not None:
                txn.claim(rollup.name, source_holds, since=_MIN_BATCH_NO)
        return rollup

    @classmethod
    def adopt(
        cls, store: Store, state: RollupState, *, exist_ok: bool = False
    ) -> Rollup:
        """Import externally stored totals and queues, merging rows of the same group."""
        definition = state.definition
        rollup = cls(store, definition)
        if exist_ok and rollup.is_stored():
            return rollup
        group_keys = [STORED_COLUMN, GRAIN_COLUMN, *definition.group_columns]
        merged_df = merge_partials(
            state.at(*definition.levels).rows(), definition, by=group_keys
        )
        with store.begin() as txn:
            rollup._declare(txn)
            metrics = [rollup._uncut_buckets()]
            staged = stage_partial(
                store, definition, merged_df, is_total=STORED_COLUMN, metrics=metrics
            )
            txn.add(staged)
            txn.revise(rollup.name, has_uncut_buckets=staged.metrics["_uncut"])
        return rollup

    @classmethod
    def share(
        cls,
        store: Store,
        definition: RollupDefinition,
        totals_path: str,
        queue_path: str,
        *,
        exist_ok: bool = False,
    ) -> Rollup:
        """Like :meth:`adopt`, but reference two immutable Parquet tables without copying them.

        Each level is read from those tables until it is flushed. They are never written to.
        """
        rollup = cls(store, definition)
        if exist_ok and rollup.is_stored():
            return rollup
        paths = [Folder(store.spark, path).path for path in (totals_path, queue_path)]
        state = RollupState.from_tables(definition, *map(store.read_shared, paths))
        parts = [
            Part(rollup.name, f"{kind}.{level}.shared", path)
            for kind, path in zip(("totals", "queue"), paths)
            for level in definition.levels
        ]
        with store.begin() as txn:
            rollup._declare(txn)
            txn.add(
                Staged(
                    rollup.name, merge_partials(state.rows(), definition).schema, parts
                )
            )
            txn.revise(rollup.name, has_uncut_buckets=False)
        return rollup

    @classmethod
    def open(
        cls,
        store: Store,
        name: str,
        functions: Mapping[str, Callable[..., Any]] | None = None,
    ) -> Rollup:
        """Open an existing rollup using its stored definition.

        Operations that call one of the definition's custom functions require it in ``functions``.
        """
        if name not in cls.names_in(store):
            raise LookupError(f"{store.path} has no rollup {name!r}")
        definition = RollupDefinition.from_dict(
            store.snapshot().settings[name]["definition"]
        )
        return cls(
            store,
            replace(
                definition, functions={**definition.functions, **(functions or {})}
            ),
        )

    @staticmethod
    def names_in(store: Store) -> list[str]:
        """Return the names of the rollups in a store."""
        return [
            name
            for name, settings in store.snapshot().settings.items()
            if "definition" in settings
        ]

    def is_stored(self) -> bool:
        """Return whether this rollup is stored with an identical definition, including ordering."""
        stored_definition = (
            self.store.snapshot().settings.get(self.name, {}).get("definition")
        )
        return json.dumps(stored_definition) == json.dumps(self.definition.to_dict())

    def backfill(self, txn: Transaction, source_df: DataFrame) -> None:
        """Register the rollup and write the totals for every level within ``txn``."""
        self._declare(txn)
        totals_df = aggregate_all_levels(source_df, self.definition)
        rebalance = is_partitioned(self.definition)
        staged = stage_partial(
            self.store, self.definition, totals_df, is_total="true", gather=rebalance
        )
        txn.add(staged)

    def apply(
        self, changes_df: DataFrame, batch: Batch | None = None, *, strict: bool = False
    ) -> bool:
        """Queue one batch of changes. If it was already applied, do nothing and return False.

        Changes that cannot be applied are skipped and recorded in :meth:`notices`. With ``strict``
        they raise :class:`RefusedChanges` instead, and the whole batch is rejected. A streaming
        micro-batch is first filtered to drop any ``batch_no`` already applied, e.g. via a snapshot.
        """
        if batch is not None and batch.feed != DEFAULT_FEED:
            changes_df = self.not_yet_held(changes_df)
        with self.store.begin() as txn:
            if batch is not None and not txn.claim(self.name, batch):
                return False
            staged = stage_changes(self.store, self.definition, changes_df)
            if strict and (
                rejected_row := self.store.scan(staged.notices).where("refused").first()
            ):
                raise RefusedChanges(
                    f"rollup {self.name!r} cannot apply {rejected_row.asDict()}"
                )
            txn.add(*staged)
        compact_log(self.store, staged.notices.table)
        return True

    def apply_batches(
        self, changes_df: DataFrame, flush_every: FlushSchedule | None = None
    ) -> None:
        """Apply a change feed in ``batch_no`` order, skipping batches that were already applied.

        A single job stages the deltas for all batches, which are then committed one at a time.
        Scheduled flushes run between batches, so the last batch is always left pending.
        """
        for batch_no, staged in self.stage_batches(changes_df).items():
            if flush_every is not None:
                self.flush_due(flush_every)
            with self.store.begin() as txn:
                if txn.claim(self.name, Batch(batch_no)):
                    txn.add(*staged)
        compact_log(self.store, get_notices_table_name(self.definition))

    def absorb(self, signed_df: DataFrame, batch: Batch | None = None) -> bool:
        """Merge signed source rows directly into the totals of every level, bypassing the queues.

        Each call rewrites the affected periods, so this suits small rollups such as counters.
        If ``batch`` was already applied, do nothing and return False.
        """
        levels = self.definition.in_order()
        with self.store.begin() as txn:
            if batch is not None and not txn.claim(self.name, batch):
                return False
            deltas_df = compute_net_deltas(signed_df, self.definition)
            if is_partitioned(self.definition):
                self._merge_parts(txn, self.stage_deltas(deltas_df).parts, levels)
            else:
                totals_parts = get_totals_parts(txn.base.parts(self.name), levels)
                self._merge(txn, totals_parts, deltas_df, levels)
        return True

    def absorb_batches(self, changes_df: DataFrame) -> None:
        """Like :meth:`apply_batches`, but merge each batch directly into the totals."""
        for batch_no, staged in self.stage_batches(changes_df).items():
            with self.store.begin() as txn:
                if txn.claim(self.name, Batch(batch_no)):
                    txn.add(staged.notices)
                    self._merge_parts(
                        txn, staged.deltas.parts, self.definition.in_order()
                    )

    def stage_deltas(self, deltas_df: DataFrame, tag: str = "net") -> Staged:
        """Stage partial aggregates as queue parts, ready to be added to a transaction."""
        return stage_partial(
            self.store,
            self.definition,
            deltas_df,
            is_total="false",
            tag=literal(tag),
            gather=False,
        )

    def stage_batches(self, changes_df: DataFrame) -> dict[int, StagedChanges]:
        """Stage the deltas and notices of each new ``batch_no``, ready to be added to transactions."""
        unapplied_df = self.not_yet_held(changes_df)
        return stage_changes(
            self.store, self.definition, unapplied_df, per_batch=True
        ).by_batch()

    def not_yet_held(self, changes_df: DataFrame) -> DataFrame:
        """Filter out changes whose ``batch_no`` was already applied, keeping those without one."""
        applied_ranges = (
            self.store.snapshot().held_ranges(self.name)
            if "batch_no" in changes_df.columns
            else []
        )
        predicates = [
            f"batch_no NOT BETWEEN {first} AND {last}" for first, last in applied_ranges
        ]
        return (
            changes_df.where(f"batch_no IS NULL OR {' AND '.join(predicates)}")
            if predicates
            else changes_df
        )

    def notices(self) -> DataFrame:
        """Return rejected changes and row images that failed validation, across all applied batches."""
        return self.store.read(get_notices_table_name(self.definition))

    def prepare_flush(
        self, *levels: str, since: datetime | None = None
    ) -> PendingFlush:
        """Stage a :meth:`flush` of the currently queued deltas without committing it."""
        levels = self.definition.in_order(levels)
        txn = self.store.begin()
        queue_parts = get_queue_parts(txn.base.parts(self.name), levels)
        txn.drop(queue_parts)
        return PendingFlush(
            self.name, txn, self._merge_parts(txn, queue_parts, levels, since)
        )

    def flush(
        self, *levels: str, since: datetime | None = None, wait: bool = False
    ) -> list[FlushReport]:
        """Merge the queues of the given levels (all by default) into their totals.

        Deltas merged at one level are queued for the next coarser one. An empty queue writes nothing.
        A period with few deltas gets a new layer, so write volume scales with the number of deltas.

        Args:
            since: Leave deltas for earlier buckets queued, so that a few late-arriving rows do not
                force every flush to look up its groups across the full history.
            wait: If a concurrent flush commits first, retry this one instead of skipping it.
        """
        while True:
            try:
                return self.prepare_flush(*levels, since=since).commit()
            except ConcurrentChange:
                if not wait:
                    logger.info(
                        "rollup %s: skipped a flush that another one overtook",
                        self.name,
                    )
                    return [
                        FlushReport(level) for level in self.definition.in_order(levels)
                    ]

    def flush_due(self, schedule: FlushSchedule) -> list[FlushReport]:
        """Flush the levels that are due according to ``schedule``."""
        policy = (
            schedule if isinstance(schedule, FlushPolicy) else FlushPolicy(schedule)
        )
        definition = self.definition
        on_time_parts = [
            part for part in self.parts() if get_part_tag(part) != _LATE_TAG
        ]
        queue_lengths = {
            level: len(get_queue_parts(on_time_parts, [level]))
            for level in definition.levels
        }
        if not (due_levels := policy.due_levels(queue_lengths)):
            return []
        since = None
        if policy.defer_late and is_partitioned(definition):
            median_expr = f"percentile_approx({quoted(definition.bucket)}, 0.5)"
            queue_df = self.state(*due_levels).queue
            (since,) = queue_df.selectExpr(
                truncate_time(definition.partition_unit, median_expr)
            ).first()
        return self.flush(*due_levels, since=since)

    def compact(self) -> None:
        """Compact the queues to one net row per group, leaving the totals unchanged."""
        with self.store.begin() as txn:
            if queue_parts := get_queue_parts(
                txn.base.parts(self.name), self.definition.levels
            ):
                txn.drop(queue_parts)
                txn.add(
                    self.stage_deltas(
                        merge_partials(self._read(queue_parts), self.definition)
                    )
                )

    def consolidate(self) -> None:
        """Compact each period's layers into one, so that it can be read without a shuffle."""
        with self.store.begin() as txn:
            totals_parts = get_totals_parts(
                txn.base.parts(self.name), self.definition.levels
            )
            if mergeable_parts := find_mergeable_parts(totals_parts, 2):
                merged_df = merge_partials(self._read(mergeable_parts), self.definition)
                txn.drop(mergeable_parts)
                txn.add(
                    stage_partial(
                        self.store, self.definition, merged_df, is_total="true"
                    )
                )

    def rebuild(self) -> None:
        """Recompute all coarser totals from the finest level and clear their queues."""
        definition = self.definition
        coarser_levels = definition.above(definition.finest)
        with self.store.begin() as txn:
            parts = txn.base.parts(self.name)
            txn.revise(self.name)
            txn.drop(
                get_totals_parts(parts, coarser_levels)
                + get_queue_parts(parts, coarser_levels)
            )
            rebuilt_df = recompute_coarser_totals(
                self.pinned(parts).state(definition.finest)
            )
            txn.add(stage_partial(self.store, definition, rebuilt_df, is_total="true"))

    def reconcile(self, source_df: DataFrame) -> DataFrame:
        """Queue and return the correction deltas that make the views match ``source_df``.

        This repairs drift caused by lost changes or incorrect before-images. ``source_df`` must
        reflect exactly the changes that the rollup should have received so far.
        """
        with self.store.begin() as txn:
            finest_state = self.pinned(txn.base.parts(self.name)).state(
                self.definition.finest
            )
            staged = self.stage_deltas(
                compute_correction_deltas(finest_state, source_df)
            )
            txn.revise(self.name)
            txn.add(staged)
        return self.pinned(staged.parts).pending()

    def _declare(self, txn: Transaction) -> None:
        txn.require_absent(self.name)
        txn.revise(self.name, definition=self.definition.to_dict())

    def _uncut_buckets(self) -> str:
        """Return a SQL aggregate that detects timestamps not aligned to the start of their bucket.

        Imported timestamps are not guaranteed to be aligned; if any is not, views must re-aggregate.
        """
        truncated_expr = self.definition.bound(
            self.definition.cut_by(GRAIN_COLUMN), self.store.spark
        )
        return f"count_if(NOT {quoted(self.definition.bucket)} <=> {truncated_expr}) > 0 AS _uncut"

    def _merge_parts(
        self,
        txn: Transaction,
        queue_parts: list[Part],
        levels: list[str],
        since: datetime | None = None,
    ) -> list[FlushReport]:
        """Merge queue parts into only the totals parts that their deltas affect."""
        if (
            not queue_parts
            or all(part.is_shared for part in queue_parts)
            and self._read(queue_parts).isEmpty()
        ):
            return [FlushReport(level) for level in levels]
        definition = self.definition
        deltas_df = self._read(queue_parts)
        totals_parts = get_totals_parts(txn.base.parts(self.name), levels)
        if since is not None:
            spans = [
                get_enclosing_span(definition, level, since, None) for level in levels
            ]
            totals_parts = [
                part
                for part in totals_parts
                if any(may_overlap_span(definition, part, s) for s in spans)
            ]
            is_recent = spans[0].holds(quoted(definition.bucket))
            late_df = merge_partials(
                deltas_df.where(f"({is_recent}) IS NOT TRUE"), definition
            )
            txn.add(self.stage_deltas(late_df, tag=_LATE_TAG))
            deltas_df = deltas_df.where(is_recent)
        affected_parts = set()
        for level in levels:
            candidate_parts = get_totals_parts(
                totals_parts, [level, *get_reached_levels(definition, levels, level)]
            )
            affected_parts.update(
                find_affected_parts(
                    get_queue_parts(queue_parts, [level]), candidate_parts
                )
            )
        to_compact = select_layers_to_compact(queue_parts, sorted(affected_parts))
        can_broadcast = (
            sum(map(rows_in, queue_parts)) * len(definition.levels)
            <= _MAX_BROADCAST_KEYS
        )
        return self._merge(
            txn,
            to_compact,
            deltas_df,
            levels,
            sorted(affected_parts - set(to_compact)),
            can_broadcast,
        )

    def _merge(
        self,
        txn: Transaction,
        totals_parts: list[Part],
        deltas_df: DataFrame,
        levels: list[str],
        retained_layers: list[Part] | None = None,
        broadcast_deltas: bool = False,
    ) -> list[FlushReport]:
        """Rewrite ``totals_parts`` with ``deltas_df`` merged in and return a report per level.

        A group counts as updated if it exists in ``totals_parts`` or in ``retained_layers``, the
        underlying layers that are not rewritten.
        """
        state = RollupState(self.definition, self._read(totals_parts), deltas_df)
        retained_df = self._read(retained_layers) if retained_layers else None
        merged_df = merge_queues(
            state, levels, retained_df, broadcast_deltas=broadcast_deltas
        )
        check_alignment = txn.settings(self.name).get("has_uncut_buckets") is False
        metric_exprs = [f"""array(
                count_if({GRAIN_COLUMN} = '{level}' AND {DELTA_COUNT_COLUMN} > 0 AND NOT {STORED_COLUMN}),
                count_if({GRAIN_COLUMN} = '{level}' AND {DELTA_COUNT_COLUMN} > 0 AND {STORED_COLUMN}),
                coalesce(sum(if({GRAIN_COLUMN} = '{level}', {DELTA_COUNT_COLUMN}, 0)), 0)
            ) AS {quoted(level)}""" for level in levels]
        staged = stage_partial(
            self.store,
            self.definition,
            merged_df,
            is_total=f"{GRAIN_COLUMN} IN ({literal_list(levels)})",
            gather=is_partitioned(self.definition),
            metrics=(
                [*metric_exprs, self._uncut_buckets()]
                if check_alignment
                else metric_exprs
            ),
        )
        reports = [
            FlushReport(level, prunes > 0, inserts, updates, prunes)
            for level, (inserts, updates, prunes) in zip(
                levels, map(staged.metrics.get, levels)
            )
        ]
        if staged.metrics.get("_uncut"):
            txn.revise(self.name, has_uncut_buckets=True)
        txn.revise(self.name, last_flush=[report._asdict() for report in reports])
        txn.drop(totals_parts)
        txn.add(staged)
        return reports

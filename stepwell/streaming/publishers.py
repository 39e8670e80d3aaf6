"""Publishers that report how each batch of a change stream affects a view.

A micro-batch may contain several feed batches, but should not split any of them, and micro-batches
should arrive in ``batch_no`` order. Published rows are committed atomically with the deltas.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepwell.functions.sqltext import quoted
from stepwell.operators.changes import prune_image_fields
from stepwell.operators.views import get_view_partials
from stepwell.plans.flush_policy import DEFAULT_FLUSH_SCHEDULE, FlushSchedule
from stepwell.storage.housekeeping import compact_log
from stepwell.storage.layout import get_queue_parts, find_affected_parts
from stepwell.storage.rollup import Rollup
from stepwell.storage.rollup_reader import RollupReader
from stepwell.storage.staged_changes import get_notices_table_name
from stepwell.storage.store import Batch
from stepwell.streaming.deliveries import Trigger, for_each_micro_batch


class Publication(Protocol):
    """Computes the rows to publish for a batch from the prior rollup and the batch's deltas."""

    def __call__(self, before: RollupReader, deltas: RollupReader) -> DataFrame: ...


@dataclass(frozen=True)
class Changelog:
    """Publishes ``old_<measure>`` and ``new_<measure>`` for each group whose count or sum changed.

    Null and missing values count as 0. Only the periods affected by the batch are read.
    """

    level: str
    measure: str

    def __call__(self, before: RollupReader, deltas: RollupReader) -> DataFrame:
        definition = before.definition
        measure_col = quoted(self.measure)
        parts = before.parts()
        affected = before.pinned(
            find_affected_parts(deltas.parts(), parts)
            + get_queue_parts(parts, definition.levels)
        )
        previous_df = get_view_partials(affected.state(), [self.level]).selectExpr(
            "*", "false AS _is_new"
        )
        deltas_df = get_view_partials(deltas.state(), [self.level]).selectExpr(
            "*", "true AS _is_new"
        )
        old_col = quoted(f"old_{self.measure}")
        new_col = quoted(f"new_{self.measure}")
        return (
            previous_df.unionByName(deltas_df)
            .groupBy(*definition.group_columns)
            .agg(
                F.expr(
                    f"coalesce(sum({measure_col}) FILTER (WHERE NOT _is_new), 0) AS {old_col}"
                ),
                F.expr(f"coalesce(sum({measure_col}), 0) AS {new_col}"),
            )
            .where(f"{old_col} <> {new_col}")
        )


@dataclass(frozen=True)
class Leaderboard:
    """Publishes the top non-null keys by positive total after a batch, with the rank in ``place``.

    A retraction can move any key into the top N, so all totals are ranked, not just past leaders.
    """

    key: str
    measure: str
    places: int = 10

    def __call__(self, before: RollupReader, deltas: RollupReader) -> DataFrame:
        key_col = quoted(self.key)
        measure_col = quoted(self.measure)
        after = before.pinned(before.parts() + deltas.parts())
        ranking_sql = (
            f"sort_array(collect_list(struct(-{measure_col} AS lead, {key_col})))"
        )
        return (
            get_view_partials(after.state(), after.definition.in_order()[-1:])
            .groupBy(key_col)
            .agg(F.expr(f"sum({measure_col}) AS {measure_col}"))
            .where(f"{key_col} IS NOT NULL AND {measure_col} > 0")
            .orderBy(F.desc(measure_col), key_col)
            .limit(self.places)
            .selectExpr(f"posexplode({ranking_sql}) AS (rank, leader)")
            .selectExpr(
                "rank + 1 AS place",
                f"leader.{key_col}",
                f"-leader.lead AS {measure_col}",
            )
        )


def maintain_and_publish(
    changes: DataFrame,
    rollup: Rollup,
    publication: Publication,
    table: str,
    checkpoint: str,
    *,
    flush_every: FlushSchedule = DEFAULT_FLUSH_SCHEDULE,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain ``rollup``, and append the output for each ``batch_no`` to ``table`` exactly once."""

    def build_output(
        batch_no: int, before: RollupReader, deltas: RollupReader
    ) -> DataFrame:
        return publication(before, deltas).selectExpr(f"{batch_no} AS batch_no", "*")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with rollup.store.begin() as txn:
            if txn.claim(rollup.name, batch):
                parts = txn.base.parts(rollup.name)
                for batch_no, staged in rollup.stage_batches(batch_df).items():
                    deltas = rollup.pinned(staged.deltas.parts)
                    txn.write(
                        table, build_output(batch_no, rollup.pinned(parts), deltas)
                    )
                    txn.add(*staged)
                    parts += staged.deltas.parts
        rollup.flush_due(flush_every)
        for log_table in (table, get_notices_table_name(rollup.definition)):
            compact_log(rollup.store, log_table)

    empty_reader = rollup.pinned([])
    rollup.store.declare(table, build_output(0, empty_reader, empty_reader).schema)
    pruned_df = prune_image_fields(changes, [rollup.definition])
    return for_each_micro_batch(pruned_df, checkpoint, process_batch, trigger)

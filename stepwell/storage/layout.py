"""Partition layout for the partial aggregates of a rollup.

Totals are labelled ``totals.<level>.<period>`` and queues ``queue.<level>.<tag>``. Each queue part
records which totals partitions its deltas affect, so a flush scans, and a view re-aggregates, only
those periods instead of the full history.

Totals are additive, so a period may have several layers: parts that share a label and are summed on
read. A flush writes its deltas as a new layer and compacts only layers that are not much larger.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepwell.functions.buckets import floor_time, truncate_time
from stepwell.functions.sqltext import quoted
from stepwell.plans.definition import DELTA_COUNT_COLUMN, GRAIN_COLUMN, RollupDefinition
from stepwell.plans.ranges import Span
from stepwell.storage.store import PART, Part, Staged, Store

COMPACTION_RATIO = 4
"""A flush compacts a layer only if it has at most this many rows per row being merged into it."""

_MAX_SIZE_ENTRIES = 10_000


def get_totals_parts(parts: Iterable[Part], levels: Iterable[str]) -> list[Part]:
    """Return the totals parts for ``levels``."""
    prefixes = tuple(f"totals.{level}." for level in levels)
    return [part for part in parts if part.label.startswith(prefixes)]


def get_queue_parts(parts: Iterable[Part], levels: Iterable[str]) -> list[Part]:
    """Return the queue parts for ``levels``."""
    prefixes = tuple(f"queue.{level}." for level in levels)
    return [part for part in parts if part.label.startswith(prefixes)]


def find_affected_parts(
    queue_parts: Sequence[Part], totals_parts: Iterable[Part]
) -> list[Part]:
    """Return the totals parts that the queued deltas may affect.

    A shared table has no period metadata, so it is assumed to overlap every part on the other side.
    """
    affected_labels = {label for part in queue_parts for label in part.touches}
    if any(part.is_shared for part in queue_parts):
        return [part for part in totals_parts if part.label.startswith("totals.")]
    return [
        part
        for part in totals_parts
        if part.label in affected_labels
        or queue_parts
        and part.is_shared
        and part.label.startswith("totals.")
    ]


def select_layers_to_compact(
    queue_parts: Sequence[Part], totals_parts: Sequence[Part]
) -> list[Part]:
    """Return the layers that a flush should compact together with the queued deltas.

    Layers are selected smallest first while :data:`COMPACTION_RATIO` allows, so both the number of
    layers per period and the number of rewrites per row grow logarithmically with the period's size.
    """
    if any(part.is_shared for part in queue_parts):
        return list(totals_parts)
    delta_counts: Counter[str] = Counter()
    for part in queue_parts:
        delta_counts.update(dict(part.sizes))
    selected = []
    merged_counts = {
        part.label: delta_counts[get_part_tag(part)] for part in totals_parts
    }
    for part in sorted(totals_parts, key=rows_in):
        if rows_in(part) <= COMPACTION_RATIO * merged_counts[part.label]:
            selected.append(part)
            merged_counts[part.label] += rows_in(part)
    return selected


def rows_in(part: Part) -> int:
    """Return the approximate row count of a rollup part, or 0 for a shared table."""
    return sum(row_count for _, row_count in part.sizes)


def get_part_tag(part: Part) -> str:
    """Return the last dot-separated segment of a part's label."""
    return part.label.rpartition(".")[2]


def period_label_sql(unit: str, time_expr: str) -> str:
    """Return SQL for the start date of the period containing ``time_expr``, as a sortable string."""
    return f"coalesce(CAST(CAST({truncate_time(unit, time_expr)} AS DATE) AS STRING), 'none')"


def is_partitioned(definition: RollupDefinition) -> bool:
    """Return whether each level's totals are partitioned by period."""
    return definition.is_calendar and definition.partition_unit is not None


def may_overlap_span(definition: RollupDefinition, part: Part, span: Span) -> bool:
    """Return whether a totals or queue part may contain rows in ``span``."""
    if part.is_shared:
        return True
    prefix = f"totals.{span.level}."
    labels = [
        label for label in (part.label, *part.touches) if label.startswith(prefix)
    ]
    if not is_partitioned(definition):
        return bool(labels)
    min_period = (
        span.start
        and floor_time(definition.partition_unit, span.start).date().isoformat()
    )
    max_period = span.end and span.end.date().isoformat()
    periods = (label.removeprefix(prefix) for label in labels)
    return any(
        (min_period or period) <= period <= (max_period or period) for period in periods
    )


def stage_partial(
    store: Store,
    definition: RollupDefinition,
    partial_df: DataFrame,
    *,
    is_total: str,
    tag: str = "'net'",
    gather: bool = True,
    carried: Sequence[str] = (),
    metrics: Sequence[str] = (),
) -> Staged:
    """Stage totals and queued deltas for any number of levels in a single Spark job.

    Args:
        is_total: SQL predicate that is true for totals and false for queued deltas.
        tag: SQL expression that partitions a queue into parts that can be committed separately.
        gather: Whether to rebalance rows by output partition first. Adaptive query execution splits
            a large partition across tasks, so this yields few, evenly sized files even under skew.
        carried: Extra columns to write to the files but hide from readers of the rollup.
        metrics: Aliased aggregate expressions to observe while the rows are written.
    """
    period_expr = _partition_period_sql(definition, quoted(definition.bucket))
    label_expr = f"""if({is_total},
        'totals.' || {GRAIN_COLUMN} || '.' || {period_expr}, 'queue.' || {GRAIN_COLUMN} || '.' || {tag})"""
    labeled_df = partial_df.selectExpr("*", f"{label_expr} AS {PART}")
    if gather:
        labeled_df = labeled_df.hint("rebalance", PART)

    # Observe after the last shuffle so each row is counted once even if earlier stages are retried.
    observation = Observation()
    day_expr = (
        f"CAST({quoted(definition.bucket)} AS DATE)"
        if is_partitioned(definition)
        else "0"
    )
    metric_exprs = [
        f"{_affected_labels_sql(definition)} AS _reach",
        f"approx_top_k(_place, {_MAX_SIZE_ENTRIES}, {_MAX_SIZE_ENTRIES}) AS _sizes",
        *metrics,
    ]
    observed_df = labeled_df.selectExpr(
        "*",
        f"if({is_total}, NULL, struct({PART}, {GRAIN_COLUMN}, {day_expr} AS day)) AS _queued_day",
        f"{PART} || '/' || {period_expr} AS _place",
    ).observe(observation, *map(F.expr, metric_exprs))

    accumulator_exprs = [
        (
            f"if({is_total}, 0, {DELTA_COUNT_COLUMN}) AS {DELTA_COUNT_COLUMN}"
            if column.name == DELTA_COUNT_COLUMN
            else quoted(column.name)
        )
        for column in definition.accumulators
    ]
    output_df = observed_df.selectExpr(
        GRAIN_COLUMN, *definition.group_columns, *accumulator_exprs, *carried, PART
    )
    # Sort so that Parquet statistics can skip most pages when filtering on the leading keys.
    sorted_df = output_df.sortWithinPartitions(PART, *definition.group_columns)
    staged = store.stage(definition.name, sorted_df)

    metric_values = observation.get
    parts = _attach_part_metadata(
        staged.parts, metric_values.pop("_reach"), metric_values.pop("_sizes")
    )
    schema = StructType(
        [column for column in staged.schema if column.name not in carried]
    )
    return Staged(definition.name, schema, parts, metric_values)


def _partition_period_sql(definition: RollupDefinition, time_expr: str) -> str:
    return (
        period_label_sql(definition.partition_unit, time_expr)
        if is_partitioned(definition)
        else "'all'"
    )


def _affected_labels_sql(definition: RollupDefinition) -> str:
    """Return a SQL aggregate that pairs each queue part's label with the totals labels it affects.

    Tasks collect only the distinct days of each part; the labels are derived from that small set.
    """
    label_exprs = []
    for level in definition.levels:
        bucket_expr = "queued.day"
        if is_partitioned(definition):
            truncated_expr = truncate_time(
                definition.unit(level), "CAST(queued.day AS TIMESTAMP_NTZ)"
            )
            bucket_expr = f"if(queued.{GRAIN_COLUMN} = '{level}', queued.day, CAST({truncated_expr} AS DATE))"
        label_exprs.append(
            f"'totals.{level}.' || {_partition_period_sql(definition, bucket_expr)}"
        )
    pair_expr = f"struct(queued.{PART}, array({', '.join(label_exprs)}))"
    return f"array_distinct(transform(collect_set(_queued_day), queued -> {pair_expr}))"


def _attach_part_metadata(
    parts: list[Part],
    affected_labels: Iterable[tuple[str, list[str]]],
    row_counts: Iterable[tuple[str, int]],
) -> list[Part]:
    affected_by_label = defaultdict(set)
    sizes_by_label = defaultdict(list)
    for label, totals_labels in affected_labels:
        affected_by_label[label].update(totals_labels)
    for partition_key, row_count in sorted(row_counts):
        label, period = partition_key.split("/")
        sizes_by_label[label].append((period, row_count))
    return [
        part._replace(
            touches=tuple(sorted(affected_by_label[part.label])),
            sizes=tuple(sizes_by_label[part.label]),
        )
        for part in parts
    ]

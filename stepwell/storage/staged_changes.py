"""Stage the rollup deltas and notices for a set of changes, ready to be added to a transaction."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stepwell.concurrency import run_concurrently
from stepwell.operators.aggregate import compute_net_deltas
from stepwell.operators.changes import (
    NOTICE_COLUMN,
    to_validated_rows,
    build_rejection_notices,
    to_signed_rows,
)
from stepwell.plans.definition import RollupDefinition
from stepwell.storage.layout import stage_partial, get_part_tag
from stepwell.storage.store import PART, Staged, Store

logger = logging.getLogger(__name__)


class StagedChanges(NamedTuple):
    """Staged delta queue parts, plus notices for rejected changes and validation failures."""

    deltas: Staged
    notices: Staged

    def by_batch(self) -> dict[int, StagedChanges]:
        """Split changes staged with ``per_batch`` by ``batch_no``, in ascending order."""
        tags = {get_part_tag(part) for staged in self for part in staged.parts}
        return {int(tag): self._tagged(tag) for tag in sorted(tags, key=int)}

    def _tagged(self, tag: str) -> StagedChanges:
        return StagedChanges(
            *(staged.only(lambda part: get_part_tag(part) == tag) for staged in self)
        )


def get_notices_table_name(definition: RollupDefinition) -> str:
    """Return the name of the table that stores a rollup's notices."""
    return f"{definition.name}-notices"


def stage_changes(
    store: Store,
    definition: RollupDefinition,
    changes_df: DataFrame,
    *,
    per_batch: bool = False,
) -> StagedChanges:
    """Stage the net deltas and notices for ``changes_df``.

    Row images are read and parsed only once. An image that fails validation remains a separate
    delta, and its notice is written to the queue files and then copied to the notices table.
    """
    if per_batch and "batch_no" in changes_df.schema["new_row"].dataType.names:
        raise ValueError(
            "a source column named batch_no would hide the feed's; rename it"
        )
    checks = definition.bound_checks(changes_df.sparkSession)
    extra_columns = [NOTICE_COLUMN] if checks else []
    signed_df = (
        to_validated_rows(changes_df, checks)
        if extra_columns
        else to_signed_rows(changes_df)
    )
    deltas_df = compute_net_deltas(
        signed_df,
        definition,
        by=[*extra_columns, "batch_no"] if per_batch else extra_columns,
    )

    def stage_deltas() -> Staged:
        return stage_partial(
            store,
            definition,
            deltas_df,
            is_total="false",
            tag="batch_no" if per_batch else "'net'",
            gather=per_batch,
            carried=extra_columns,
            metrics=[f"count({column}) AS {column}" for column in extra_columns],
        )

    def stage_notices(notices_df: DataFrame) -> Staged:
        output_df = (
            notices_df.selectExpr("*", f"batch_no AS {PART}")
            if per_batch
            else notices_df
        )
        return store.stage(get_notices_table_name(definition), output_df)

    staged_deltas, notices = run_concurrently(
        store.spark,
        [stage_deltas, lambda: stage_notices(build_rejection_notices(changes_df))],
    )
    if notices.parts:
        logger.warning(
            "rollup %s refused some changes; see its notices", definition.name
        )
    if invalid_count := staged_deltas.metrics.get(NOTICE_COLUMN):
        logger.warning(
            "rollup %s has notices of %d unfit rows", definition.name, invalid_count
        )
        staged_df = store.scan(
            staged_deltas._replace(schema=StructType([deltas_df.schema[NOTICE_COLUMN]]))
        )
        validation_notices = stage_notices(
            staged_df.where(f"{NOTICE_COLUMN} IS NOT NULL").select(f"{NOTICE_COLUMN}.*")
        )
        notices = notices._replace(parts=notices.parts + validation_notices.parts)
    return StagedChanges(staged_deltas, notices)

"""Validate change data capture (CDC) records and convert them to signed rows.

A change feed has the columns ``op``, ``old_row`` and ``new_row``; the before and after images are
structs of the source's columns. Any other columns are change metadata and are passed through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stepwell.functions.sqltext import literal, quoted
from stepwell.plans.definition import RollupDefinition
from stepwell.plans.measures import SIGN_COLUMN

_REJECTION_REASON_TEMPLATE = """CASE
    WHEN op = 'TRUNCATE' THEN 'truncate'
    WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
    WHEN op <> 'INSERT' AND {lacks_old} THEN 'missing_image'
    WHEN op <> 'DELETE' AND {lacks_new} THEN 'missing_image'
END"""

REJECTION_REASON_SQL = _REJECTION_REASON_TEMPLATE.format(
    lacks_old="old_row IS NULL", lacks_new="new_row IS NULL"
)
"""Why a change is rejected, or null if it can be applied. TRUNCATE has no row images to retract."""

NOTICE_COLUMN = "_notice"
"""Struct column describing the originating change if the row failed a check; otherwise null."""

_IMAGE_COLUMNS = ("old_row", "new_row")
_SIGNS_SQL = "CASE op WHEN 'INSERT' THEN array(1) WHEN 'DELETE' THEN array(-1) ELSE array(-1, 1) END"


def as_additions(rows: DataFrame) -> DataFrame:
    """Mark source rows as additions (sign +1)."""
    return rows.selectExpr("*", f"1 AS {SIGN_COLUMN}")


def as_retractions(rows: DataFrame) -> DataFrame:
    """Mark source rows as retractions (sign -1)."""
    return rows.selectExpr("*", f"-1 AS {SIGN_COLUMN}")


def filter_applicable_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that have their required row images."""
    return changes.where(f"{REJECTION_REASON_SQL} IS NULL")


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Emit one signed row per image: an insert adds, a delete retracts and an update does both.

    Fields are selected individually so that Spark can prune those a rollup does not use.
    """
    fields = map(quoted, changes.schema["new_row"].dataType.names)
    return (
        filter_applicable_changes(changes)
        .selectExpr("*", f"explode({_SIGNS_SQL}) AS {SIGN_COLUMN}")
        .selectExpr(
            *_get_metadata_columns(changes),
            SIGN_COLUMN,
            *(
                f"if({SIGN_COLUMN} > 0, new_row.{name}, old_row.{name}) AS {name}"
                for name in fields
            ),
        )
    )


def prune_image_fields(
    changes: DataFrame, definitions: Sequence[RollupDefinition]
) -> DataFrame:
    """Drop the image fields that none of the rollups uses.

    Streaming queries need this because Spark does not prune source columns across ``foreachBatch``.
    """
    fields = changes.schema["new_row"].dataType.names
    used_fields = [
        quoted(name)
        for name in fields
        if any(definition.may_use(name) for definition in definitions)
    ]
    image_exprs = [
        f"if({image} IS NULL, NULL, struct({', '.join(f'{image}.{name}' for name in used_fields)})) "
        f"AS {image}"
        for image in _IMAGE_COLUMNS
    ]
    return (
        changes.selectExpr(f"* EXCEPT ({', '.join(_IMAGE_COLUMNS)})", *image_exprs)
        if used_fields
        else changes
    )


def build_rejection_notices(changes: DataFrame) -> DataFrame:
    """Return each rejected change without its images, with ``reason`` and ``refused`` set."""
    # Spark reads all of a struct's fields for a null check, unless the plan uses the value of one.
    first_field = quoted(changes.schema["new_row"].dataType.names[0])
    lacks_old, lacks_new = (
        f"{image} IS NULL AND size(array_compact(array({image}.{first_field}))) = 0"
        for image in _IMAGE_COLUMNS
    )
    reason = _REJECTION_REASON_TEMPLATE.format(lacks_old=lacks_old, lacks_new=lacks_new)
    return changes.selectExpr(
        *_get_notice_columns(changes), f"{reason} AS reason", "true AS refused"
    ).where("reason IS NOT NULL")


def to_validated_rows(changes: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return the output of :func:`to_signed_rows` with an added :data:`NOTICE_COLUMN`.

    The notice has the same schema as :func:`build_rejection_notices`. Its ``reason`` is the name
    of the first of ``checks`` whose condition holds for the image.
    """
    metadata_sql = "".join(f"{column}, " for column in _get_notice_columns(changes))
    cases = [
        f"WHEN {condition} THEN struct({metadata_sql}{literal(name)} AS reason, false AS refused)"
        for name, condition in checks.items()
    ]
    return to_signed_rows(changes).selectExpr(
        "*", f"CASE {' '.join(cases)} END AS {NOTICE_COLUMN}"
    )


def _get_notice_columns(changes: DataFrame) -> list[str]:
    return [
        name
        for name in _get_metadata_columns(changes)
        if name not in ("`reason`", "`refused`")
    ]


def _get_metadata_columns(changes: DataFrame) -> list[str]:
    excluded = {*_IMAGE_COLUMNS, *changes.schema["new_row"].dataType.names}
    return [quoted(name) for name in changes.columns if name not in excluded]

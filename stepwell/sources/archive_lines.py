"""Parse raw archive lines into typed events, with a rejection reason for invalid lines.

Each line is parsed once into a map of top-level field names to text values. The map distinguishes
a missing field from a JSON null, but strips the quotes from strings. The few lines where this
makes a value's type ambiguous are parsed a second time to determine it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stepwell.functions.json_values import as_integer, parse_json_map
from stepwell.functions.sqltext import literal
from stepwell.sources.tables import EVENT_FIELDS, JSON_FIELDS

NUL_ESCAPE_REASON = "nul_escape"
"""The only rejection reason that skips a line without rejecting the whole file."""

NUL_ESCAPE = r"\u0000"

# Maps each required JSON field to its output column.
_REQUIRED_FIELD_COLUMNS = {
    "id": "github_id",
    "type": "type",
    "public": "public",
    "created_at": "created_at",
}

# ISO 8601 timestamp. The capture group excludes the UTC offset, so times are not converted.
_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"

# Matches text that could be a JSON number, object, array or boolean.
_NON_STRING_PATTERN = r"""\A(?:[-0-9{\["]|true\z|false\z)"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the eight event columns plus ``reason`` and ``field``.

    ``reason`` is null for a valid line. Otherwise it is the first match among ``nul_escape``,
    ``malformed``, ``missing_field`` and ``bad_value``. For the last two, ``field`` names the
    offending field.
    """
    invalid_field_sql = _first_null_sql(_REQUIRED_FIELD_COLUMNS)
    reason_sql = f"""coalesce(_unparsed, CASE
        WHEN _missing IS NOT NULL THEN 'missing_field'
        WHEN {invalid_field_sql} IS NOT NULL THEN 'bad_value'
    END)"""
    quoted_brace_sql = " OR ".join(
        f"contains(line, {literal(prefix)})" for prefix in ('"{', r'"\u007')
    )
    parsed_sql = f"struct({_top_level_fields_sql()} AS fields, {quoted_brace_sql} AS may_quote_a_brace)"
    # Wrapping the parser in a generator runs it once per line, regardless of downstream filters and
    # projections. The type conversions are a plain projection, so they benefit from codegen.
    return (
        lines_df.selectExpr("*", f"inline(array({parsed_sql}))")
        .selectExpr(*lines_df.columns, *_typed_columns_sql())
        .selectExpr(
            *lines_df.columns,
            *EVENT_FIELDS,
            f"{reason_sql} AS reason",
            f"if(_unparsed IS NULL, coalesce(_missing, {invalid_field_sql}), NULL) AS field",
        )
    )


def _typed_columns_sql() -> list[str]:
    """Build SQL for the typed event columns (null if invalid) and parse or missing-field errors.

    The expressions reference ``fields``, the parsed line, and ``may_quote_a_brace``, which is true
    if a string in the line may start with a literal or escaped brace and be mistaken for an object.
    """
    timestamp_sql = f"regexp_extract(fields.created_at, {literal(_TIME_PATTERN)}, 1)"
    return [
        f"{as_integer('fields.id')} AS github_id",
        f"if({_is_string_sql('type')}, fields.type, NULL) AS type",
        "CASE fields.public WHEN 'true' THEN true WHEN 'false' THEN false END AS public",
        f"try_cast({timestamp_sql} AS TIMESTAMP_NTZ) AS created_at",
        *(f"{_field_json_sql(name)} AS {name}" for name in JSON_FIELDS),
        f"""CASE WHEN contains(line, {literal(NUL_ESCAPE)}) THEN '{NUL_ESCAPE_REASON}'
                 WHEN fields IS NULL THEN 'malformed' END AS _unparsed""",
        f"{_first_null_sql({name: f'fields.{name}' for name in _REQUIRED_FIELD_COLUMNS})} AS _missing",
    ]


def _top_level_fields_sql() -> str:
    """Build SQL that parses the line into a map, or null unless it is exactly one JSON object."""
    return f"if(is_valid_utf8(line), {parse_json_map('line')}, NULL)"


def _is_string_sql(name: str) -> str:
    """Build SQL that checks if a non-null field is a JSON string, reparsing only if ambiguous."""
    return f"""CASE
        WHEN startswith(fields.{name}, '{{') AND NOT may_quote_a_brace THEN false
        WHEN NOT fields.{name} RLIKE {literal(_NON_STRING_PATTERN)} THEN true
        ELSE schema_of_variant(variant_get(try_parse_json(line), '$.{name}')) <=> 'STRING'
    END"""


def _field_json_sql(name: str) -> str:
    """Build SQL for a field's JSON text: SQL null if missing, the text ``null`` for a JSON null."""
    return f"""CASE
        WHEN fields.{name} IS NULL THEN if(map_contains_key(fields, '{name}'), 'null', NULL)
        WHEN {_is_string_sql(name)} THEN regexp_extract(to_json(array(fields.{name})), '(?s)".*"', 0)
        ELSE fields.{name}
    END"""


def _first_null_sql(exprs_by_name: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {expr} IS NULL THEN '{name}'" for name, expr in exprs_by_name.items()
    )
    return f"CASE {cases} END"

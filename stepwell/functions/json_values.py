"""Extract fields from JSON strings that have no fixed schema."""

from __future__ import annotations

from collections.abc import Sequence

from stepwell.functions.sqltext import bind_variable, literal, quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_INTEGER_PATTERN = r"\A(-?[0-9]+)\z"
_SENTINEL_KEY = "\ufdd0"
"""A Unicode noncharacter, which is reserved for internal use by applications."""


def parse_json_object(document: str, schema: str, result_expr: str) -> str:
    """Parse ``document`` with ``schema`` and evaluate ``result_expr`` with it bound to ``pair[0]``.

    The result is null unless the document is exactly one JSON object. Spark's parser stops after
    the first value and would accept trailing text, so the document is parsed as the first element
    of an array that must end with a sentinel. Strings without an opening brace are skipped to
    avoid a parser exception.
    """
    wrapped = f"""concat('[', {document}, ',{{"{_SENTINEL_KEY}":""}}]')"""
    parsed = (
        f"from_json({wrapped}, {literal(f'ARRAY<{schema}>')}, {_STRICT_JSON_OPTIONS})"
    )
    validated = f"if(size(pair) = 2 AND pair[1]['{_SENTINEL_KEY}'] IS NOT NULL, {result_expr}, NULL)"
    return f"if(contains({document}, '{{'), {bind_variable('pair', parsed, validated)}, NULL)"


def parse_json_map(document: str) -> str:
    """Parse a JSON object into a string-to-string map, keeping the last value of duplicate keys."""
    keys = "map_keys(pair[0])"
    is_last = f"(entry, i) -> NOT array_contains(slice({keys}, i + 2, size(pair[0])), entry.key)"
    deduplicated = f"map_from_entries(filter(map_entries(pair[0]), {is_last}))"
    map_expr = (
        f"if(size(array_distinct({keys})) < size(pair[0]), {deduplicated}, pair[0])"
    )
    return parse_json_object(document, "MAP<STRING, STRING>", map_expr)


def json_text(document: str, *path: str) -> str:
    """Extract the field at ``path`` as a string; null if it is missing, JSON null or unparseable."""
    fields_ddl = f"{quoted(path[-1])}: STRING"
    for field in reversed(path[:-1]):
        fields_ddl = f"{quoted(field)}: STRUCT<{fields_ddl}>"
    value = "pair[0]" + "".join(f"[{literal(field)}]" for field in path)
    return parse_json_object(document, _struct_schema(fields_ddl), value)


def json_text_fields(document: str, field_names: Sequence[str]) -> str:
    """Extract several top-level fields into a struct, like :func:`json_text` but in a single parse.

    The struct ends with an extra sentinel field, which is always null.
    """
    fields_ddl = ", ".join(f"{quoted(name)}: STRING" for name in field_names)
    return parse_json_object(document, _struct_schema(fields_ddl), "pair[0]")


def as_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer; null unless it is digits with an optional minus sign."""
    return f"try_cast(regexp_extract({text}, {literal(_INTEGER_PATTERN)}, 1) AS BIGINT)"


def json_integer(document: str, field: str) -> str:
    """Extract a top-level field as a 64-bit integer, quoted or unquoted; null for anything else."""
    return as_integer(json_text(document, field))


def json_integer_status(document: str, field: str) -> str:
    """Return a status that explains why :func:`json_integer` does or does not yield a value.

    One of ``no_payload`` (not a JSON object), ``absent``, ``json_null``, ``integer`` and
    ``not_integer``.
    """
    value = f"fields[{literal(field)}]"
    status_expr = f"""CASE
        WHEN fields IS NULL THEN 'no_payload'
        WHEN NOT map_contains_key(fields, {literal(field)}) THEN 'absent'
        WHEN {value} IS NULL THEN 'json_null'
        WHEN {as_integer(value)} IS NULL THEN 'not_integer'
        ELSE 'integer'
    END"""
    return bind_variable("fields", parse_json_map(document), status_expr)


def _struct_schema(fields_ddl: str) -> str:
    return f"STRUCT<{fields_ddl}, {quoted(_SENTINEL_KEY)}: STRING>"

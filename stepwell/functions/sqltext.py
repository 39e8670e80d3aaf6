"""Helpers for escaping identifiers and literals and building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime


def quoted(name: str) -> str:
    """Quote a column or view name, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | datetime) -> str:
    """Format a value as a SQL string or ``TIMESTAMP_NTZ`` literal.

    Dollar signs are escaped so that Spark does not substitute ``${...}`` in text taken from data.
    """
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal_list(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def case_when(selector: str, branches: Mapping[str, str]) -> str:
    """Build a ``CASE`` expression that looks up ``selector`` in ``branches``; null if no match."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {selector} {cases} END"


def bind_variable(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive expression so that predicate pushdown does not evaluate it again.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    would parse each JSON document twice. Filters on a generator's output are not pushed down.
    """
    return f"explode(array({expression}))"

"""The definition of a cascaded rollup."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from typing import Any

from pyspark.sql import SparkSession

from stepwell.functions.buckets import UNITS, can_roll_up, truncate_time
from stepwell.functions.sqltext import case_when, quoted
from stepwell.plans.measures import SIGN_COLUMN, Accumulator, Measure, measure_from_dict

GRAIN_COLUMN = "grain"
"""Column that holds the name of the level a row belongs to."""

ROW_COUNT_COLUMN = "_rows"
"""Accumulator for the net row count (added minus retracted); a group is empty unless positive."""

DELTA_COUNT_COLUMN = "_deltas"
"""Accumulator for the number of unmerged row-level deltas in a queue row; 0 in totals."""

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")
_STRING_OR_CALL_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|(`[^`]*`|\w+)(?=\s*\()"""
)
_PARTITION_UNITS = UNITS[UNITS.index("day") :]


class InvalidDefinition(ValueError):
    """Raised when a rollup definition fails validation."""


def is_plain_name(name: str | None) -> bool:
    """Return whether ``name`` can be used in directory and view names without escaping."""
    return name is not None and _IDENTIFIER_PATTERN.fullmatch(name) is not None


def are_valid_column_names(names: Sequence[str | None]) -> bool:
    """Return whether the names are non-empty, unique and not reserved for internal columns."""
    if not all(name and not name.startswith("_") for name in names):
        return False
    return len({GRAIN_COLUMN, *(name.lower() for name in names)}) == len(names) + 1


@dataclass(frozen=True, kw_only=True)
class RollupDefinition:
    """A rollup's grouping keys, bucket levels and measures. Expressions are Spark SQL.

    Attributes:
        name: Name of the stored rollup, also used as the prefix of its view names.
        keys: Mapping of output name to expression. If a list of expressions is given, each key is
            named after its expression text. May be empty.
        bucket: Name of the column that the levels truncate, and of the truncated column in views.
        bucket_source: Expression that computes ``bucket`` if the source has no such column.
        levels: Mapping of level name to bucketing rule, finest first. A rule is a calendar unit
            such as ``"hour"``, or any idempotent expression over ``bucket``. Each bucket must be
            contained in a single bucket of the next level.
        measures: Mapping of output name to measure.
        keep_empty: Whether a group stays visible, with zeros, after all its rows are retracted.
            If false, every view equals a fresh ``GROUP BY`` over the current rows.
        partition_unit: Calendar unit of one stored partition, which bounds how much data a late
            row can affect. Levels are unpartitioned if this is ``None`` or they are not calendar
            units.
        checks: Mapping of check name to a condition that marks a row as invalid for this rollup.
            The archive loader rejects files with such rows; changes with such rows are applied
            and reported.
        zone: Time zone in which expressions and levels read zoned timestamps as wall-clock time.
        functions: UDFs called by the expressions, keyed by name; other rollups may reuse the same
            names. Only the names are persisted, so pass the functions again when opening a rollup.
    """

    name: str
    keys: Mapping[str, str] | Sequence[str] = ()
    bucket: str
    bucket_source: str | None = None
    levels: Mapping[str, str]
    measures: Mapping[str, Measure]
    keep_empty: bool = False
    partition_unit: str | None = "month"
    checks: Mapping[str, str] = field(default_factory=dict)
    zone: str = "UTC"
    functions: Mapping[str, Callable[..., Any] | None] = field(
        default_factory=dict, compare=False
    )

    def __post_init__(self) -> None:
        if not isinstance(self.keys, Mapping):
            object.__setattr__(
                self, "keys", {expression: expression for expression in self.keys}
            )
        levels = {
            name: self._as_unit(bucket_rule)
            for name, bucket_rule in self.levels.items()
        }
        object.__setattr__(self, "levels", levels)
        if error := self._first_problem():
            raise InvalidDefinition(f"rollup {self.name!r}: {error}")

    def _as_unit(self, bucket_rule: str) -> str:
        """Normalize ``date_trunc('hour', <bucket>)`` to its unit, which ignores the session time zone."""
        units_by_expr = {
            f"date_trunc('{unit}',{self.bucket.lower()})": unit for unit in UNITS
        }
        return units_by_expr.get("".join(bucket_rule.lower().split()), bucket_rule)

    def _first_problem(self) -> str | None:
        if not self.levels:
            return "at least one level is needed"
        if not self.measures:
            return "at least one measure is needed"
        if not all(map(is_plain_name, [self.name, *self.levels])):
            return (
                "rollup and level names may hold only letters, digits and underscores"
            )
        if not are_valid_column_names([*self.keys, self.bucket, *self.measures]):
            return f"column names must differ from each other and {GRAIN_COLUMN!r} and not start with '_'"
        if self.partition_unit not in (None, *_PARTITION_UNITS):
            return (
                f"partition_unit must be None or one of {', '.join(_PARTITION_UNITS)}"
            )
        if self.is_calendar:
            for finer, coarser in pairwise(self.levels.values()):
                if not can_roll_up(finer, coarser):
                    return f"{finer} buckets do not nest in {coarser} buckets"
        return None

    @property
    def is_calendar(self) -> bool:
        """Whether every level is a calendar unit."""
        return all(bucket_rule in UNITS for bucket_rule in self.levels.values())

    @property
    def finest(self) -> str:
        """The finest level, into which source rows are ingested."""
        return next(iter(self.levels))

    @property
    def view_names(self) -> dict[str, str]:
        """The default name of each level's view: ``<rollup>_<level>``."""
        return {level: f"{self.name}_{level}" for level in self.levels}

    @property
    def key_columns(self) -> list[str]:
        """The key names, quoted for use in expressions."""
        return [quoted(name) for name in self.keys]

    @property
    def group_columns(self) -> list[str]:
        """The quoted columns that identify a group within one level."""
        return [*self.key_columns, quoted(self.bucket)]

    @cached_property
    def measure_inputs(self) -> dict[str, str]:
        """Mapping of each distinct measure expression to the column in which it is evaluated once."""
        expressions = dict.fromkeys(
            measure.expression for measure in self.measures.values()
        )
        return {
            expression: f"_input{index}" for index, expression in enumerate(expressions)
        }

    @cached_property
    def accumulators(self) -> list[Accumulator]:
        """All columns stored in totals and queues, excluding the grain and group columns."""
        accumulators = [
            accumulator
            for name, measure in self.measures.items()
            for accumulator in measure.accumulators(
                name, self.measure_inputs[measure.expression], self.keep_empty
            )
        ]
        if not self.keep_empty:
            accumulators.append(Accumulator(ROW_COUNT_COLUMN, f"sum({SIGN_COLUMN})"))
        return [*accumulators, Accumulator(DELTA_COUNT_COLUMN, "count(1)")]

    def may_use(self, column: str) -> bool:
        """Return whether any expression might reference a source column, by conservative text match."""
        expressions = [
            *self.keys.values(),
            self.bucket_source or self.bucket,
            *self.measure_inputs,
            *self.checks.values(),
        ]
        return "`" in column or any(
            "*" in sql or column.lower() in sql.lower() for sql in expressions
        )

    def bound(self, expression: str, spark: SparkSession) -> str:
        """Bind calls in ``expression`` to this rollup's UDFs, using unique names to avoid collisions."""
        functions = {
            name.lower(): function for name, function in self.functions.items()
        }

        def bind_call(match: re.Match) -> str:
            name = (match[1] or "").strip("`").lower()
            if name not in functions:
                return match[0]
            if functions[name] is None:
                raise LookupError(
                    f"rollup {self.name!r} was opened without its function {name!r}"
                )
            udf_name = f"stepwell_{id(functions[name]):x}"
            spark.udf.register(udf_name, functions[name])
            return udf_name

        return (
            _STRING_OR_CALL_PATTERN.sub(bind_call, expression)
            if functions
            else expression
        )

    def bound_checks(self, spark: SparkSession) -> dict[str, str]:
        """Return the checks with their UDF calls resolved by :meth:`bound`."""
        return {
            name: self.bound(condition, spark)
            for name, condition in self.checks.items()
        }

    def cut(self, level: str) -> str:
        """Return the SQL expression that truncates the bucket column to ``level``."""
        bucket_rule = self.levels[level]
        return (
            truncate_time(bucket_rule, quoted(self.bucket))
            if bucket_rule in UNITS
            else f"({bucket_rule})"
        )

    def cut_by(self, grain_sql: str) -> str:
        """Return :meth:`cut` for the level ``grain_sql`` evaluates to, in a type common to all levels."""
        return case_when(grain_sql, {level: self.cut(level) for level in self.levels})

    def unit(self, level: str) -> str:
        """Return the calendar unit of ``level``, for operations that require time-based levels."""
        if not self.is_calendar:
            raise ValueError(
                f"the levels of rollup {self.name!r} are not calendar units"
            )
        return self.levels[level]

    def in_order(self, levels: Sequence[str] = ()) -> list[str]:
        """Return the given levels sorted finest first, or all levels if none are given."""
        if unknown_levels := [level for level in levels if level not in self.levels]:
            raise ValueError(
                f"rollup {self.name!r} has no level {unknown_levels[0]!r}, only {', '.join(self.levels)}"
            )
        return [level for level in self.levels if not levels or level in levels]

    def up_to(self, level: str) -> list[str]:
        """Return ``level`` and all finer levels."""
        level_names = list(self.levels)
        return level_names[: level_names.index(level) + 1]

    def above(self, level: str) -> list[str]:
        """Return all levels coarser than ``level``."""
        return list(self.levels)[len(self.up_to(level)) :]

    def to_dict(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict that :meth:`from_dict` can load."""
        return {
            "name": self.name,
            "keys": dict(self.keys),
            "bucket": self.bucket,
            "bucket_source": self.bucket_source,
            "levels": dict(self.levels),
            "measures": {
                name: measure.to_dict() for name, measure in self.measures.items()
            },
            "keep_empty": self.keep_empty,
            "partition_unit": self.partition_unit,
            "checks": dict(self.checks),
            "zone": self.zone,
            "functions": dict.fromkeys(self.functions),
        }

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> RollupDefinition:
        """Deserialize a definition from a stored or hand-written JSON object."""
        try:
            measure_configs = config.get("measures", {})
            measures = {
                name: measure_from_dict(measure_config)
                for name, measure_config in measure_configs.items()
            }
            return cls(**{**config, "measures": measures})
        except (TypeError, ValueError) as error:
            raise InvalidDefinition(str(error)) from error

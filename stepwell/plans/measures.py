"""The measure types that a rollup supports.

A measure is stored in one or more accumulator columns. Accumulators merge associatively, which is
all that queues, flushes and coarser levels require. Retraction follows the counting method of Gupta,
Mumick and Subrahmanian, "Maintaining Views Incrementally" (SIGMOD 1993): each row carries a sign,
and a sum also counts its non-null inputs so that it can become null again.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from stepwell.functions.sqltext import quoted

SIGN_COLUMN = "_sign"
"""Column that is 1 for an added row and -1 for a retracted row."""


class Accumulator(NamedTuple):
    """A stored column, with its aggregate over signed rows and its merge function."""

    name: str
    aggregate: str
    merge_function: str = "sum"


def _signed_sum(name: str, input_column: str) -> Accumulator:
    return Accumulator(
        name, f"sum(if({SIGN_COLUMN} > 0, {input_column}, -{input_column}))"
    )


def _signed_count(name: str, input_column: str) -> Accumulator:
    return Accumulator(name, f"sum(if({input_column} IS NULL, 0, {SIGN_COLUMN}))")


def _value_count_column(name: str) -> str:
    return f"_{name}_values"


@dataclass(frozen=True)
class Measure(ABC):
    """An aggregate of ``expression``, a Spark SQL expression over the source columns."""

    expression: str

    @abstractmethod
    def accumulators(
        self, name: str, input_column: str, keep_empty: bool
    ) -> list[Accumulator]:
        """Return the accumulators to store; ``input_column`` holds the evaluated expression."""

    def result(self, name: str, keep_empty: bool) -> str:
        """Return the SQL expression that computes the final value from the accumulators."""
        return quoted(name)

    def to_dict(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict that :func:`measure_from_dict` can load."""
        return {"kind": type(self).__name__, **asdict(self)}


@dataclass(frozen=True)
class Count(Measure):
    """The number of rows, or of rows where ``expression`` is not null."""

    expression: str = "1"

    def accumulators(
        self, name: str, input_column: str, keep_empty: bool
    ) -> list[Accumulator]:
        return [_signed_count(name, input_column)]


@dataclass(frozen=True)
class Sum(Measure):
    """The sum of the non-null values. Integers and decimals are exact; prefer them to doubles."""

    def accumulators(
        self, name: str, input_column: str, keep_empty: bool
    ) -> list[Accumulator]:
        if keep_empty:
            return [_signed_sum(name, input_column)]
        return [
            _signed_sum(name, input_column),
            _signed_count(_value_count_column(name), input_column),
        ]

    def result(self, name: str, keep_empty: bool) -> str:
        if keep_empty:
            return quoted(name)
        return (
            f"CASE WHEN {quoted(_value_count_column(name))} > 0 THEN {quoted(name)} END"
        )


@dataclass(frozen=True)
class Average(Measure):
    """The mean of the non-null values. Every level averages source rows, not finer-level averages."""

    def accumulators(
        self, name: str, input_column: str, keep_empty: bool
    ) -> list[Accumulator]:
        return [
            _signed_sum(name, input_column),
            _signed_count(_value_count_column(name), input_column),
        ]

    def result(self, name: str, keep_empty: bool) -> str:
        count_column = quoted(_value_count_column(name))
        return f"CASE WHEN {count_column} > 0 THEN {quoted(name)} / {count_column} END"


@dataclass(frozen=True)
class Touches(Measure):
    """The number of added or retracted rows that match a condition; both increment the count."""

    expression: str = "true"

    def accumulators(
        self, name: str, input_column: str, keep_empty: bool
    ) -> list[Accumulator]:
        return [Accumulator(name, f"count_if({input_column})")]


@dataclass(frozen=True)
class DistinctEstimate(Measure):
    """The approximate number of distinct non-null values, stored as a HyperLogLog sketch.

    A sketch has at most ``2 ** precision`` registers and a standard error of about
    ``1.04 / sqrt(2 ** precision)``. Sketches do not support deletion, so retractions raise an error.
    """

    precision: int = 14

    def accumulators(
        self, name: str, input_column: str, keep_empty: bool
    ) -> list[Accumulator]:
        # Hash first to support every data type and to count empty strings, which sketches ignore.
        sketch_input_sql = f"""CASE
            WHEN {SIGN_COLUMN} < 0 THEN raise_error('a distinct estimate cannot retract rows')
            WHEN {input_column} IS NOT NULL THEN xxhash64({input_column})
        END"""
        return [
            Accumulator(
                name,
                f"hll_sketch_agg({sketch_input_sql}, {self.precision})",
                "hll_union_agg",
            )
        ]

    def result(self, name: str, keep_empty: bool) -> str:
        return f"hll_sketch_estimate({quoted(name)})"


_MEASURE_TYPES = {
    cls.__name__: cls for cls in (Count, Sum, Average, Touches, DistinctEstimate)
}


def measure_from_dict(config: dict[str, Any]) -> Measure:
    """Deserialize a measure from a dict such as ``{"kind": "Sum", "expression": ...}``."""
    kwargs = dict(config)
    kind = kwargs.pop("kind", None)
    if kind not in _MEASURE_TYPES:
        raise ValueError(
            f"unknown kind of measure {kind!r}; expected one of {', '.join(_MEASURE_TYPES)}"
        )
    return _MEASURE_TYPES[kind](**kwargs)

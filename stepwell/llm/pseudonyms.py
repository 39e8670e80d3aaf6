"""Keyed, format-preserving pseudonymisation of PII in pure Spark SQL.

Each validated value is encoded as mixed-radix symbols, which a Feistel network permutes
(Bellare, Rogaway and Spies, "The FFX Mode of Operation for Format-Preserving Encryption", 2010).
The radices cover exactly the valid values, so every result is valid without cycle walking. The
mapping is deterministic and one-to-one across all documents, and needs no lookup table or shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.sqltext import bind_variable, literal, literal_list
from stepwell.llm.pii_formats import (
    FORMATS,
    PiiFormat,
    extract_matches,
    replace_matches,
)

FEISTEL_ROUNDS = 10


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add the replacement count as ``n_replaced``.

    The default formats cover card, account, social security and phone numbers, IPv4 addresses,
    dates, the local parts of e-mail addresses, and secrets. Matches that fail validation, such as a
    number with a wrong check digit or the 30th of February, are left unchanged. A digest of ``key``
    appears in query plans and is as sensitive as the key itself.

    Null text stays null, with a count of 0. All rows, including duplicates, and all other columns
    are preserved, except that an existing ``n_replaced`` column is overwritten.
    """
    return _replace_pii(docs, key, formats, direction=1)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key.

    Three cases do not round-trip: dates without leading zeros, day-first dates with slashes whose
    pseudonym also parses month first, and non-ASCII letters in e-mail addresses.
    """
    return _replace_pii(docs, key, formats, direction=-1)


def feistel_sql(symbols: str, tweak: str, key: str, direction: int) -> str:
    """Return SQL that permutes the ``x`` values of ``symbols`` under ``key`` and ``tweak``.

    A ``direction`` of -1 inverts the permutation. The two halves are the symbols at even and odd
    indices. Each round adds a keyed hash of one half to every symbol of the other, modulo its radix.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    key_digest = literal(hashlib.sha256(key.encode()).hexdigest())
    in_active_half = "place % 2 = turn % 2"
    other_half = f"transform(state, (x, place) -> if({in_active_half}, -{symbols}[place].radix, x))"
    round_digest = f"sha2(concat_ws('|', {key_digest}, {tweak}, turn, array_join({other_half}, ',')), 384)"
    shift = "bigint(conv(left(sha2(concat(digest, place), 256), 15), 16, 10))"
    shifted_symbol = f"int(pmod(x + {direction} * {shift}, {symbols}[place].radix))"
    round_sql = bind_variable(
        "digest",
        round_digest,
        f"transform(state, (x, place) -> if({in_active_half}, {shifted_symbol}, x))",
    )
    rounds = tuple(range(FEISTEL_ROUNDS))[::direction]
    return f"aggregate(array{rounds}, {symbols}.x, (state, turn) -> {round_sql})"


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], direction: int
) -> DataFrame:
    combined_pattern = "|".join(fmt.pattern for fmt in formats)
    candidate_pattern = (
        rf"(?<![A-Za-z\d])(?:{combined_pattern})(?:(?![A-Za-z\d])|(?=T\d\d:))"
    )
    pseudonyms = f"transform(found, v -> {_pseudonym_sql(key, formats, direction)})"
    replaced_text = replace_matches(
        "text",
        candidate_pattern,
        "zip_with(pseudonyms, found, (new, old) -> coalesce(new, old))",
    )
    result_struct = (
        f"named_struct('text', if(size(found) > 0, {replaced_text}, text), "
        "'count', bigint(greatest(size(filter(pseudonyms, new -> new IS NOT NULL)), 0)))"
    )
    result_sql = bind_variable(
        "found",
        extract_matches("text", candidate_pattern),
        bind_variable("pseudonyms", pseudonyms, result_struct),
    )
    return docs.withColumn("n_replaced", F.expr(result_sql)).withColumns(
        {"text": F.col("n_replaced.text"), "n_replaced": F.col("n_replaced.count")}
    )


def _pseudonym_sql(key: str, formats: Sequence[PiiFormat], direction: int) -> str:
    """Return SQL for the pseudonym of ``v`` under its first valid format, or null if none is."""

    def dispatch_on_format(field: str) -> str:
        cases = (
            f"WHEN {index} THEN {getattr(fmt, field)}"
            for index, fmt in enumerate(formats)
        )
        return f"CASE form {' '.join(cases)} END"

    detection_cases = " ".join(
        f"WHEN if(v RLIKE {literal(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false) THEN {index}"
        for index, fmt in enumerate(formats)
    )
    kind = f"array({literal_list(fmt.kind for fmt in formats)})[form]"
    permuted = bind_variable(
        "symbols",
        dispatch_on_format("symbols"),
        feistel_sql("symbols", kind, key, direction),
    )
    rendered = bind_variable("xs", permuted, dispatch_on_format("render"))
    return bind_variable(
        "form", f"CASE {detection_cases} END", f"if(form IS NULL, NULL, {rendered})"
    )

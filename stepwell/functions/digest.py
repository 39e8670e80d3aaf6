"""Row hashing, for comparing wide rows without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence


def row_hash(values: Sequence[str]) -> str:
    """Return the 32-byte SHA-256 hash of a row of scalar values.

    Each value is length-prefixed, so two rows produce the same hash input only if their values are
    identical as strings. A null matches only another null.
    """
    string_exprs = [f"CAST({value} AS STRING)" for value in values]
    length_prefixed = [
        f"CAST(coalesce(octet_length({expr}), -1) AS STRING), {expr}"
        for expr in string_exprs
    ]
    return f"unhex(sha2(concat_ws(':', {', '.join(length_prefixed)}), 256))"

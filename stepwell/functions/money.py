"""Money as exact decimals, since adding and retracting doubles accumulates rounding error."""

from __future__ import annotations


def round_to_cents(amount: str) -> str:
    """Round a floating-point amount to two decimal places, with ties rounded away from zero.

    NaN and magnitudes of 10^15 or more, where a double lacks cent precision, become null.
    """
    return f"CASE WHEN abs({amount}) < 1e15 THEN CAST({amount} AS DECIMAL(18, 2)) END"

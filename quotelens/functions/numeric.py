"""Numeric SQL expressions that propagate nulls."""

from __future__ import annotations

import math


def double(value: float) -> str:
    """Format a double literal. Spark SQL would parse a bare ``0.3`` as a decimal."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def finite(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"IF(abs({value}) < {double(math.inf)}, {value}, NULL)"


def positive(value: str) -> str:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return f"IF({value} > 0 AND {value} < {double(math.inf)}, {value}, NULL)"


def clip(value: str, low: float, high: float | None = None) -> str:
    """Clip ``value`` to a range. Unlike ``greatest`` and ``least``, this propagates nulls."""
    upper_clause = (
        ""
        if high is None
        else f" WHEN {value} > {_numeric_literal(high)} THEN {_numeric_literal(high)}"
    )
    return f"CASE WHEN {value} < {_numeric_literal(low)} THEN {_numeric_literal(low)}{upper_clause} ELSE {value} END"


def excess(value: str, threshold: float) -> str:
    """Return the amount by which ``value`` exceeds ``threshold``, floored at zero."""
    return clip(f"{value} - {double(threshold)}", low=0)


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even as NumPy does: scale, round and scale back in double precision.

    Spark's ``round`` and ``bround`` operate on a double's decimal representation, so their results
    can differ from the figures that analysts compute in pandas.
    """
    scale = double(10**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def logistic(value: str) -> str:
    """Map log-odds to a probability."""
    return f"(1 / (1 + exp(-({value}))))"


def _numeric_literal(value: float) -> str:
    return str(value) if isinstance(value, int) else double(value)

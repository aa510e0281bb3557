"""DuckDB expression builders shared by the SQL queries."""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def clip(expr: str, low: float, high: float | None = None) -> str:
    """Return SQL that clips ``expr`` to the given bounds, preserving nulls."""
    capped = expr if high is None else f"least({expr}, {high})"
    return f"CASE WHEN ({expr}) IS NOT NULL THEN greatest({capped}, {low}) END"


def round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that scales ``expr`` as a double, rounds half to even and scales it back."""
    scaled = f"(({expr}) * 1e{decimals})"
    return f"""(CASE WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2)
        ELSE round({scaled}) END / 1e{decimals})"""


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = finite_or_null(f"TRY_CAST(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def median(expr: str) -> str:
    """Return a SQL aggregate for the median, computed as the mean of the two middle values."""
    return f"((quantile_disc({expr}, 0.5) - quantile_disc(-({expr}), 0.5)) / 2)"

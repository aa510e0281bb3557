"""Calendar expressions. A month is always represented by its first day."""

from quotelens.config import AnalysisWindow

YEAR_AND_MONTH = {"year": "bigint(year(date))", "month": "bigint(month(date))"}


def month_start(year: str = "year", month: str = "month") -> str:
    """Return the first day of the month, or null for an invalid month or a non-four-digit year."""
    return f"""IF({year} BETWEEN 1000 AND 9999 AND {month} BETWEEN 1 AND 12,
        make_date(try_cast({year} AS int), try_cast({month} AS int), 1), NULL)"""


def quarter_label(date_expr: str) -> str:
    """Format a date as a quarter label, such as ``2022Q2``."""
    return f"concat(string(year({date_expr})), 'Q', string(quarter({date_expr})))"


def months_in_window(window: AnalysisWindow) -> str:
    """Return an array of all months in the analysis window."""
    return f"sequence(DATE '{window.start}', DATE '{window.end}', INTERVAL 1 MONTH)"


def in_window(month: str, window: AnalysisWindow) -> str:
    """Check whether a month falls within the analysis window."""
    return f"({month} BETWEEN DATE '{window.start}' AND DATE '{window.end}')"

"""Resample downloaded market observations into gap-filled, rebased monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.config import AnalysisWindow
from quotelens.functions.calendar import YEAR_AND_MONTH, in_window, months_in_window
from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.parsing import parse_date, parse_double

SERIES_KEY = ["series_id", "feed"]

_PRECEDING_WINDOW = (
    "PARTITION BY series_id, feed ORDER BY step ROWS UNBOUNDED PRECEDING"
)
_FOLLOWING_WINDOW = (
    "PARTITION BY series_id, feed ORDER BY step DESC ROWS UNBOUNDED PRECEDING"
)


def parse_observations(raw_observations: DataFrame) -> DataFrame:
    """Parse downloaded rows into typed columns, dropping those without a valid date and value."""
    return raw_observations.selectExpr(
        *SERIES_KEY,
        f"{parse_date('obs_date')} AS date",
        f"{parse_double('obs_value')} AS value",
    ).filter("date IS NOT NULL AND value IS NOT NULL")


def monthly_means(
    observations: DataFrame, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Compute the observation count and mean per series, feed and month.

    Observations outside the window are grouped into one row with a null date. That row records
    that the feed returned data, but never contributes a value to the series.
    """
    month = "trunc(date, 'month')"
    with_month = with_derived_columns(
        observations, date=f"IF({in_window(month, window)}, {month}, NULL)"
    )
    return aggregate(
        with_month, [*SERIES_KEY, "date"], n_observations="count(*)", value="avg(value)"
    )


def complete_series(
    means: DataFrame, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Expand ``monthly_means`` to every month of the window, interpolate gaps and rebase to 100."""
    rebased = _rebase(_interpolate(_expand_to_all_months(means, window)))
    return with_derived_columns(rebased, **YEAR_AND_MONTH).select(
        *SERIES_KEY, "date", "year", "month", "n_observations", "value", "rebased"
    )


def _expand_to_all_months(means: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Return one row per series and month of the window.

    A series has at most one mean per month, so the collected map is bounded by the window length.
    """
    entry = "IF(date IS NULL, NULL, struct(date, struct(n_observations, value)))"
    by_series = aggregate(
        means, SERIES_KEY, means=f"map_from_entries(collect_list({entry}))"
    )
    months = by_series.selectExpr(
        "*", f"posexplode({months_in_window(window)}) AS (step, date)"
    )
    return with_derived_columns(
        months,
        n_observations="coalesce(means[date].n_observations, 0)",
        value="means[date].value",
    ).drop("means")


def _interpolate(months: DataFrame) -> DataFrame:
    """Interpolate interior gaps linearly by month; fill gaps at either end with the nearest value."""
    observed = with_derived_columns(
        months, observed="IF(value IS NULL, NULL, struct(step, value))"
    )
    with_neighbours = with_derived_columns(
        observed,
        later=f"last(observed, true) OVER ({_FOLLOWING_WINDOW})",
        earlier=f"last(observed, true) OVER ({_PRECEDING_WINDOW})",
    )
    slope = "try_divide(later.value - earlier.value, later.step - earlier.step)"
    interpolated = f"earlier.value + {slope} * (step - earlier.step)"
    return with_derived_columns(
        with_neighbours,
        value=f"coalesce(value, {interpolated}, earlier.value, later.value)",
    )


def _rebase(months: DataFrame) -> DataFrame:
    return with_derived_columns(
        months,
        rebased=f"try_divide(value, first(value) OVER ({_PRECEDING_WINDOW})) * 100",
    )

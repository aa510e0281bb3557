"""Feature columns derived from cleaned quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelens.functions.calendar import month_start, quarter_label
from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import round_half_even
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.operators.quantiles import exact_quantiles
from quotelens.session import materialize

# The buyer's home region and its eurozone sourcing countries.
HOME_REGION = "Europe"
EURO_COUNTRIES = ("Germany", "Italy", "Spain")


def with_calendar(quotes: DataFrame) -> DataFrame:
    """Add ``date`` (the month start) and ``quarter``. Both are null for an invalid month."""
    return with_derived_columns(
        with_derived_columns(quotes, date=month_start()), quarter=quarter_label("date")
    )


def with_order_value(quotes: DataFrame) -> DataFrame:
    """Add total order value, log order volume and landed unit cost (including freight)."""
    return with_derived_columns(
        quotes,
        total_order_value=round_half_even("unit_price * order_volume", 2),
        log_order_volume=round_half_even("log1p(order_volume)", 4),
        landed_unit_cost=round_half_even(
            "unit_price + logistics_cost / order_volume", 2
        ),
    )


def with_geography(
    quotes: DataFrame,
    home_region: str = HOME_REGION,
    euro_countries: Sequence[str] = EURO_COUNTRIES,
) -> DataFrame:
    """Add ``is_eur_zone`` and ``is_overseas``. An unknown region counts as overseas."""
    is_home_region = col("region").eqNullSafe(home_region)
    uses_euro = col("country").isin(*euro_countries).eqNullSafe(True)
    return quotes.withColumns(
        {"is_eur_zone": is_home_region & uses_euro, "is_overseas": ~is_home_region}
    )


def compute_component_medians(quotes: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` of each component across all months."""
    return exact_quantiles(quotes, ["component_type"], "unit_price", median_price=0.5)


def approx_component_medians(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``compute_component_medians`` in one pass, with rank error <= 1 / accuracy.

    The sketch depends on merge order, so the result is materialized to keep reads consistent.
    """
    median_expr = f"approx_percentile(unit_price, 0.5, {accuracy})"
    return materialize(
        aggregate(quotes, ["component_type"], median_price=median_expr), "medians"
    )


def with_price_ratio(quotes: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``median_price`` and the price-to-median ratio, which is comparable across components."""
    joined = quotes.join(
        materialize_and_broadcast_if_small(medians), "component_type", "left"
    )
    return with_derived_columns(
        joined, price_ratio_vs_median=round_half_even("unit_price / median_price", 4)
    )


def with_features(quotes: DataFrame, medians: DataFrame) -> DataFrame:
    """Add all derived columns."""
    return with_price_ratio(
        with_geography(with_order_value(with_calendar(quotes))), medians
    )

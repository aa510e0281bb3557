"""Should-cost model: the catalogue price times eight market, order and supplier factors.

Expects quotes from ``enrichment.enrich`` whose indices and volume are positive or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    from_json,
    inline_outer,
    lit,
    struct,
    to_json,
)

from quotelens.config import OVERPRICE_THRESHOLD, AnalysisWindow, CostModel
from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import clip, double, round_half_even
from quotelens.functions.statistics import error_metrics
from quotelens.operators.cleaning import PRICE_FLOOR
from quotelens.schemas import INDEX_COLUMNS

# Master data tables required by the should-cost formula.
COST_TABLES = (
    "component_catalog",
    "country_reference",
    "contract_terms",
    "supplier_register",
    "supplier_archetypes",
)

# Prevents floating-point error from flagging a price that is exactly at the threshold.
_PRICE_TOLERANCE = 1e-6


def market_factors(model: CostModel = CostModel()) -> dict[str, str]:
    """Return SQL for the market-driven price multipliers. Each is 1 when its index is 100."""
    fx_beta = f"IF(currency = 'EUR', {double(model.fx_beta_eur)}, {double(model.fx_beta_foreign)})"
    return {
        "material_factor": "1 + material_beta * (raw_material_index / 100 - 1)",
        "energy_factor": "1 + energy_beta * (energy_cost_index / 100 - 1)",
        "fx_factor": f"1 + {fx_beta} * (try_divide(100, exchange_rate_index) - 1)",
    }


def price_factors(model: CostModel = CostModel()) -> dict[str, str]:
    """Return SQL for all eight price multipliers, in report order."""
    market = market_factors(model)
    relative_volume = f"order_volume / {double(model.standard_volume)}"
    relative_distance = (
        f"(distance_to_germany_km / {double(model.standard_distance_km)})"
    )
    return {
        "material_factor": market["material_factor"],
        "energy_factor": market["energy_factor"],
        "capacity_factor": "1 + capacity_beta * (supplier_capacity_utilization - 0.8D) / 0.2D",
        "fx_factor": market["fx_factor"],
        "scale_factor": f"pow({relative_volume}, {double(-model.scale_elasticity)})",
        "landed_factor": f"1 + {double(model.landed_beta)} * {relative_distance}",
        "contract_factor": "contract_price_mult",
        "archetype_factor": "archetype_price_mult * (1 + price_offset)",
    }


def with_should_cost(quotes: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Add the eight factors, ``expected_price`` and ``price_gap``; null inputs propagate."""
    factors = price_factors(model)
    combined_factor = clip(" * ".join(factors), low=model.lowest_factor)
    with_factors = with_derived_columns(quotes, **factors)
    priced = with_derived_columns(
        with_factors,
        expected_price=round_half_even(f"base_price * {combined_factor}", 2),
    )
    return with_derived_columns(priced, price_gap="unit_price - expected_price")


def find_overpriced_quotes(
    quotes: DataFrame, threshold: float = OVERPRICE_THRESHOLD
) -> DataFrame:
    """Return quotes more than ``threshold`` above ``expected_price``, with their excess cost."""
    price_limit = f"expected_price * {double(1 + threshold)}"
    return with_derived_columns(
        quotes.filter(f"unit_price - {price_limit} > {double(_PRICE_TOLERANCE)}"),
        excess_pct="100 * (try_divide(unit_price, expected_price) - 1)",
        excess_value="(unit_price - expected_price) * order_volume",
    )


def evaluate_formula_accuracy(quotes: DataFrame) -> DataFrame:
    """Compute error metrics for ``expected_price`` per component and contract type.

    Prices clipped to the floor are excluded because they are not real prices.
    """
    comparable = quotes.filter(
        f"expected_price IS NOT NULL AND unit_price > {double(PRICE_FLOOR)}"
    )
    return aggregate(
        comparable,
        ["component_type", "contract_type"],
        n_quotes="count(*)",
        **error_metrics("unit_price", "expected_price"),
    )


def attribute_spend(quotes: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Compute the spend attributable to each index's deviation from 100, per component and quarter."""

    def effect_sql(factor: str) -> str:
        return f"sum(total_order_value * (1 - 1 / ({factor})))"

    return aggregate(
        _with_market_factors(quotes, model),
        ["component_type", "quarter"],
        n_quotes="count(*)",
        spend="sum(total_order_value)",
        material_effect=effect_sql("material_factor"),
        energy_effect=effect_sql("energy_factor"),
        fx_effect=effect_sql("fx_factor"),
        market_effect=effect_sql("market_factor"),
    )


def compute_spend_bridge(
    quotes: DataFrame,
    window: AnalysisWindow = AnalysisWindow(),
    model: CostModel = CostModel(),
) -> DataFrame:
    """Decompose the year-over-year change in spend per supplier and component.

    Covers each year of the window after the first. The change splits into a volume effect at the
    previous year's price, a market-driven price effect and an unexplained residual. For new or
    lost business, the entire change is attributed to volume.
    """
    year_filter = f"year BETWEEN {window.start.year} AND {window.end.year}"
    valid_quotes = quotes.filter(
        f"unit_price > {double(PRICE_FLOOR)} AND {year_filter}"
    )
    keys = ["supplier_id", "component_type", "year"]
    volume = "sum(double(order_volume))"
    totals = f"""struct({volume} AS volume, sum(total_order_value) AS spend,
        sum(total_order_value) / {volume} AS price,
        sum(order_volume * market_factor) / {volume} AS market)"""
    yearly = aggregate(_with_market_factors(valid_quotes, model), keys, totals=totals)
    stacked = yearly.selectExpr(
        *keys[:2],
        "totals",
        "stack(2, year, true, year + 1, false) AS (year, is_current)",
    )
    year_pairs = aggregate(
        stacked.filter(f"{year_filter} AND year > {window.start.year}"),
        keys,
        old="max(IF(is_current, NULL, totals))",
        new="max(IF(is_current, totals, NULL))",
    )
    market_ratio = "new.market / old.market"
    return year_pairs.selectExpr(
        *keys,
        "IF(old IS NULL, 'new', IF(new IS NULL, 'lost', 'continued')) AS status",
        "coalesce(old.spend, 0) AS previous_spend",
        "coalesce(new.spend, 0) AS spend",
        "coalesce((new.volume - old.volume) * old.price, new.spend, -old.spend) AS volume_effect",
        f"coalesce(new.volume * old.price * ({market_ratio} - 1), 0) AS market_effect",
        f"coalesce(new.volume * (new.price - old.price * {market_ratio}), 0) AS unexplained_effect",
    )


def stress_test_spend(
    quotes: DataFrame,
    market: DataFrame,
    quantile: float = 0.95,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Reprice spend per supplier and component at the indices of each analysis window month.

    Returns the lowest total, the total at ``quantile``, and the highest with its earliest month.
    Months without three positive indices are excluded. Spend is first normalized to index 100 and
    summed per currency, so only those subtotals, not the individual quotes, are exploded by month.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("The quantile must lie between 0 and 1")
    keys = ["supplier_id", "component_type"]
    totals = {"n_quotes": "sum(n_quotes)", "spend": "sum(spend)"}
    baseline = aggregate(
        _with_market_factors(quotes, model),
        [*keys, "material_beta", "energy_beta", "currency"],
        n_quotes="count(*)",
        spend="sum(total_order_value)",
        value="sum(total_order_value / market_factor)",
    )
    valid_months = market.filter(" AND ".join(f"{name} > 0" for name in INDEX_COLUMNS))
    months = valid_months.select(
        collect_list(struct("date", *INDEX_COLUMNS)).alias("months")
    )
    months_literal = from_json(
        lit(months.select(to_json("months")).first()[0]), months.dtypes[0][1]
    )
    exploded = baseline.repartition(*keys).select("*", inline_outer(months_literal))
    repriced_value = " * ".join(
        ["value", *(f"({factor})" for factor in market_factors(model).values())]
    )
    return aggregate(
        aggregate(exploded, [*keys, "date"], **totals, total=f"sum({repriced_value})"),
        keys,
        **{name: f"max({name})" for name in totals},
        best_spend="min(total)",
        stressed_spend=f"percentile(total, {double(quantile)})",
        worst_spend="max(total)",
        worst_date="min(struct(-total, date)).date",
    )


def _with_market_factors(quotes: DataFrame, model: CostModel) -> DataFrame:
    """Add the three market factors and their product.

    Keeps only quotes with a quarter, an order value and three positive factors.
    """
    factors = market_factors(model)
    dated_quotes = quotes.filter(
        "quarter IS NOT NULL AND total_order_value IS NOT NULL"
    )
    valid_quotes = with_derived_columns(dated_quotes, **factors).filter(
        " AND ".join(f"{name} > 0" for name in factors)
    )
    return with_derived_columns(valid_quotes, market_factor=" * ".join(factors))

"""Benchmarks for the non-price metrics of a quote.

Each function takes quotes from ``enrichment.enrich`` whose numeric values are finite or null. It
adds the expected value for the supplier and order, and the gap (observed minus expected). Null
inputs produce null outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.config import CostModel
from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import (
    clip,
    double,
    excess,
    logistic,
    positive,
    round_half_even,
)
from quotelens.operators.should_cost import with_should_cost

GAP_COLUMNS = [
    "price_gap",
    "logistics_gap",
    "lead_gap_days",
    "on_time_gap",
    "defect_gap",
    "warranty_gap",
    "risk_gap",
    "sustainability_gap",
]

_EXCESS_LEAD_DAYS = excess("lead_time_days", 30)


def _excess_utilization_sql(threshold: float) -> str:
    return excess("supplier_capacity_utilization", threshold)


def with_logistics(quotes: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Add expected logistics cost from distance, weight, energy prices and square root of volume."""
    cost = f"""distance_to_germany_km * {double(model.freight_rate)} * weight_factor
        * ({positive("energy_cost_index")} / 100) * sqrt({positive("order_volume")})"""
    expected = with_derived_columns(
        quotes, expected_logistics_cost=round_half_even(cost, 2)
    )
    return with_derived_columns(
        expected, logistics_gap="logistics_cost - expected_logistics_cost"
    )


def with_volume_and_capacity(quotes: DataFrame) -> DataFrame:
    """Add the planned order volume for the contract and the supplier's seasonal utilization."""
    volume = clip("rint(base_volume * volume_mult)", low=10)
    utilization = clip("base_capacity + 0.04D * sin(2 * pi() * month / 12)", 0.55, 0.99)
    planned = with_derived_columns(
        quotes,
        planned_volume=f"try_cast({volume} AS bigint)",
        planned_utilization=f"IF(month BETWEEN 1 AND 12, {round_half_even(utilization, 3)}, NULL)",
    )
    return with_derived_columns(
        planned,
        volume_gap="try_subtract(order_volume, planned_volume)",
        utilization_gap="supplier_capacity_utilization - planned_utilization",
    )


def with_lead_time(quotes: DataFrame) -> DataFrame:
    """Add the expected lead time, which rises with distance and steeply near full capacity."""
    days = f"6 + distance_to_germany_km / 350 + lead_adj + 60 * {_excess_utilization_sql(0.88)}"
    expected = with_derived_columns(
        quotes, expected_lead_days=f"bigint(rint({clip(days, 3, 120)}))"
    )
    return with_derived_columns(
        expected, lead_gap_days="try_subtract(lead_time_days, expected_lead_days)"
    )


def with_delivery(quotes: DataFrame) -> DataFrame:
    """Add the expected on-time rate, which falls with high utilization and long lead times."""
    rate = f"""otd + 0.01D * quality_offset
        - 0.25D * {_excess_utilization_sql(0.9)} - 0.0009D * {_EXCESS_LEAD_DAYS}"""
    expected = with_derived_columns(
        quotes, expected_on_time_rate=round_half_even(clip(rate, 0.55, 0.999), 4)
    )
    return with_derived_columns(
        expected, on_time_gap="on_time_delivery_rate - expected_on_time_rate"
    )


def with_quality(quotes: DataFrame) -> DataFrame:
    """Add the expected defect and warranty claim rates.

    Defects rise at high utilization, and a fixed share of them results in a warranty claim.
    """
    defect_rate = f"defect * (1 + 0.8D * {_excess_utilization_sql(0.88)}) * (1 - 0.08D * quality_offset)"
    claim_rate = "0.55D * expected_defect_rate"
    expected = with_derived_columns(
        quotes, expected_defect_rate=round_half_even(clip(defect_rate, 0.0005, 0.15), 4)
    )
    expected = with_derived_columns(
        expected,
        expected_warranty_rate=round_half_even(clip(claim_rate, 0.0002, 0.12), 4),
    )
    return with_derived_columns(
        expected,
        defect_gap="defect_rate - expected_defect_rate",
        warranty_gap="warranty_claim_rate - expected_warranty_rate",
    )


def with_risk(quotes: DataFrame) -> DataFrame:
    """Add the expected risk score: country risk, raised by long lead times and high utilization."""
    score = f"""country_risk_score + risk_adj
        + 0.15D * {_EXCESS_LEAD_DAYS} + 12 * {_excess_utilization_sql(0.92)} / 0.08D"""
    expected = with_derived_columns(
        quotes, expected_risk_score=round_half_even(clip(score, 1, 99), 1)
    )
    return with_derived_columns(
        expected, risk_gap="risk_score_external - expected_risk_score"
    )


def with_sustainability(quotes: DataFrame) -> DataFrame:
    """Add the expected sustainability score from supplier archetype, region and quality offset."""
    score = clip("sustain + region_prior + 3 * quality_offset", 10, 99)
    expected = with_derived_columns(
        quotes, expected_sustainability_score=round_half_even(score, 1)
    )
    gap = "sustainability_score - expected_sustainability_score"
    return with_derived_columns(expected, sustainability_gap=gap)


def with_award_probability(quotes: DataFrame) -> DataFrame:
    """Add the award probability, which favours low prices, on-time delivery and low defect rates.

    Requires the component's ``median_price``.
    """
    log_odds = """1.8D * (1 - price_ratio) + 3 * (on_time_delivery_rate - 0.9D)
        - 25 * (defect_rate - 0.02D) - 0.4D"""
    with_price_ratio = with_derived_columns(
        quotes, price_ratio="unit_price / median_price"
    )
    expected = with_derived_columns(
        with_price_ratio, award_probability=logistic(log_odds)
    )
    return with_derived_columns(expected, award_gap="final_awarded - award_probability")


def compute_supplier_gaps(
    quotes: DataFrame, model: CostModel = CostModel()
) -> DataFrame:
    """Return one row per supplier id with its mean gap to every benchmark."""
    benchmarked = (
        quotes.transform(with_should_cost, model)
        .transform(with_logistics, model)
        .transform(with_lead_time)
        .transform(with_delivery)
        .transform(with_quality)
        .transform(with_risk)
        .transform(with_sustainability)
    )
    mean_exprs = {f"avg_{gap}": f"avg({gap})" for gap in GAP_COLUMNS}
    return aggregate(benchmarked, ["supplier_id"], n_quotes="count(*)", **mean_exprs)

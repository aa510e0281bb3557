"""The supplier scorecard: measures, five relative scores, one weighted score, and a decision.

Suppliers are keyed by id, name and country. Each is scored against a peer group: all suppliers by
default, or those with the same values in the ``pool`` columns, such as the year or the component.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from quotelens.config import ScoreWeights
from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import double, round_half_even
from quotelens.operators.joins import with_group_aggregates
from quotelens.schemas import SCORECARD
from quotelens.session import materialize

SUPPLIER_KEY = ["supplier_id", "supplier_name", "country"]
DECISION_COLUMNS = ["final_supplier_score", "supplier_category", "recommended_action"]

STRATEGIC_PARTNER = "Strategic Partner"
RELIABLE_BUT_EXPENSIVE = "Reliable but Expensive"
COST_EFFICIENT = "Cost Efficient"
HIGH_RISK = "High Risk"
NEEDS_IMPROVEMENT = "Needs Improvement"

PRIORITIZE = "Prioritize for long-term contract"
DEVELOP = "Develop as strategic partner"
RENEGOTIATE = "Renegotiate price"
BACKUP = "Keep as backup supplier"
MONITOR = "Monitor quality risk"
REDUCE = "Reduce dependency"

# Supplier categories in report order.
CATEGORIES = [
    STRATEGIC_PARTNER,
    RELIABLE_BUT_EXPENSIVE,
    COST_EFFICIENT,
    HIGH_RISK,
    NEEDS_IMPROVEMENT,
]

COST = "cost_competitiveness_score"
DELIVERY = "delivery_reliability_score"
QUALITY = "quality_performance_score"
RISK = "risk_exposure_score"
SUSTAINABILITY = "sustainability_score_norm"


@dataclass(frozen=True)
class ScoreDimension:
    """One of the five score dimensions. 100 is always best, so a high risk score means low risk."""

    score: str
    weight: str
    measure: str
    higher_is_better: bool


DIMENSIONS = (
    ScoreDimension(COST, "cost_competitiveness", "avg_price_ratio", False),
    ScoreDimension(DELIVERY, "delivery_reliability", "avg_on_time_delivery_rate", True),
    ScoreDimension(
        QUALITY,
        "quality_performance",
        "avg_defect_rate + 0.5D * avg_warranty_claim_rate",
        False,
    ),
    ScoreDimension(RISK, "risk_exposure", "avg_risk_score_external", False),
    ScoreDimension(SUSTAINABILITY, "sustainability", "avg_sustainability_score", True),
)
SCORE_COLUMNS = [dimension.score for dimension in DIMENSIONS]

# Maps each supplier-level mean to its source column in the quotes.
_MEAN_MEASURES = {
    "avg_unit_price": "unit_price",
    "avg_price_ratio": "price_ratio_vs_median",
    "avg_lead_time_days": "lead_time_days",
    "avg_on_time_delivery_rate": "on_time_delivery_rate",
    "avg_defect_rate": "defect_rate",
    "avg_warranty_claim_rate": "warranty_claim_rate",
    "avg_risk_score_external": "risk_score_external",
    "avg_sustainability_score": "sustainability_score",
}

SUMMED_MEASURES = (*_MEAN_MEASURES.values(), "final_awarded", "total_order_value")

_IS_PREMIUM = f"(({DELIVERY} >= 62 AND {QUALITY} >= 62) IS TRUE)"

# The sourcing policy as (category, condition, action) rules. The first matching rule applies,
# and a comparison with a null score is never true.
_DECISION_RULES = (
    (
        HIGH_RISK,
        f"({RISK} < 40 AND NOT {_IS_PREMIUM}) OR ({QUALITY} < 38 AND {RISK} < 58)",
        f"'{REDUCE}'",
    ),
    (
        STRATEGIC_PARTNER,
        f"""final_supplier_score >= 72
            AND {COST} >= 50 AND {DELIVERY} >= 50 AND {QUALITY} >= 50 AND {RISK} >= 50""",
        f"'{PRIORITIZE}'",
    ),
    (
        RELIABLE_BUT_EXPENSIVE,
        f"{_IS_PREMIUM} AND {COST} < 55",
        f"IF({RISK} < 45, '{REDUCE}', '{RENEGOTIATE}')",
    ),
    (
        COST_EFFICIENT,
        f"{COST} >= 58 AND {RISK} >= 45",
        f"IF({QUALITY} >= 50, '{DEVELOP}', '{MONITOR}')",
    ),
    (
        NEEDS_IMPROVEMENT,
        "true",
        f"IF({QUALITY} < 50, '{MONITOR}', '{BACKUP}')",
    ),
)

# Decimal places per measure in the human-readable export.
_DISPLAY_DECIMALS = {
    "avg_unit_price": 0,
    "total_spend": 0,
    "avg_lead_time_days": 1,
    "avg_risk_score_external": 1,
    "avg_sustainability_score": 1,
    "avg_on_time_delivery_rate": 4,
    "avg_defect_rate": 4,
    "avg_warranty_claim_rate": 4,
    "avg_price_ratio": 4,
    "awarded_rate": 4,
}


def aggregate_by_supplier(quotes: DataFrame, pool: Sequence[str] = ()) -> DataFrame:
    """Aggregate processed quotes that have a supplier name into one row of measures per supplier.

    Summing per category first keeps the pass over the quotes in Spark's fast fixed-width
    aggregation; the list of categories is then built from the far fewer subtotals.
    """
    named_quotes = quotes.filter("supplier_name IS NOT NULL")
    keys = [*pool, *SUPPLIER_KEY, "component_category"]
    return aggregate_supplier_subtotals(
        aggregate(named_quotes, keys, **subtotal_aggregates(SUMMED_MEASURES)), pool
    )


def subtotal_aggregates(measures: Sequence[str], weight: str = "1") -> dict[str, str]:
    """Build additive sum and count expressions.

    Each quote counts ``weight`` times; a negative weight retracts it.
    """
    return {
        **{f"sum_{name}": f"sum({weight} * double({name}))" for name in measures},
        **{f"n_{name}": f"sum(IF({name} IS NULL, 0, {weight}))" for name in measures},
        "n_ids": f"sum(IF(quote_id IS NULL, 0, {weight}))",
    }


def aggregate_supplier_subtotals(
    subtotals: DataFrame, pool: Sequence[str] = ()
) -> DataFrame:
    """Combine per-category ``subtotal_aggregates`` into one row of measures per supplier."""

    def mean_sql(name: str) -> str:
        return f"try_divide(sum(sum_{name}), sum(n_{name}))"

    return aggregate(
        subtotals,
        [*pool, *SUPPLIER_KEY],
        component_categories_served="concat_ws('; ', sort_array(collect_list(component_category)))",
        **{alias: mean_sql(name) for alias, name in _MEAN_MEASURES.items()},
        n_quotes="sum(n_ids)",
        awarded_rate=mean_sql("final_awarded"),
        total_spend="IF(sum(n_total_order_value) > 0, sum(sum_total_order_value), 0)",
    )


def with_dimension_scores(rollup: DataFrame, pool: Sequence[str] = ()) -> DataFrame:
    """Min-max scale each measure within its pool from 0 (worst) to 100 (best), or 50 if constant.

    The rollup is materialized first: floating-point sums can vary when recomputed, which could
    put a mean outside its bounds.
    """
    bounds, scores = {}, {}
    for dimension in DIMENSIONS:
        low = f"_low_{dimension.weight}"
        high = f"_high_{dimension.weight}"
        bounds[low] = f"min({dimension.measure})"
        bounds[high] = f"max({dimension.measure})"
        scaled = f"try_divide({dimension.measure} - {low}, {high} - {low}) * 100"
        score = scaled if dimension.higher_is_better else f"100 - {scaled}"
        scores[dimension.score] = (
            f"IF({high} - {low} <= 1e-8 + 1e-5 * abs({low}), 50, {score})"
        )
    with_bounds = with_group_aggregates(materialize(rollup, "rollup"), pool, **bounds)
    return with_derived_columns(with_bounds, **scores).drop(*bounds)


def weighted_score(weights: Mapping[str, str]) -> str:
    """Build SQL for the final score from weight expressions; it is null if any score is null."""
    terms = [
        f"{weights[dimension.weight]} * {dimension.score}" for dimension in DIMENSIONS
    ]
    return round_half_even(" + ".join(terms), 1)


def with_decisions(scores: DataFrame) -> DataFrame:
    """Add category and action from the unrounded dimension scores and the final score."""
    category_cases = " ".join(
        f"WHEN {condition} THEN '{category}'"
        for category, condition, _ in _DECISION_RULES
    )
    action_cases = " ".join(
        f"WHEN {condition} THEN {action}" for _, condition, action in _DECISION_RULES
    )
    return with_derived_columns(
        scores,
        supplier_category=f"CASE {category_cases} END",
        recommended_action=f"CASE {action_cases} END",
    )


def assess_suppliers(
    quotes: DataFrame, weights: ScoreWeights = ScoreWeights(), pool: Sequence[str] = ()
) -> DataFrame:
    """Compute measures, unrounded scores, the final score and the decision from processed quotes."""
    return assess_rollup(aggregate_by_supplier(quotes, pool), weights, pool)


def assess_rollup(
    rollup: DataFrame, weights: ScoreWeights = ScoreWeights(), pool: Sequence[str] = ()
) -> DataFrame:
    """Add dimension scores, the final score and the decision to aggregated supplier measures."""
    scores = with_dimension_scores(rollup, pool)
    final_score = weighted_score(
        {name: double(weight) for name, weight in asdict(weights).items()}
    )
    return with_decisions(
        with_derived_columns(scores, final_supplier_score=final_score)
    )


def build_scorecard(
    quotes: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Build the published scorecard, rounding dimension scores only after decisions are made."""
    assessed = assess_suppliers(quotes, weights)
    rounded = with_derived_columns(
        assessed, **{score: round_half_even(score, 1) for score in SCORE_COLUMNS}
    )
    return rounded.selectExpr(*SCORECARD.names)


def format_for_display(scorecard: DataFrame) -> DataFrame:
    """Round the measures for display and sort by final score, highest first."""
    rounded_columns = {
        name: round_half_even(name, decimals)
        for name, decimals in _DISPLAY_DECIMALS.items()
    }
    return with_derived_columns(scorecard, **rounded_columns).orderBy(
        desc("final_supplier_score"), *SUPPLIER_KEY
    )

"""Reports on the supplier base. Most of them read the published scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import round_half_even
from quotelens.operators.joins import broadcast_if_small, with_group_aggregates
from quotelens.operators.ordering import top_n_per_group
from quotelens.operators.quantiles import exact_quantiles
from quotelens.operators.scorecard import (
    CATEGORIES,
    COST,
    COST_EFFICIENT,
    DECISION_COLUMNS,
    DELIVERY,
    HIGH_RISK,
    NEEDS_IMPROVEMENT,
    QUALITY,
    RELIABLE_BUT_EXPENSIVE,
    RENEGOTIATE,
    RISK,
    STRATEGIC_PARTNER,
    SUPPLIER_KEY,
    SUSTAINABILITY,
)

# The category that each registered archetype should end up in. "Balanced" has none.
EXPECTED_CATEGORY = {
    "Strategic Partner": STRATEGIC_PARTNER,
    "Cost Efficient": COST_EFFICIENT,
    "Reliable but Expensive": RELIABLE_BUT_EXPENSIVE,
    "High Risk": HIGH_RISK,
    "Underperformer": NEEDS_IMPROVEMENT,
}

_KPI_COLUMNS = [
    "on_time_delivery_rate",
    "defect_rate",
    "lead_time_days",
    "risk_score_external",
]


def compute_operating_kpis(quotes: DataFrame) -> DataFrame:
    """Mean punctuality, defects, lead time and risk per supplier id and country."""
    means = {f"avg_{name}": f"avg({name})" for name in _KPI_COLUMNS}
    return aggregate(quotes, ["supplier_id", "country"], n_quotes="count(*)", **means)


def risk_by_region(quotes: DataFrame) -> DataFrame:
    """Number of quotes and their mean external risk per region."""
    return aggregate(
        quotes.filter("region IS NOT NULL"),
        ["region"],
        n_quotes="count(*)",
        avg_risk=round_half_even("avg(risk_score_external)", 1),
    )


def count_decisions(scorecard: DataFrame) -> DataFrame:
    """Suppliers per category and per action."""
    labels = scorecard.selectExpr(
        "stack(2, 'category', supplier_category, 'action', recommended_action) AS (kind, label)"
    )
    return aggregate(labels, ["kind", "label"], n_suppliers="count(*)")


def profile_categories(scorecard: DataFrame) -> DataFrame:
    """The mean of the five scores in each category that occurs, numbered for display."""
    profile = aggregate(
        scorecard,
        ["supplier_category"],
        avg_cost=f"avg({COST})",
        avg_delivery=f"avg({DELIVERY})",
        avg_quality=f"avg({QUALITY})",
        avg_risk=f"avg({RISK})",
        avg_sustainability=f"avg({SUSTAINABILITY})",
    )
    listed = ", ".join(f"'{category}'" for category in CATEGORIES)
    place = f"row_number() OVER (ORDER BY array_position(array({listed}), supplier_category))"
    return profile.selectExpr(
        "supplier_category",
        f"bigint({place}) AS display_order",
        "* EXCEPT (supplier_category)",
    )


def compute_spend_shares(scorecard: DataFrame, by: str) -> DataFrame:
    """Suppliers, mean score, spend and share of all spend per value of a scorecard column."""
    groups = aggregate(
        scorecard,
        [by],
        n_suppliers="count(*)",
        avg_final_score="avg(final_supplier_score)",
        total_spend="sum(total_spend)",
    )
    all_spend = scorecard.selectExpr("sum(total_spend)").scalar()
    return groups.withColumn("spend_share", try_divide("total_spend", all_spend))


def categories_by_archetype(scorecard: DataFrame, register: DataFrame) -> DataFrame:
    """One row per registered archetype, and one column of supplier counts per category."""
    cells = {
        category.lower().replace(
            " ", "_"
        ): f"count_if(supplier_category = '{category}')"
        for category in CATEGORIES
    }
    return aggregate(_with_archetype(scorecard, register), ["archetype"], **cells)


def agreement_with_archetypes(scorecard: DataFrame, register: DataFrame) -> DataFrame:
    """One row: how often the category is the one that the registered archetype suggests."""
    cases = " ".join(
        f"WHEN '{known}' THEN '{due}'" for known, due in EXPECTED_CATEGORY.items()
    )
    agrees = f"supplier_category = CASE archetype {cases} END"
    return with_derived_columns(
        _with_archetype(scorecard, register), agrees=agrees
    ).selectExpr(
        "count(agrees) AS n_compared",
        "count_if(agrees) AS n_agree",
        "try_divide(count_if(agrees), count(agrees)) AS agreement",
    )


def _with_archetype(scorecard: DataFrame, register: DataFrame) -> DataFrame:
    archetypes = register.select("supplier_id", "archetype").dropna()
    return scorecard.join(broadcast_if_small(archetypes), "supplier_id")


def quadrants(scorecard: DataFrame) -> DataFrame:
    """Each supplier's side of the median cost and delivery scores; a tie counts as high."""
    scores = scorecard.unpivot([], [COST, DELIVERY], "axis", "score")
    medians = dict(exact_quantiles(scores, ["axis"], "score", median=0.5).collect())
    placed = scorecard.select(
        *SUPPLIER_KEY,
        "supplier_category",
        COST,
        DELIVERY,
        lit(medians.get(COST)).cast("double").alias("median_cost"),
        lit(medians.get(DELIVERY)).cast("double").alias("median_delivery"),
    )
    price = f"CASE {COST} >= median_cost WHEN true THEN 'cheap' WHEN false THEN 'expensive' END"
    service = f"""CASE {DELIVERY} >= median_delivery
        WHEN true THEN 'reliable' WHEN false THEN 'unreliable' END"""
    return with_derived_columns(placed, quadrant=f"{price} || '_' || {service}")


def spend_exposure(scorecard: DataFrame) -> DataFrame:
    """Risk and score per supplier, with a bubble sized by spend relative to its category's top."""
    return with_group_aggregates(
        scorecard, ["supplier_category"], top_spend="max(total_spend)"
    ).selectExpr(
        *SUPPLIER_KEY,
        "supplier_category",
        "avg_risk_score_external",
        "final_supplier_score",
        "total_spend",
        "try_divide(total_spend, top_spend) * 600 + 30 AS bubble_size",
    )


def best_and_worst(scorecard: DataFrame, best: int = 10, worst: int = 5) -> DataFrame:
    """The suppliers at either end of the final score, each side counted from its extreme."""
    scored = scorecard.filter("final_supplier_score IS NOT NULL")
    sides = with_derived_columns(scored, side="explode(array('top', 'bottom'))")
    order = f"IF(side = 'top', -1, 1) * final_supplier_score, {', '.join(SUPPLIER_KEY)}"
    ends = top_n_per_group(sides, ["side"], order, max(best, worst), "place")
    listed = ends.filter(f"place <= IF(side = 'top', {best}, {worst})")
    return listed.select("side", "place", *SUPPLIER_KEY, *DECISION_COLUMNS)


def compute_renegotiation_savings(quotes: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per supplier to renegotiate with and component: what was quoted above ``median_price``."""
    surcharge = "IF(unit_price > median_price, (unit_price - median_price) * order_volume, NULL)"
    per_component = aggregate(
        quotes,
        [*SUPPLIER_KEY, "component_type"],
        n_quotes="count(*)",
        spend="coalesce(sum(total_order_value), 0)",
        median_price="max(median_price)",
        savings_potential=f"coalesce(sum({surcharge}), 0)",
    )
    targets = scorecard.filter(f"recommended_action = '{RENEGOTIATE}'").select(
        *SUPPLIER_KEY
    )
    # A semi join would be moved below the aggregation, onto the skewed quotes themselves.
    return per_component.join(broadcast_if_small(targets), SUPPLIER_KEY)


def high_risk_spend(quotes: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per country and component: the suppliers and the spend that are high risk."""
    spend = aggregate(
        quotes, [*SUPPLIER_KEY, "component_type"], spend="sum(total_order_value)"
    )
    risks = scorecard.selectExpr(
        *SUPPLIER_KEY, f"supplier_category = '{HIGH_RISK}' AS is_risky"
    )
    per_id = aggregate(
        spend.join(broadcast_if_small(risks), SUPPLIER_KEY),
        ["country", "component_type", "supplier_id"],
        any_risky="bool_or(is_risky)",
        all_spend="sum(spend)",
        risky_spend="sum(IF(is_risky, spend, NULL))",
    )
    markets = aggregate(
        per_id,
        ["country", "component_type"],
        n_suppliers="count(*)",
        n_high_risk_suppliers="count_if(any_risky)",
        spend="coalesce(sum(all_spend), 0)",
        high_risk_spend="coalesce(sum(risky_spend), 0)",
    )
    return with_derived_columns(
        markets, high_risk_share="try_divide(high_risk_spend, spend)"
    )

"""Rescore suppliers under alternative weights, per year, and per component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from quotelens.config import WEIGHT_SUM_TOLERANCE, ScoreWeights
from quotelens.functions.frames import (
    aggregate,
    collect_at_most,
    with_derived_columns,
    create_literal_table,
    null_non_finite,
)
from quotelens.functions.numeric import double
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.operators.ordering import top_n_per_group
from quotelens.operators.scorecard import (
    DECISION_COLUMNS,
    DIMENSIONS,
    SUPPLIER_KEY,
    assess_suppliers,
    weighted_score,
    with_decisions,
)
from quotelens.session import materialize

# Bounded because every task holds all scenarios and emits one row per scenario and supplier.
MAX_SCENARIOS = 100_000

_WEIGHT_COLUMNS = [dimension.weight for dimension in DIMENSIONS]
_SUPPLIER_KEY_SQL = ", ".join(SUPPLIER_KEY)


def validate_scenarios(scenarios: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the valid scenarios and the names of the rejected ones.

    Non-finite weights are treated as null. If all five are null, the defaults apply. Otherwise the
    weights must all be present and sum to 1. Raises if more than ``MAX_SCENARIOS`` are rejected.
    """
    all_null = f"coalesce({', '.join(_WEIGHT_COLUMNS)}) IS NULL"
    defaults = ScoreWeights()
    with_defaults = with_derived_columns(
        null_non_finite(scenarios),
        **{
            name: f"IF({all_null}, {double(getattr(defaults, name))}, {name})"
            for name in _WEIGHT_COLUMNS
        },
    )
    sums_to_one = (
        f"abs({' + '.join(_WEIGHT_COLUMNS)} - 1) <= {double(WEIGHT_SUM_TOLERANCE)}"
    )
    checked = with_derived_columns(with_defaults, is_valid=f"({sums_to_one}) IS TRUE")
    invalid = checked.filter("NOT is_valid").select("scenario")
    rejected_names = sorted(
        name for (name,) in collect_at_most(invalid, MAX_SCENARIOS, "scenarios")
    )
    return checked.filter("is_valid").drop("is_valid"), rejected_names


def score_scenarios(scores: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute each supplier's final score, rank and decision under each validated scenario.

    Ranks are derived from supplier counts per rounded score, so no task sorts a whole scenario.
    Raises if there are more than ``MAX_SCENARIOS``.
    """
    scenario_rows = collect_at_most(scenarios, MAX_SCENARIOS, "scenarios")
    scenario_table = create_literal_table(
        scores.sparkSession, scenario_rows, scenarios.schema
    )
    all_weights = scenario_table.selectExpr("collect_list(struct(*))").scalar()
    weighted = scores.select("*", inline(all_weights))
    final_score = weighted_score({name: name for name in _WEIGHT_COLUMNS})
    decisions = with_decisions(
        with_derived_columns(weighted, final_supplier_score=final_score)
    )
    decisions = materialize(
        decisions.select("scenario", *SUPPLIER_KEY, *DECISION_COLUMNS), "scenarios"
    )
    rank_key = ["scenario", "final_supplier_score"]
    cumulative_count = (
        "sum(n) OVER (PARTITION BY scenario ORDER BY final_supplier_score DESC)"
    )
    ranks = with_derived_columns(
        aggregate(decisions, rank_key, n="count(*)"),
        score_rank=f"{cumulative_count} - n + 1",
    )
    return decisions.join(
        materialize_and_broadcast_if_small(ranks), rank_key, "left"
    ).select(
        "scenario",
        *SUPPLIER_KEY,
        "final_supplier_score",
        "score_rank",
        "supplier_category",
        "recommended_action",
    )


def score_by_year(
    quotes: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Score suppliers within each year and add the previous year's score and category."""
    yearly = assess_suppliers(quotes.filter("date IS NOT NULL"), weights, pool=["year"])
    previous_year_window = f"""PARTITION BY {_SUPPLIER_KEY_SQL} ORDER BY year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return yearly.selectExpr(
        "year",
        *SUPPLIER_KEY,
        *DECISION_COLUMNS,
        f"first(final_supplier_score) OVER ({previous_year_window}) AS previous_score",
        f"first(supplier_category) OVER ({previous_year_window}) AS previous_category",
    )


def shortlist_suppliers(
    quotes: DataFrame, weights: ScoreWeights = ScoreWeights(), length: int = 10
) -> DataFrame:
    """Return the top ``length`` suppliers per component, scored within that component."""
    assessed = assess_suppliers(quotes, weights, pool=["component_type"])
    scored = assessed.filter("final_supplier_score IS NOT NULL")
    order_by = f"final_supplier_score DESC, {_SUPPLIER_KEY_SQL}"
    top_suppliers = top_n_per_group(
        scored, ["component_type"], order_by, length, "place"
    )
    return top_suppliers.select(
        "component_type", "place", *SUPPLIER_KEY, "n_quotes", *DECISION_COLUMNS
    )

"""Tests for supplier scores, sourcing policy boundaries and the published scorecard."""

import csv
import math

import pytest

from quotelens.config import ScoreWeights
from quotelens.functions.frames import create_literal_table
from quotelens.operators import scorecard
from quotelens.operators.rescoring import (
    score_by_year,
    score_scenarios,
    validate_scenarios,
)
from quotelens.operators.scorecard import COST, DELIVERY, QUALITY, RISK, SUSTAINABILITY
from quotelens.operators.supplier_reports import best_and_worst
from quotelens.plans.scoring import publish_scorecard
from quotelens.sources.outputs import OutputFolder
from tests.builders import column, make_quote_log, table

# Cost, delivery, quality, risk and final scores, followed by the expected category and action.
POLICY_CASES = [
    (90, 61.9, 90, 39.9, 70, "High Risk", "Reduce dependency"),
    (90, 90, 37.9, 57.9, 75, "High Risk", "Reduce dependency"),
    (90, None, 90, 30, None, "High Risk", "Reduce dependency"),
    (50, 90, 90, 50, 72, "Strategic Partner", "Prioritize for long-term contract"),
    (49.96, 90, 90, 90, 78, "Reliable but Expensive", "Renegotiate price"),
    (40, 90, 90, None, None, "Reliable but Expensive", "Renegotiate price"),
    (54.9, 62, 62, 39, 55, "Reliable but Expensive", "Reduce dependency"),
    (58, 50, 50, 45, 52, "Cost Efficient", "Develop as strategic partner"),
    (58, 50, 49.9, 45, 52, "Cost Efficient", "Monitor quality risk"),
    (55, 62, 62, 60, 71.9, "Needs Improvement", "Keep as backup supplier"),
    (57.9, 50, 38, 40, 48, "Needs Improvement", "Monitor quality risk"),
    (None, None, None, None, None, "Needs Improvement", "Keep as backup supplier"),
]


@pytest.fixture(scope="module")
def rivals(spark):
    """Return quotes from suppliers with varying price and risk, one with a null risk score."""
    price_and_risk = {
        "A": (10.0, 20.0),
        "B": (20.0, 20.0),
        "C": (30.4, 60.0),
        "D": (20.0, None),
    }
    price_and_risk["E"] = price_and_risk["B"]
    overrides = [
        {"supplier_id": supplier, "unit_price": price, "risk_score_external": risk}
        for supplier, (price, risk) in price_and_risk.items()
    ]
    return make_quote_log(spark, overrides).priced


def test_policy_boundaries(spark):
    score_fields = ", ".join(
        f"{name} double" for name in (COST, DELIVERY, QUALITY, RISK)
    )
    rows = [(row_no, *case[:5]) for row_no, case in enumerate(POLICY_CASES)]
    df = create_literal_table(
        spark, rows, f"row_no bigint, {score_fields}, final_supplier_score double"
    )
    decisions_df = scorecard.with_decisions(df).orderBy("row_no")
    decisions = decisions_df.select("supplier_category", "recommended_action").collect()
    assert decisions == [case[5:] for case in POLICY_CASES]


def test_scores_are_min_max_scaled_and_constant_metric_scores_50(rivals):
    scores = (
        scorecard.build_scorecard(rivals).orderBy("supplier_id").toArrow().to_pydict()
    )
    assert scores[COST] == [100.0, 51.0, 0.0, 51.0, 51.0]
    assert scores[RISK] == [100.0, 100.0, 0.0, None, 100.0]
    assert scores[SUSTAINABILITY] == [50.0] * 5
    assert scores["final_supplier_score"] == [72.5, 57.8, 27.5, None, 57.8]


def test_aggregation_skips_nulls_and_quotes_without_supplier_name(spark):
    categories = ["Electronics", "EV Components", "Chassis", "Chassis", None]
    overrides = [
        {"component_category": category, "order_volume": None}
        for category in categories
    ]
    overrides[0] |= {"quote_id": None, "final_awarded": None, "lead_time_days": 70}
    overrides[1] |= {"final_awarded": 0}
    priced_df = make_quote_log(spark, [*overrides, {"supplier_name": None}]).priced
    (supplier,) = scorecard.aggregate_by_supplier(priced_df).collect()
    assert supplier.component_categories_served == "Chassis; EV Components; Electronics"
    assert (supplier.n_quotes, supplier.awarded_rate) == (4, 0.75)
    assert (supplier.avg_lead_time_days, supplier.total_spend) == (30.0, 0.0)


@pytest.mark.parametrize("cost", [0.2, 0.30002, math.nan])
def test_weights_must_sum_to_one(cost):
    with pytest.raises(ValueError, match="instead of 1"):
        ScoreWeights(cost_competitiveness=cost)


def test_published_scorecard_is_rounded_and_sorted_by_descending_score(
    spark, rivals, tmp_path
):
    cost_only = ScoreWeights(1, 0, 0, 0, 0)
    category_counts = publish_scorecard(
        rivals, OutputFolder(spark, str(tmp_path)), cost_only
    )
    part_files = sorted((tmp_path / "supplier_scorecard").glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [(row["supplier_id"], row["final_supplier_score"]) for row in rows] == [
        ("A", "100.0"),
        ("B", "51.0"),
        ("E", "51.0"),
        ("C", "0.0"),
        ("D", ""),
    ]
    assert rows[3]["avg_unit_price"] == "30.0"
    assert category_counts == {
        "Strategic Partner": 1,
        "Needs Improvement": 3,
        "High Risk": 1,
    }


def test_invalid_scenarios_are_rejected_and_ties_share_a_rank(spark, rivals):
    scenario_rows = [
        ("defaults", None, math.nan, None, math.inf, None),
        ("thirds", 0.333333, 0.333333, 0.333333, 0.0, 0.0),
        ("incomplete", 0.5, 0.5, None, 0.0, 0.0),
        ("percent", 30.0, 25.0, 20.0, 15.0, 10.0),
        ("not a number", math.nan, 0.25, 0.2, 0.15, 0.1),
    ]
    scenarios_df, rejected = validate_scenarios(
        table(spark, "weight_scenarios", scenario_rows)
    )
    assert rejected == ["incomplete", "not a number", "percent"]
    scores_df = scorecard.with_dimension_scores(scorecard.aggregate_by_supplier(rivals))
    ranked = (
        score_scenarios(scores_df, scenarios_df)
        .orderBy("scenario", "supplier_id")
        .collect()
    )
    assert [row.scenario for row in ranked] == ["defaults"] * 5 + ["thirds"] * 5
    assert [row.score_rank for row in ranked] == [1, 2, 4, None, 2] * 2


def test_scores_scenarios_up_to_limit_and_raises_above_it(spark, rivals, monkeypatch):
    monkeypatch.setattr("quotelens.operators.rescoring.MAX_SCENARIOS", 2)
    scores_df = scorecard.with_dimension_scores(scorecard.aggregate_by_supplier(rivals))
    null_weights_df = table(spark, "weight_scenarios", []).unionByName(
        spark.range(3).selectExpr("string(id) AS scenario"), allowMissingColumns=True
    )
    scenarios_df, _ = validate_scenarios(null_weights_df)
    for n_scenarios in (0, 2):
        assert (
            score_scenarios(scores_df, scenarios_df.limit(n_scenarios)).count()
            == 5 * n_scenarios
        )
    with pytest.raises(ValueError, match="at most 2 scenarios"):
        score_scenarios(scores_df, scenarios_df)


def test_previous_score_requires_consecutive_years(spark):
    priced_df = make_quote_log(
        spark, [{"year": year} for year in (2021, 2022, 2024)]
    ).priced
    assert column(score_by_year(priced_df), "previous_score", order="year") == [
        None,
        50.0,
        None,
    ]


def test_top_and_bottom_rankings_break_ties_by_supplier_id(rivals):
    rankings_df = best_and_worst(scorecard.build_scorecard(rivals), best=10, worst=2)
    actual = (
        rankings_df.orderBy("side", "place").select("side", "supplier_id").collect()
    )
    assert actual == [
        ("bottom", "C"),
        ("bottom", "B"),
        *(("top", name) for name in "ABEC"),
    ]

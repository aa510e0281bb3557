"""Tests for supplier versions, spend stress testing and the Pareto frontier on worked examples."""

import random
from datetime import date

import pytest

from quotelens.operators.enrichment import enrich
from quotelens.operators.features import with_calendar, with_order_value
from quotelens.operators.frontier import compute_pareto_frontier
from quotelens.operators.history import build_supplier_versions
from quotelens.operators.scorecard import SCORE_COLUMNS
from quotelens.operators.should_cost import stress_test_spend
from tests.builders import market, make_master_data, quotes, make_scorecard
from tests.comparing import assert_rows


def make_quotes_with_order_value(spark, overrides):
    return with_order_value(with_calendar(quotes(spark, overrides)))


def test_supplier_version_closes_when_last_quote_of_month_differs(spark):
    names = [
        (1, "Old"),
        (3, "New"),
        (3, "Old"),
        (4, "Old"),
        (4, "old"),
        (9, "Old"),
        (13, "Never"),
    ]
    overrides = [
        {"month": month, "supplier_name": name} for month, name in [*names, (9, None)]
    ]
    overrides[5]["order_volume"] = None
    january, march, april, september = (date(2022, month, 1) for month in (1, 3, 4, 9))
    assert_rows(
        build_supplier_versions(make_quotes_with_order_value(spark, overrides)),
        [
            ("S1", 1, "Old", "Germany", january, april, march, 3, 300_000),
            ("S1", 2, "old", "Germany", april, september, april, 2, 200_000),
            ("S1", 3, "Old", "Germany", september, None, september, 1, 0),
        ],
    )


def test_stress_test_reprices_spend_for_each_valid_month(spark):
    # At index 100, the first quote is worth 80,000 and the second (non-euro) quote 100,000.
    overrides = [
        {"raw_material_index": 150.0},
        {"country": "India"},
        {"order_volume": None},
    ]
    enriched_df = enrich(
        make_quotes_with_order_value(spark, overrides), **make_master_data(spark)
    )
    weak_euro = (100.0, 100.0, 50.0)
    market_df = market(
        spark, [(100.0, 100.0, 100.0), weak_euro, (900.0, None, 100.0), weak_euro]
    )
    worst_spend = 80_000 * 1.04 + 100_000 * 1.28
    expected = (
        "S1",
        "Axle",
        2,
        200_000,
        180_000,
        (180_000 + worst_spend) / 2,
        worst_spend,
        date(2022, 2, 1),
    )
    assert_rows(stress_test_spend(enriched_df, market_df, quantile=0.25), [expected])
    assert_rows(
        stress_test_spend(enriched_df, market_df.limit(0)),
        [(*expected[:4], *[None] * 4)],
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        stress_test_spend(enriched_df, market_df, quantile=95)


def test_frontier_with_few_leaders_matches_brute_force(either_spark):
    rng, suppliers = random.Random(2), []
    for i in range(90):
        scores = {score: float(rng.randint(0, 2)) for score in SCORE_COLUMNS}
        supplier = {"supplier_id": f"S{i % 3 and i}", "supplier_name": f"Works {i}"}
        suppliers.append(
            supplier | scores | {"final_supplier_score": sum(scores.values()) // 2}
        )
    unscored = suppliers[1] | {"supplier_id": "unscored", SCORE_COLUMNS[0]: None}
    offers = [
        *suppliers,
        *suppliers,
        unscored,
        suppliers[0] | {"component_type": "Mirror"},
    ]
    frontier_df = compute_pareto_frontier(
        quotes(either_spark, offers),
        make_scorecard(either_spark, [*suppliers, unscored]),
        n_leaders=2,
    )

    def compute_expected_outcome(supplier):
        dominators = [
            (
                -other["final_supplier_score"],
                other["supplier_id"],
                other["supplier_name"],
            )
            for other in suppliers
            if other["supplier_id"] != supplier["supplier_id"]
            and min(
                diffs := [other[score] - supplier[score] for score in SCORE_COLUMNS]
            )
            >= 0
            < max(diffs)
        ]
        return not dominators, min(dominators)[2] if dominators else None

    expected = [
        ("Axle", supplier["supplier_name"], *compute_expected_outcome(supplier))
        for supplier in suppliers
    ]
    outcome_columns = ["is_frontier", "replacement_supplier_name"]
    actual_df = frontier_df.select("component_type", "supplier_name", *outcome_columns)
    assert sorted(actual_df.collect()) == [
        *sorted(expected),
        ("Mirror", "Works 0", True, None),
    ]


def test_frontier_is_empty_without_suppliers(spark):
    assert (
        compute_pareto_frontier(quotes(spark, []), make_scorecard(spark, [])).collect()
        == []
    )

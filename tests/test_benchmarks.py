"""Tests for the should-cost formula and other benchmarks against hand-calculated values."""

import pytest

from quotelens.config import CostModel
from quotelens.operators import expectations
from quotelens.operators.enrichment import enrich
from quotelens.operators.should_cost import find_overpriced_quotes, with_should_cost
from tests.builders import column, make_master_data, make_quote_log, quotes


def make_enriched_quotes(spark, overrides):
    return enrich(quotes(spark, overrides), **make_master_data(spark))


def test_each_cost_factor_adjusts_base_price(spark):
    cases = [
        ({}, 100.0),
        ({"raw_material_index": 120.0}, 110.0),
        ({"energy_cost_index": 50.0}, 90.0),
        ({"supplier_capacity_utilization": 1.0}, 110.0),
        ({"exchange_rate_index": 50.0}, 104.0),
        ({"country": "India"}, 112.0),
        ({"country": "India", "exchange_rate_index": 50.0}, 143.36),
        ({"order_volume": 10_000}, 87.1),
        ({"contract_type": "Annual Contract"}, 90.0),
        ({"order_volume": 10**15}, 30.0),
        ({"supplier_id": "unregistered"}, None),
        ({"country": "Atlantis"}, None),
    ]
    should_cost_df = with_should_cost(
        make_enriched_quotes(spark, [override for override, _ in cases])
    )
    assert column(should_cost_df, "expected_price") == [price for _, price in cases]


def test_cost_model_coefficients_are_configurable(spark):
    quote_df = make_enriched_quotes(spark, [{"order_volume": 4000}])
    should_cost_df = with_should_cost(quote_df, CostModel(scale_elasticity=0.5))
    assert column(should_cost_df, "expected_price") == [50.0]


def test_price_at_threshold_is_not_overpriced(spark):
    should_cost_df = with_should_cost(
        make_enriched_quotes(spark, [{"unit_price": 110.0}, {"unit_price": 110.01}])
    )
    assert column(find_overpriced_quotes(should_cost_df), "excess_value") == [
        pytest.approx(10_010)
    ]
    assert column(find_overpriced_quotes(should_cost_df, threshold=0.05), "row_no") == [
        1,
        2,
    ]


def test_benchmarks_reflect_supplier_location_and_utilization(spark):
    overseas_at_capacity = {
        "country": "India",
        "supplier_capacity_utilization": 1.0,
        "lead_time_days": 70,
    }
    missing_inputs = {
        "supplier_capacity_utilization": None,
        "order_volume": 0,
        "region": "Africa",
    }
    benchmarks_df = (
        make_enriched_quotes(spark, [{}, overseas_at_capacity, missing_inputs])
        .transform(expectations.with_logistics)
        .transform(expectations.with_lead_time)
        .transform(expectations.with_delivery)
        .transform(expectations.with_quality)
        .transform(expectations.with_risk)
        .transform(expectations.with_sustainability)
    )
    values = benchmarks_df.orderBy("row_no").toArrow().to_pydict()
    assert values["expected_logistics_cost"] == [0.0, 5692.1, None]
    assert values["expected_lead_days"] == [6, 42, None]
    assert values["expected_on_time_rate"] == [0.9, 0.839, None]
    assert values["expected_defect_rate"] == [0.02, 0.0219, None]
    assert values["expected_warranty_rate"] == [0.011, 0.012, None]
    assert values["expected_risk_score"] == [10.0, 68.0, None]
    assert values["expected_sustainability_score"] == [65.0, 65.0, 60.0]


def test_planned_volume_and_utilization_are_independently_nullable(spark):
    overrides = [
        {"month": 3},
        {"month": 13, "component_type": "Mirror"},
        {"contract_type": None},
    ]
    planned_df = expectations.with_volume_and_capacity(
        make_enriched_quotes(spark, overrides)
    ).orderBy("row_no")
    rows = planned_df.select("planned_volume", "planned_utilization").collect()
    assert rows == [(800, 0.84), (10, None), (None, 0.82)]


def test_award_probability_decreases_with_price_and_is_bounded(spark):
    priced_df = make_quote_log(
        spark, [{}, {"unit_price": 1e12}, {"defect_rate": None}]
    ).priced
    probabilities = column(
        expectations.with_award_probability(priced_df), "award_probability"
    )
    assert probabilities == [pytest.approx(0.4013, abs=1e-4), 0.0, None]

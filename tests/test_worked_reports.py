"""Tests for reports on small tables with hand-computed results. All data is synthetic."""

import math
from datetime import date

import pytest

from quotelens.config import AnalysisWindow
from quotelens.functions.frames import with_derived_columns, create_literal_table
from quotelens.operators import (
    audits,
    baskets,
    expectations,
    outliers,
    price_reports,
    rescoring,
    sensitivity,
    should_cost,
    star_schema,
    supplier_reports,
)
from quotelens.operators.enrichment import enrich
from quotelens.operators.features import with_calendar, with_order_value
from quotelens.operators.market import trend_lines
from quotelens.operators.scorecard import COST, DELIVERY
from quotelens.operators.series import monthly_means, parse_observations
from tests.builders import (
    make_market_series,
    market,
    make_master_data,
    quotes,
    make_scorecard,
    table,
)
from tests.comparing import assert_rows

JAN, FEB, MAR = (date(2022, month, 1) for month in (1, 2, 3))
TWO_MONTHS = AnalysisWindow(JAN, 2)


def priced(*prices, **overrides):
    return [{"unit_price": price} | overrides for price in prices]


def supplier(supplier_id, components_served, country="Germany", archetype="Balanced"):
    return (
        supplier_id,
        "Example Works",
        country,
        archetype,
        components_served,
        0.8,
        0.0,
        0.0,
    )


class TestPrices:
    def test_summary_counts_dirty_values_but_not_nulls(self, spark):
        overrides = [
            {"unit_price": -4.0, "month": 13, "final_awarded": 0},
            {"unit_price": 10.0, "supplier_id": "s1", "final_awarded": None},
            {
                "unit_price": math.inf,
                "supplier_id": None,
                "component_type": "Axle ",
                "year": None,
            },
        ]
        assert_rows(
            price_reports.summarize_quote_log(quotes(spark, overrides)),
            [(3, 2, 2, 2, 0.5, 3.0)],
        )

    def test_medians_round_half_even_before_ranking(self, spark):
        overrides = priced(2.0, 3.0, component_type="Mirror") + priced(
            1.0, 1.6, 9.0, country="India"
        )
        expected = [("component", "Axle", 2, 1), ("component", "Mirror", 2, 2)]
        expected += [("country", "Germany", 2, 1), ("country", "India", 2, 2)]
        assert_rows(price_reports.rank_medians(quotes(spark, overrides)), expected)

    def test_only_prices_strictly_outside_iqr_fences_are_outliers(self, spark):
        overrides = priced(1.0, 2.0, 3.0, 4.0, 7.0)
        overrides += priced(8.99, 12.0, 13.0, 14.0, 17.01, component_type="Mirror")
        expected_boxes = [
            ("Axle", 2, 5, 2, 3, 4, 1, 7, 0, 0),
            ("Mirror", 1, 5, 12, 13, 14, 12, 14, 1, 1),
        ]
        assert_rows(price_reports.price_boxes(quotes(spark, overrides)), expected_boxes)
        outliers_df = outliers.find_outlier_quotes(quotes(spark, overrides)).select(
            "row_no", "side", "fence"
        )
        assert_rows(outliers_df, [(6, "low", 9 - 1e-6), (10, "high", 17 + 1e-6)])

    def test_volatility_skips_single_quotes_and_zero_means(self, spark):
        overrides = priced(1.0, 3.0) + priced(9.0, 10.0, 11.0, component_type="Mirror")
        overrides += priced(-5.0, 5.0, component_type="axle")
        overrides += priced(7.0, math.nan, contract_type="x")
        expected = [("Spot", 2, round((math.sqrt(2) / 2 + 0.1) / 2, 3)), ("x", 0, None)]
        assert_rows(
            price_reports.volatility_by_contract(quotes(spark, overrides)), expected
        )

    def test_monthly_prices_are_rebased_to_the_earliest_month(self, spark):
        overrides = priced(30.0, month=3, raw_material_index=None) + priced(
            999.0, month=0
        )
        overrides += priced(10.0) + priced(30.0, energy_cost_index=110.0)
        result_df = price_reports.compare_prices_to_indices(
            with_calendar(quotes(spark, overrides))
        )
        assert_rows(
            result_df, [(JAN, 2, 20, 100, 100, 105), (MAR, 1, 30, 150, None, 100)]
        )

    def test_volume_regression_uses_natural_log(self, spark):
        rows = [(1, 1.2), (10, 1.0), (100, 0.8), (None, 5.0)]
        ratios_df = create_literal_table(
            spark, rows, "order_volume bigint, price_ratio_vs_median double"
        )
        assert_rows(
            sensitivity.volume_line(ratios_df), [(3, -1, -0.2 / math.log(10), 1.2)]
        )

    def test_constant_index_has_null_fit_and_constant_price_has_null_correlation(
        self, spark
    ):
        overrides = priced(50.0) + priced(70.0, raw_material_index=110.0)
        overrides += priced(1.0, raw_material_index=None) + priced(
            1.0, 2.0, component_type="Flat"
        )
        overrides += priced(5.0, component_type="Fixed")
        overrides += priced(5.0, component_type="Fixed", raw_material_index=90.0)
        expected = [
            ("Axle", 2, 1, 2, -150),
            ("Fixed", 2, None, 0, 5),
            ("Flat", 2, *[None] * 3),
        ]
        assert_rows(sensitivity.material_lines(quotes(spark, overrides)), expected)

    def test_correlated_indices_require_three_varying_months_and_break_ties_by_name(
        self, spark
    ):
        overrides = priced(5.0, 15.0) + priced(20.0, month=2) + priced(30.0, month=3)
        series = {"b": (1, 2, 3), "B": (2, 4, 6), "down": (3, 2, 1)}
        series |= {"flat": (1, 1, 1), "short": (1, 2)}
        rows = [
            (name, day, float(v))
            for name in series
            for day, v in zip((JAN, FEB, MAR), series[name])
        ]
        indices_df = create_literal_table(
            spark, rows, "dataset string, date date, index_value double"
        )
        result_df = baskets.find_most_correlated_indices(
            with_calendar(quotes(spark, overrides)), indices_df
        )
        expected = [(1, "B", 3, 1), (2, "b", 3, 1), (3, "down", 3, -1)]
        assert_rows(result_df, [("Axle", *row) for row in expected])


class TestShouldCost:
    def test_accuracy_excludes_floored_prices_and_null_expected_prices(self, spark):
        overrides = priced(100.0, 200.0, 0.01, 7.0) + priced(
            50.0, contract_type="Annual Contract"
        )
        quotes_df = with_derived_columns(
            quotes(spark, overrides), expected_price="IF(row_no = 4, NULL, 110D)"
        )
        assert_rows(
            should_cost.evaluate_formula_accuracy(quotes_df),
            [
                ("Axle", "Annual Contract", 1, 60, 60, None, 120),
                ("Axle", "Spot", 2, 50, math.sqrt(4100), 1 - 4100 / 2500, 27.5),
            ],
        )

    def test_market_effects_equal_actual_minus_counterfactual_spend(self, spark):
        overrides = [
            {"raw_material_index": 150.0, "energy_cost_index": 50.0},
            {"month": 13},
        ]
        enriched_df = enrich(quotes(spark, overrides), **make_master_data(spark))
        quotes_df = with_order_value(with_calendar(enriched_df))
        effects = [100_000 * (1 - 1 / factor) for factor in (1.25, 0.9, 1, 1.125)]
        assert_rows(
            should_cost.attribute_spend(quotes_df),
            [("Axle", "2022Q1", 1, 100_000, *effects)],
        )

    def test_unregistered_supplier_has_only_freight_gap(self, spark):
        overrides = [
            {},
            {"unit_price": 110.0, "supplier_name": "Renamed", "lead_time_days": None},
        ]
        overrides += [{"supplier_id": "S9"}]
        gaps_df = expectations.compute_supplier_gaps(
            enrich(quotes(spark, overrides), **make_master_data(spark))
        )
        registered_row = ("S1", 2, 5, 500, 14, 0, 0, -0.001, 20, -5)
        assert_rows(gaps_df, [registered_row, ("S9", 1, None, 500, *[None] * 6)])


class TestMasterData:
    def test_supplier_dimension_preserves_order_duplicates_and_unknown_components(
        self, spark
    ):
        rows = [
            supplier("A", ["Mirror", None, "?", "Mirror"]),
            supplier("B", [], "germany"),
        ]
        register_df = table(
            spark, "supplier_register", [*rows, supplier("C", None, None)]
        )
        dimension_df = star_schema.build_supplier_dimension(
            register_df, table(spark, "country_reference")
        )
        assert_rows(
            dimension_df.drop("supplier_name", "archetype"),
            [
                ("A", "Germany", "Europe", "Home", 3, "Mirror; ?; Mirror"),
                ("B", "germany", None, None, 0, ""),
                ("C", None, None, None, 0, ""),
            ],
        )

    def test_offer_grid_deduplicates_offers_and_keeps_suppliers_without_offers(
        self, spark
    ):
        rows = [supplier("A", ["Axle", "Axle", None]), supplier("B", [None])]
        market_df = market(spark, [(100.0, 100.0, 100.0), (105.0, None, 99.0)])
        register_df = table(spark, "supplier_register", rows)
        grid_df = star_schema.build_offer_grid(register_df, market_df, TWO_MONTHS)
        months = [(2022, 1, 100, 100, 100), (2022, 2, 105, None, 99)]
        offers = [("A", "Axle"), ("B", None)]
        assert_rows(grid_df, [(*offer, *month) for offer in offers for month in months])

    def test_coverage_counts_distinct_months_within_the_window(self, spark):
        register_df = table(
            spark, "supplier_register", [supplier("S1", ["Axle", "Mirror", "Axle"])]
        )
        overrides = [{}, {}, {"month": 3}, {"year": 2025}, {"component_type": "Seat"}]
        result_df = star_schema.compute_offer_coverage(
            with_calendar(quotes(spark, overrides)), register_df
        )
        assert_rows(
            result_df,
            [("S1", "Axle", 3, 2, 2 / 36, MAR), ("S1", "Mirror", 0, 0, 0, None)],
        )

    def test_audit_counts_each_master_data_mismatch(self, spark):
        rows = [supplier("S1", ["Axle"]), supplier("S2", None)]
        register_df = table(spark, "supplier_register", rows)
        overrides = [
            {},
            {"supplier_name": None, "region": None},
            {"supplier_name": "example works"},
        ]
        overrides += [
            {"supplier_id": supplier_id, "country": "Mars"}
            for supplier_id in ("S2", "S9")
        ]
        lookups = table(spark, "country_reference"), table(spark, "component_catalog")
        assert_rows(
            audits.audit_master_data(quotes(spark, overrides), register_df, *lookups),
            [
                ("category_differs", 0, 0),
                ("component_not_served", 1, 1),
                ("country_differs", 1, 1),
                ("name_differs", 2, 1),
                ("region_differs", 1, 1),
                ("unknown_country", 2, 2),
                ("unknown_supplier", 1, 1),
            ],
        )


class TestMarket:
    def test_audit_compares_quote_readings_to_final_index(self, spark):
        readings = [97.0, 101.0, 0.0, math.nan, None]
        overrides = [{"energy_cost_index": value} for value in readings] + [
            {"month": 7}
        ]
        market_df = market(spark, [(100.0, 100.0, 100.0), (105.0, None, 99.0)])
        result_df = audits.audit_index_readings(quotes(spark, overrides), market_df)
        assert result_df.count() == 6
        energy_df = result_df.filter("index_name = 'energy_cost_index'").drop(
            "index_name"
        )
        assert_rows(energy_df, [(JAN, 100, 5, 3, 99, 3), (FEB, None, 0, 0, None, None)])

    def test_metal_trends_are_rebased_to_100_unless_base_is_zero_or_null(self, spark):
        market_df = with_derived_columns(
            market(spark, [(100.0, 100.0, 100.0), (105.0, None, 99.0)]),
            aluminum_usd_ton="1000D + 2000 * month",
            copper_usd_ton="month - 1D",
            iron_ore_usd_ton="IF(month = 1, NULL, 5D)",
        )
        trends_df = trend_lines(market_df).filter(f"date = '{FEB}'").drop("date")
        assert dict(trends_df.collect()) == {
            "aluminum": pytest.approx(500 / 3),
            "copper": None,
            "iron_ore": None,
            "raw_material_index": 105,
            "energy_cost_index": None,
            "exchange_rate_index": 99,
        }

    def test_failed_series_triggers_fallback_only_for_its_basket(self, either_spark):
        rows = [("tin", "live", "2019-01-01", 1), ("zinc", "live", "2022-01-01", "n/a")]
        rows += [("tin", "fallback", "2022-01-01", 2)] * 2 + [
            ("zinc", "fallback", "2022-02-01", 3)
        ]
        observations_df = parse_observations(make_market_series(either_spark, rows))
        members = [("both", "zinc", 0.5), ("both", "tin", 0.5)]
        members += [("one", "tin", 1.0), ("void", "x", 1.0)]
        members = table(either_spark, "index_baskets", members)
        expected = [("both", "tin", "fallback", JAN, 2)] * 2 + [
            ("both", "zinc", "fallback", FEB, 3)
        ]
        expected += [("one", "tin", "live", date(2019, 1, 1), 1)]
        assert_rows(
            baskets.select_source_observations(observations_df, members), expected
        )

        means_df = monthly_means(observations_df, TWO_MONTHS)
        assert_rows(
            baskets.describe_baskets(
                baskets.select_sources(members, means_df), means_df, TWO_MONTHS
            ),
            [
                ("both", "fallback", ["tin", "zinc"], ["zinc"], 3, 2, JAN, FEB, JAN),
                ("one", "live", ["tin"], [], 1, 0, JAN, FEB, JAN),
                ("void", "fallback", ["x"], ["x"], 0, 0, JAN, FEB, JAN),
            ],
        )


class TestSuppliers:
    @pytest.fixture(scope="class")
    @staticmethod
    def card(spark):
        """Return a four-row scorecard whose first two rows are one supplier under two names."""
        columns = ["supplier_id", "supplier_name", "country", "supplier_category"]
        columns += [
            "recommended_action",
            COST,
            DELIVERY,
            "final_supplier_score",
            "total_spend",
        ]
        rows = [
            (
                "A",
                "New",
                "India",
                "High Risk",
                "Reduce dependency",
                10.0,
                90.0,
                30.0,
                100.0,
            ),
            (
                "A",
                "Old",
                "India",
                "Cost Efficient",
                "Renegotiate price",
                50.0,
                20.0,
                60.0,
                0.0,
            ),
            (
                "B",
                "B",
                "India",
                "High Risk",
                "Reduce dependency",
                70.0,
                40.0,
                None,
                300.0,
            ),
            (
                "C",
                "C",
                "Italy",
                "High Risk",
                "Reduce dependency",
                None,
                60.0,
                50.0,
                400.0,
            ),
        ]
        return make_scorecard(
            spark, [dict(zip(columns, row, strict=True)) for row in rows]
        )

    def test_kpis_ignore_supplier_name_and_skip_nulls(self, spark):
        overrides = [
            {"supplier_name": None, "lead_time_days": 10},
            {"on_time_delivery_rate": None},
        ]
        overrides += [{"country": "India", "defect_rate": None}]
        expected = [
            ("S1", "Germany", 2, 0.9, 0.02, 15, 30),
            ("S1", "India", 1, 0.9, None, 20, 30),
        ]
        assert_rows(
            supplier_reports.compute_operating_kpis(quotes(spark, overrides)), expected
        )

    def test_regional_risk_counts_unscored_quotes_and_rounds_half_even(self, spark):
        overrides = [{"risk_score_external": risk} for risk in (30.0, 30.5, None)]
        overrides += [{"region": "Asia", "risk_score_external": None}, {"region": None}]
        result_df = supplier_reports.risk_by_region(quotes(spark, overrides))
        assert_rows(result_df, [("Asia", 1, None), ("Europe", 3, 30.2)])

    def test_decisions_count_scorecard_rows(self, card):
        expected = [
            ("action", "Reduce dependency", 3),
            ("action", "Renegotiate price", 1),
        ]
        expected += [("category", "Cost Efficient", 1), ("category", "High Risk", 3)]
        assert_rows(supplier_reports.count_decisions(card), expected)

    def test_profiles_number_only_the_categories_present(self, card):
        expected = [("Cost Efficient", 1, 50, 20), ("High Risk", 2, 40, 190 / 3)]
        profiles_df = supplier_reports.profile_categories(card)
        assert_rows(profiles_df, [(*row, None, None, None) for row in expected])

    def test_spend_shares_by_category_action_and_country(self, card):
        cases = {
            "supplier_category": [
                ("Cost Efficient", 1, 60, 0, 0),
                ("High Risk", 3, 40, 800, 1),
            ],
            "recommended_action": [
                ("Reduce dependency", 3, 40, 800, 1),
                ("Renegotiate price", 1, 60, 0, 0),
            ],
            "country": [("India", 3, 45, 400, 0.5), ("Italy", 1, 50, 400, 0.5)],
        }
        for group_column, expected in cases.items():
            assert_rows(
                supplier_reports.compute_spend_shares(card, group_column), expected
            )
        assert (
            supplier_reports.compute_spend_shares(
                card.filter("total_spend = 0"), group_column
            ).first()[-1]
            is None
        )

    def test_archetype_category_crosstab_and_agreement(self, spark, card):
        archetypes = {"A": "High Risk", "B": "Balanced", "C": None}
        rows = [
            supplier(supplier_id, [], archetype=archetype)
            for supplier_id, archetype in archetypes.items()
        ]
        register_df = table(spark, "supplier_register", rows)
        crosstab_df = supplier_reports.categories_by_archetype(card, register_df)
        assert_rows(
            crosstab_df, [("Balanced", 0, 0, 0, 1, 0), ("High Risk", 0, 0, 1, 1, 0)]
        )
        assert_rows(
            supplier_reports.agreement_with_archetypes(card, register_df), [(2, 1, 0.5)]
        )
        empty_df = register_df.limit(0)
        assert_rows(
            supplier_reports.agreement_with_archetypes(card, empty_df), [(0, 0, None)]
        )

    def test_quadrants_treat_score_equal_to_median_as_high(self, card):
        result_df = supplier_reports.quadrants(card)
        assert_rows(
            result_df.select("median_cost", "median_delivery").distinct(), [(50, 50)]
        )
        assert dict(result_df.select("supplier_name", "quadrant").collect()) == {
            "New": "expensive_reliable",
            "Old": "cheap_unreliable",
            "B": "cheap_unreliable",
            "C": None,
        }

    def test_bubble_sizes_are_scaled_per_category(self, card):
        result_df = supplier_reports.spend_exposure(card).select(
            "supplier_name", "bubble_size"
        )
        assert dict(result_df.collect()) == {
            "New": 180,
            "Old": None,
            "B": 480,
            "C": 630,
        }

    def test_savings_and_high_risk_spend_match_on_quoted_supplier_name(
        self, spark, card
    ):
        old_supplier = {
            "supplier_id": "A",
            "supplier_name": "Old",
            "country": "India",
            "order_volume": 10,
        }
        overrides = priced(120.0, 100.0, 70.0, **old_supplier) + priced(
            500.0, **old_supplier | {"order_volume": None}
        )
        overrides += priced(110.0, **old_supplier | {"supplier_name": "New"})
        overrides += priced(1.0, **old_supplier | {"supplier_name": None})
        quotes_df = with_derived_columns(
            with_order_value(quotes(spark, overrides)), median_price="100D"
        )
        savings_df = supplier_reports.compute_renegotiation_savings(quotes_df, card)
        assert_rows(savings_df, [("A", "Old", "India", "Axle", 4, 2900, 100, 200)])
        high_risk_df = supplier_reports.high_risk_spend(quotes_df, card)
        assert_rows(high_risk_df, [("India", "Axle", 1, 1, 4000, 1100, 0.275)])

    def test_unscored_supplier_affects_scores_but_is_excluded_from_shortlist(
        self, spark
    ):
        offers = {"b": 2.0, "B": 2.0, "dear": 5.0, "third": 4.0}
        overrides = [
            {"supplier_id": supplier_id, "unit_price": price}
            for supplier_id, price in offers.items()
        ]
        overrides += priced(1.0, supplier_id="silent", risk_score_external=None)
        overrides += priced(5.0, supplier_id="risky", risk_score_external=60.0)
        overrides += priced(9.0, supplier_id="dear", component_type="Mirror")
        quotes_df = with_order_value(quotes(spark, overrides))
        candidates_df = with_derived_columns(
            quotes_df, price_ratio_vs_median="unit_price"
        )
        shortlist_df = rescoring.shortlist_suppliers(candidates_df, length=3)
        expected = [
            ("Axle", 1, "B", 65),
            ("Axle", 2, "b", 65),
            ("Axle", 3, "third", 50),
        ]
        actual_df = shortlist_df.select(
            "component_type", "place", "supplier_id", "final_supplier_score"
        )
        assert_rows(actual_df, [*expected, ("Mirror", 1, "dear", 50)])

"""Edge-case tests for quote cleaning rules and derived columns."""

import json
import math
from datetime import date

from quotelens.operators.cleaning import find_index_fill_sources, get_rejected_rows
from quotelens.operators.duplicates import audit_duplicates
from quotelens.plans.preparation import QuoteLog, publish_processed
from quotelens.sources.outputs import OutputFolder
from tests.builders import make_catalogues, column, make_quote_log, quotes
from tests.comparing import assert_same_rows


def test_deduplication_runs_before_validation(either_spark):
    log = make_quote_log(
        either_spark,
        [
            {"quote_id": "A", "unit_price": math.nan},
            {"quote_id": "A"},
            {"quote_id": None},
            {"quote_id": None},
            {"quote_id": "a"},
        ],
    )
    assert column(log.clean, "row_no") == [3, 5]


def test_clips_values_and_preserves_nulls(spark):
    log = make_quote_log(
        spark,
        [
            {"unit_price": -5.0, "order_volume": 0, "defect_rate": 93.0},
            {"order_volume": None, "defect_rate": math.inf},
            {"defect_rate": -1.0},
        ],
    )
    clean_df = log.clean.orderBy("row_no").select(
        "unit_price", "order_volume", "defect_rate"
    )
    assert clean_df.collect() == [
        (0.01, 1, 1.0),
        (100.0, None, None),
        (100.0, 1000, 0.0),
    ]


def test_fills_missing_indices_in_month_order_including_from_rejected_quotes(spark):
    overrides = [
        {"month": 2, "energy_cost_index": 0.0},
        {"month": 2, "energy_cost_index": 110.0},
        {"month": 1, "energy_cost_index": None},
        {"month": 1, "energy_cost_index": 90.0, "country": None},
        {"month": None, "energy_cost_index": -999.0},
    ]
    assert column(make_quote_log(spark, overrides).clean, "energy_cost_index") == [
        90,
        110,
        90,
        110,
    ]
    assert sorted(find_index_fill_sources(quotes(spark, overrides)).collect()) == [
        (1, "energy_cost_index", "forward", 4, 90.0),
        (3, "energy_cost_index", "backward", 4, 90.0),
        (5, "energy_cost_index", "forward", 2, 110.0),
    ]


def test_all_null_index_has_no_fill_source(spark):
    fill_sources_df = find_index_fill_sources(
        quotes(spark, [{"raw_material_index": None}])
    )
    assert fill_sources_df.collect() == [(1, "raw_material_index", "none", None, None)]


def test_rejection_reason_is_first_failed_rule(either_spark):
    raw_df = quotes(
        either_spark,
        [
            {"country": "", "unit_price": -1.0},
            {"quote_id": "Q1", "country": None},
            {"unit_price": math.inf, "component_type": "axle"},
            {"component_type": "Axle ", "contract_type": None},
            {"contract_type": None},
        ],
    )
    reasons = column(
        get_rejected_rows(raw_df, *make_catalogues(either_spark)), "reason"
    )
    assert reasons == [
        "duplicate",
        "missing_key",
        "unknown_component",
        "unknown_contract",
    ]


def test_duplicates_conflict_only_when_values_differ(spark):
    prices = [None, math.nan, 5.0, 5.0]
    raw_df = quotes(
        spark, [*({"quote_id": None, "unit_price": price} for price in prices), {}]
    )
    assert audit_duplicates(raw_df).collect() == [(1, None, 3, 2)]


def test_cleaning_is_idempotent_after_repartition(spark, small_data):
    clean_df = QuoteLog.read(spark, small_data).clean
    recleaned_df = QuoteLog.of(clean_df.repartition(5), small_data).clean
    assert_same_rows(recleaned_df.toArrow(), clean_df.toArrow())


def test_every_raw_row_is_either_kept_or_rejected(spark, small_data):
    log = QuoteLog.read(spark, small_data)
    rejected_df = get_rejected_rows(log.raw, log.components, log.contracts)
    row_nos = column(log.clean, "row_no") + column(rejected_df, "row_no")
    assert sorted(row_nos) == column(log.raw, "row_no")


def test_derived_columns(spark):
    processed_df = make_quote_log(
        spark,
        [
            {"unit_price": 1.0, "month": 5},
            {"unit_price": 2.0, "country": "Poland", "month": 13},
            {"unit_price": 3.0, "region": None, "order_volume": None},
            {"unit_price": 10.0, "region": "Asia", "year": 20222},
        ],
    ).processed.orderBy("row_no")
    values = processed_df.toArrow().to_pydict()
    assert values["price_ratio_vs_median"] == [0.4, 0.8, 1.2, 4.0]
    assert values["date"] == [date(2022, 5, 1), None, date(2022, 1, 1), None]
    assert values["quarter"] == ["2022Q2", None, "2022Q1", None]
    assert values["total_order_value"] == [1000.0, 2000.0, None, 10_000.0]
    assert values["log_order_volume"] == [6.9088, 6.9088, None, 6.9088]
    assert values["landed_unit_cost"] == [1.5, 2.5, None, 10.5]
    assert values["is_eur_zone"] == [True, False, False, False]
    assert values["is_overseas"] == [False, False, True, True]


def test_publish_reports_quality_and_overwrites_table(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    publish_processed(make_quote_log(spark, [{"year": 2019}, {"year": None}]), output)
    overrides = [{"defect_rate": math.nan}, {"quote_id": "Q1"}, {"country": None}]
    report = publish_processed(make_quote_log(spark, overrides), output)
    assert report == {
        "raw": {"rows": 3, "columns": 24, "null_cells": 2},
        "processed": {"rows": 1, "columns": 32, "null_cells": 1},
        "duplicates_dropped": 1,
    }
    assert (
        json.loads((tmp_path / "processed_quotes_quality.json").read_text()) == report
    )
    assert column(output.read("processed_quotes"), "year") == [2022]


def test_empty_log_publishes_empty_table(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    report = publish_processed(make_quote_log(spark, []), output)
    assert report["processed"] == {"rows": 0, "columns": 32, "null_cells": 0}
    assert output.read("processed_quotes").isEmpty()

"""Tests for monthly series, baskets and published market indices."""

import json
from datetime import date, datetime

import pytest

from quotelens.config import AnalysisWindow
from quotelens.operators.baskets import (
    compute_basket_indices,
    select_sources,
    find_index_extremes,
)
from quotelens.operators.series import (
    complete_series,
    monthly_means,
    parse_observations,
)
from quotelens.plans.acquisition import publish_market, read_market
from quotelens.plans.assembly import publish_quote_facts
from quotelens.schemas import QUOTE_COLUMNS
from quotelens.sources.outputs import OutputFolder
from tests.builders import column, make_market_series, quotes, table

HALF_YEAR = AnalysisWindow(date(2022, 1, 1), 6)
TWO_MONTHS = AnalysisWindow(date(2022, 1, 1), 2)


def compute_monthly_means(spark, rows, window):
    return monthly_means(parse_observations(make_market_series(spark, rows)), window)


def test_interpolates_missing_months_using_only_in_window_observations(spark):
    points = {
        "2021-12-31": 0,
        "2022-02-01": 5,
        "2022-02-27": 15,
        "2022-05-31": 40,
        "2022-07-01": 9,
    }
    rows = [("tin", "live", *point) for point in points.items()]
    series_df = complete_series(
        compute_monthly_means(spark, rows, HALF_YEAR), HALF_YEAR
    )
    values = series_df.orderBy("date").toArrow().to_pydict()
    assert values["value"] == [10, 10, 20, 30, 40, 40]
    assert values["rebased"] == [100, 100, 200, 300, 400, 400]
    assert values["n_observations"] == [0, 2, 0, 0, 1, 0]


def test_rebased_value_is_null_for_zero_or_missing_base(spark):
    rows = [
        ("zero", "live", "2022-01-05", 0),
        ("zero", "live", "2022-02-05", 3),
        ("outside", "live", "2020-01-01", 7),
    ]
    series_df = complete_series(
        compute_monthly_means(spark, rows, TWO_MONTHS), TWO_MONTHS
    )
    actual = series_df.orderBy("series_id", "date").select("value", "rebased").collect()
    assert actual == [(None, None), (None, None), (0, None), (3, None)]


def test_basket_uses_fallback_when_any_live_series_fails(spark):
    rows = [
        ("tin", "live", "2022-01-01", 10),
        ("tin", "live", "2022-02-01", 20),
        ("tin", "fallback", "2022-01-01", 10),
        ("zinc", "live", "2022-01-01", "."),
        ("zinc", "fallback", "2022-01-01", 4),
        ("zinc", "fallback", "2022-02-01", 2),
    ]
    members = [
        ("healthy", "tin", 1.0),
        ("mixed", "tin", 0.5),
        ("mixed", "zinc", 0.5),
        ("partial", "tin", 0.5),
        ("partial", "lead", 0.5),
    ]
    means_df = compute_monthly_means(spark, rows, TWO_MONTHS)
    sources_df = select_sources(table(spark, "index_baskets", members), means_df)
    indices_df = compute_basket_indices(sources_df, means_df, TWO_MONTHS)
    assert sorted(indices_df.filter("month(date) = 2").drop("date").collect()) == [
        ("healthy", "live", 200.0),
        ("mixed", "fallback", 75.0),
        ("partial", "fallback", None),
    ]
    assert column(
        find_index_extremes(indices_df), "trough_change_pct", order="dataset"
    ) == [0.0, -25.0]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish two months of indices with custom weights and no exchange rate data."""
    prices = {
        "aluminum_usd_ton": (30, 33),
        "copper_usd_ton": (90, 45),
        "iron_ore_usd_ton": (1, 2),
    }
    rows = [
        (series_id, "live", f"2022-0{month}-15", price)
        for series_id, monthly_prices in prices.items()
        for month, price in enumerate(monthly_prices, start=1)
    ]
    rows.append(("energy_index_raw", "fallback", "2022-02-01", 180.126))
    weights = {"aluminum_usd_ton": 0.5, "copper_usd_ton": 0.4, "iron_ore_usd_ton": 0.1}
    output_dir = tmp_path_factory.mktemp("market")
    output = OutputFolder(spark, str(output_dir))
    countries_df = table(spark, "country_reference")
    publish_market(
        make_market_series(spark, rows), countries_df, output, TWO_MONTHS, weights
    )
    return output_dir


def test_published_indices_use_configured_window_and_weights(spark, published):
    market = (
        read_market(OutputFolder(spark, str(published)))
        .orderBy("date")
        .toArrow()
        .to_pydict()
    )
    assert market["raw_material_index"] == [100.0, 95.0]
    assert market["energy_index_raw"] == [180.13, 180.13]
    assert market["exchange_rate_index"] == [None, None]
    (energy_file,) = (published / "energy_cost_index").glob("*.csv")
    assert energy_file.read_text().splitlines()[:2] == [
        "date,year,month,energy_index_raw,energy_cost_index,source",
        "2022-01-01,2022,1,180.13,100.0,fallback",
    ]


def test_provenance_records_source_of_each_table(published):
    provenance = json.loads((published / "provenance.json").read_text())
    assert (
        datetime.fromisoformat(provenance["generated_at"]).utcoffset().total_seconds()
        == 0
    )
    assert (provenance["index_base_date"], provenance["window_end"]) == (
        "2022-01-01",
        "2022-02-01",
    )
    assert [
        (entry["table"], entry["source"], entry["rows"])
        for entry in provenance["datasets"]
    ] == [
        ("commodity_index", "live", 2),
        ("energy_cost_index", "fallback", 2),
        ("exchange_rate_index", "fallback", 2),
        ("country_reference", "curated", 2),
    ]


def test_quote_facts_join_master_data_and_published_indices(spark, published):
    submitted_df = quotes(
        spark,
        [
            {"month": 2, "country": "India", "supplier_name": "Old Name"},
            {"component_type": None},
            {"supplier_id": "unregistered"},
            {"month": 3},
            {},
        ],
    )
    output = OutputFolder(spark, str(published))
    suppliers_df = table(spark, "supplier_register")
    components_df = table(spark, "component_catalog")
    facts_df = publish_quote_facts(
        submitted_df, suppliers_df, components_df, output
    ).orderBy("quote_id")
    assert facts_df.select(
        "quote_id", "row_no", "country", "raw_material_index"
    ).collect() == [
        ("QT-000001", 5, "Germany", 100.0),
        ("QT-000002", 2, "Germany", 100.0),
        ("QT-000003", 1, "Germany", 95.0),
    ]
    stored_df = output.read("quote_facts").orderBy("quote_id")
    assert stored_df.collect() == facts_df.select(*QUOTE_COLUMNS).collect()

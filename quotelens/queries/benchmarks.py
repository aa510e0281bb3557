"""Queries that compare each quote with its component, supplier and market benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.config import OVERPRICE_THRESHOLD, CostModel
from quotelens.functions.frames import null_non_finite
from quotelens.operators import expectations
from quotelens.operators.enrichment import ATTRIBUTE_COLUMNS, enrich
from quotelens.operators.features import with_calendar, with_order_value
from quotelens.operators.market import build_market_indices
from quotelens.operators.price_book import compute_target_prices
from quotelens.operators.series import parse_observations
from quotelens.operators.should_cost import (
    COST_TABLES,
    attribute_spend,
    compute_spend_bridge,
    evaluate_formula_accuracy,
    find_overpriced_quotes,
    price_factors,
    stress_test_spend,
    with_should_cost,
)
from quotelens.plans.acquisition import INDEX_TABLES, publish_indices, read_market
from quotelens.plans.preparation import QuoteLog
from quotelens.sources.inputs import read_table, read_tables
from quotelens.sources.outputs import OutputFolder

_SUPPLIER_TABLES = ("supplier_register", "supplier_archetypes")


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw quote with component, country, contract, supplier and region attributes."""
    quotes = _load_enriched_raw_quotes(spark, data_dir, *COST_TABLES, "region_priors")
    return quotes.selectExpr("row_no", "quote_id", "supplier_id", *ATTRIBUTE_COLUMNS)


def should_cost(
    spark: SparkSession, data_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Return each clean quote's should-cost, its eight factors and the gap to the quoted price."""
    return _load_quotes_with_should_cost(spark, data_dir, model).selectExpr(
        "row_no",
        "quote_id",
        "unit_price",
        *price_factors(),
        "expected_price",
        "price_gap",
    )


def overpriced_quotes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OVERPRICE_THRESHOLD,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Return quotes more than ``threshold`` above their should-cost, with the excess spend."""
    overpriced = find_overpriced_quotes(
        _load_quotes_with_should_cost(spark, data_dir, model).filter(
            "expected_price > 0"
        ),
        threshold,
    )
    id_columns = ["row_no", "quote_id", "supplier_id", "component_type"]
    return overpriced.select(
        *id_columns, "unit_price", "expected_price", "excess_pct", "excess_value"
    )


def should_cost_accuracy(
    spark: SparkSession, data_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Evaluate the should-cost formula against quoted prices, per component and contract type."""
    return evaluate_formula_accuracy(
        _load_quotes_with_should_cost(spark, data_dir, model)
    )


def market_cost_attribution(
    spark: SparkSession, data_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Compute the metal, energy and exchange-rate effects on each component's quarterly spend."""
    quotes = _load_enriched_clean_quotes(
        spark, data_dir, "component_catalog", "country_reference"
    )
    return attribute_spend(with_order_value(with_calendar(quotes)), model)


def spend_bridge(
    spark: SparkSession, data_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Split each supplier's yearly spend change into volume, market and unexplained effects."""
    quotes = _load_enriched_clean_quotes(
        spark, data_dir, "component_catalog", "country_reference"
    )
    return compute_spend_bridge(with_order_value(with_calendar(quotes)), model=model)


def market_stress_test(
    spark: SparkSession,
    data_dir: str,
    quantile: float = 0.95,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Stress-test spend per supplier and component against each historical month's indices."""
    market = build_market_indices(
        parse_observations(read_table(spark, data_dir, "market_series"))
    )
    quotes = _load_enriched_clean_quotes(
        spark, data_dir, "component_catalog", "country_reference"
    )
    return stress_test_spend(
        with_order_value(with_calendar(quotes)), market, quantile, model
    )


def target_price_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Publish every supplier's expected price, freight cost and lead time, without using quotes.

    The indices are read from ``output_dir``, and are published there first if they are missing.
    """
    output = OutputFolder.at(spark, output_dir)
    if not output.has(*INDEX_TABLES):
        publish_indices(read_table(spark, data_dir, "market_series"), output)
    master_data = read_tables(spark, data_dir, *COST_TABLES)
    output.write(
        "price_book",
        compute_target_prices(master_data, read_market(output), model=model),
    )
    return output.read("price_book")


def expected_logistics(
    spark: SparkSession, data_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Benchmark each raw quote's freight cost using distance, weight, energy and order volume."""
    quotes = _load_enriched_raw_quotes(
        spark, data_dir, "component_catalog", "country_reference"
    )
    benchmarked = expectations.with_logistics(quotes, model)
    return benchmarked.select("row_no", "expected_logistics_cost", "logistics_gap")


def planned_volume_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw quote with its planned volume and seasonal capacity utilization."""
    quotes = _load_enriched_raw_quotes(
        spark, data_dir, "component_catalog", "contract_terms", "supplier_register"
    )
    return expectations.with_volume_and_capacity(quotes).select(
        "row_no",
        "planned_volume",
        "volume_gap",
        "planned_utilization",
        "utilization_gap",
    )


def expected_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each raw quote's lead time using distance, supplier archetype and utilization."""
    quotes = _load_enriched_raw_quotes(
        spark, data_dir, "country_reference", *_SUPPLIER_TABLES
    )
    benchmarked = expectations.with_lead_time(quotes)
    return benchmarked.select("row_no", "expected_lead_days", "lead_gap_days")


def expected_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each raw quote's on-time rate using archetype, utilization and lead time."""
    benchmarked = expectations.with_delivery(
        _load_enriched_raw_quotes(spark, data_dir, *_SUPPLIER_TABLES)
    )
    return benchmarked.select("row_no", "expected_on_time_rate", "on_time_gap")


def expected_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each raw quote's defect and warranty rates using archetype and utilization."""
    return expectations.with_quality(
        _load_enriched_raw_quotes(spark, data_dir, *_SUPPLIER_TABLES)
    ).select(
        "row_no",
        "expected_defect_rate",
        "defect_gap",
        "expected_warranty_rate",
        "warranty_gap",
    )


def expected_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each raw quote's risk score using country, archetype, lead time and utilization."""
    quotes = _load_enriched_raw_quotes(
        spark, data_dir, "country_reference", *_SUPPLIER_TABLES
    )
    return expectations.with_risk(quotes).select(
        "row_no", "expected_risk_score", "risk_gap"
    )


def expected_sustainability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each raw quote's sustainability score using supplier archetype and region."""
    quotes = _load_enriched_raw_quotes(
        spark, data_dir, "region_priors", *_SUPPLIER_TABLES
    )
    benchmarked = expectations.with_sustainability(quotes)
    return benchmarked.select(
        "row_no", "expected_sustainability_score", "sustainability_gap"
    )


def award_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clean quote's award probability from price ratio, on-time and defect rates."""
    scored = expectations.with_award_probability(QuoteLog.read(spark, data_dir).priced)
    return scored.select(
        "row_no", "quote_id", "price_ratio", "award_probability", "award_gap"
    )


def supplier_benchmark_gaps(
    spark: SparkSession, data_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Return each supplier's mean gap to every benchmark, computed over its clean quotes."""
    quotes = _load_enriched_clean_quotes(spark, data_dir, *COST_TABLES, "region_priors")
    return expectations.compute_supplier_gaps(quotes, model)


def _load_enriched_raw_quotes(
    spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    raw_quotes = null_non_finite(read_table(spark, data_dir, "supplier_quotes"))
    return enrich(raw_quotes, **read_tables(spark, data_dir, *tables))


def _load_enriched_clean_quotes(
    spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    quote_log = QuoteLog.read(spark, data_dir)
    return enrich(
        quote_log.clean, origin=quote_log.raw, **read_tables(spark, data_dir, *tables)
    )


def _load_quotes_with_should_cost(
    spark: SparkSession, data_dir: str, model: CostModel
) -> DataFrame:
    return with_should_cost(
        _load_enriched_clean_quotes(spark, data_dir, *COST_TABLES), model
    )

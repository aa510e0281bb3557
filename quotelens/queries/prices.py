"""Queries that summarize quoted prices and their drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import outliers, price_reports, sensitivity
from quotelens.operators.baskets import find_most_correlated_indices
from quotelens.operators.features import (
    approx_component_medians,
    with_calendar,
    with_price_ratio,
)
from quotelens.plans.preparation import QuoteLog
from quotelens.queries.market import basket_indices
from quotelens.sources.inputs import read_table


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw quotes in one row: row count, distinct counts, award rate and median price."""
    return price_reports.summarize_quote_log(
        read_table(spark, data_dir, "supplier_quotes")
    )


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components and countries by median unit price."""
    return price_reports.rank_medians(QuoteLog.read(spark, data_dir).valid)


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's price quartiles, box-plot whiskers and outlier counts."""
    return price_reports.price_boxes(QuoteLog.read(spark, data_dir).valid)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes priced outside their component's box-plot whiskers, for buyer review."""
    return outliers.find_outlier_quotes(QuoteLog.read(spark, data_dir).valid).select(
        "row_no",
        "quote_id",
        "supplier_id",
        "component_type",
        "unit_price",
        "side",
        "fence",
    )


def trimmed_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a benchmark price per component and quarter, trimming outliers until none remain."""
    return outliers.compute_trimmed_benchmarks(QuoteLog.read(spark, data_dir).valid)


def contract_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure within-component price volatility for each contract type."""
    return price_reports.volatility_by_contract(
        read_table(spark, data_dir, "supplier_quotes")
    )


def monthly_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly mean price with the raw-material and energy indices."""
    return price_reports.compare_prices_to_indices(
        with_calendar(QuoteLog.read(spark, data_dir).clean)
    )


def material_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and slope of price against the raw-material index, per component."""
    return sensitivity.material_lines(QuoteLog.read(spark, data_dir).clean)


def material_sensitivity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-component 95% confidence bands for price regressed on the raw-material index."""
    return sensitivity.compute_material_confidence_bands(
        QuoteLog.read(spark, data_dir).clean
    )


def scale_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of order volume on price relative to the component median."""
    return sensitivity.volume_line(QuoteLog.read(spark, data_dir).priced)


def price_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each component's price elasticity with respect to each index and order volume."""
    return sensitivity.estimate_elasticities(QuoteLog.read(spark, data_dir).clean)


def price_driver_screen(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` basket indices most correlated with each component's monthly price."""
    quotes = QuoteLog.read(spark, data_dir).valid
    return find_most_correlated_indices(quotes, basket_indices(spark, data_dir), count)


def approx_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each price by its component's approximate median (cheaper than the exact median)."""
    quotes = QuoteLog.read(spark, data_dir).valid
    return with_price_ratio(quotes, approx_component_medians(quotes)).selectExpr(
        "row_no",
        "component_type",
        "unit_price",
        "median_price AS approx_median",
        "price_ratio_vs_median AS price_ratio",
    )


def approx_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price quartiles and supplier counts per component, by quarter and overall."""
    return price_reports.approx_market_summary(QuoteLog.read(spark, data_dir).valid)

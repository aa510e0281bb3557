"""Queries on the market series and the indices built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotelens.config import METAL_WEIGHTS, AnalysisWindow
from quotelens.operators import baskets, market, series
from quotelens.operators.star_schema import build_offer_grid
from quotelens.plans.acquisition import (
    INDEX_TABLES,
    publish_basket_manifest,
    publish_market,
    read_market,
)
from quotelens.session import materialize
from quotelens.sources.fingerprints import publishing
from quotelens.sources.inputs import read_table
from quotelens.sources.outputs import OutputFolder
from quotelens.sources.text_files import read_series_files


def series_ingest(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Parse the raw market series into typed observations, dropping invalid rows.

    If ``files_dir`` is set, the input is read from two-column CSV files, one per series.
    """
    if files_dir:
        return series.parse_observations(read_series_files(spark, files_dir))
    return series.parse_observations(read_table(spark, data_dir, "market_series"))


def market_acquisition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: AnalysisWindow = AnalysisWindow(),
    metal_weights: Mapping[str, float] = METAL_WEIGHTS,
) -> DataFrame:
    """Publish the metal, energy and exchange-rate indices and read them back, one row per month."""
    raw_series = read_table(spark, data_dir, "market_series")
    countries = read_table(spark, data_dir, "country_reference")
    with publishing(
        spark, data_dir, ["market_series"], output_dir, *INDEX_TABLES
    ) as output:
        publish_market(raw_series, countries, output, window, metal_weights)
    return read_market(output)


def source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's observations: all live, or all fallback if any live series failed."""
    members = read_table(spark, data_dir, "index_baskets")
    return baskets.select_source_observations(series_ingest(spark, data_dir), members)


def monthly_series(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Resample each series to monthly means over ``window``, interpolate gaps and rebase to 100."""
    monthly_means = series.monthly_means(series_ingest(spark, data_dir), window)
    return series.complete_series(monthly_means, window)


def basket_indices(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Compute the weighted monthly cost index for each basket of series."""
    return baskets.compute_basket_indices(
        *_load_members_and_means(spark, data_dir, window), window
    )


def provenance_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: AnalysisWindow = AnalysisWindow(),
) -> DataFrame:
    """Publish a JSON manifest of each basket index's source feed and series, and read it back."""
    output = OutputFolder.at(spark, output_dir)
    manifest = baskets.describe_baskets(
        *_load_members_and_means(spark, data_dir, window), window
    )
    publish_basket_manifest(manifest, output)
    return output.read("basket_manifest").drop("generated_at")


def macro_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for the three metal prices and three indices, rebased to 100."""
    return market.trend_lines(
        market.build_market_indices(series_ingest(spark, data_dir))
    )


def macro_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket index's peak and trough, with their dates and changes from the base."""
    return baskets.find_index_extremes(basket_indices(spark, data_dir))


def coverage_grid(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Return every combination of supplier, offered component and month, with market indices."""
    indices = market.build_market_indices(series_ingest(spark, data_dir), window)
    return build_offer_grid(
        read_table(spark, data_dir, "supplier_register"), indices, window
    )


def _load_members_and_means(
    spark: SparkSession, data_dir: str, window: AnalysisWindow
) -> tuple[DataFrame, DataFrame]:
    """Return the basket members with their selected feed, and the monthly series means.

    Feed selection and the indices both use the means, so they are materialized to avoid parsing
    the raw series twice.
    """
    monthly_means = series.monthly_means(series_ingest(spark, data_dir), window)
    monthly_means = materialize(monthly_means, "monthly-means")
    return (
        baskets.select_sources(
            read_table(spark, data_dir, "index_baskets"), monthly_means
        ),
        monthly_means,
    )

"""Stage 1: publish the market indices and their provenance metadata."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotelens.config import METAL_WEIGHTS, AnalysisWindow
from quotelens.operators.market import (
    MARKET_INDICES,
    MarketIndex,
    select_index_table,
    build_market_indices,
    join_index_tables,
)
from quotelens.operators.series import parse_observations
from quotelens.session import run_concurrently
from quotelens.sources.filesystem import write_json
from quotelens.sources.outputs import OutputFolder
from quotelens.sources.text_files import read_series_feeds

INDEX_TABLES = tuple(index.table for index in MARKET_INDICES)
PROVENANCE_FILE = "provenance.json"

logger = logging.getLogger(__name__)


def publish_indices(
    downloads: DataFrame,
    output: OutputFolder,
    window: AnalysisWindow = AnalysisWindow(),
    metal_weights: Mapping[str, float] = METAL_WEIGHTS,
) -> list[dict[str, Any]]:
    """Write the three index tables and return the provenance of each."""
    market = build_market_indices(parse_observations(downloads), window, metal_weights)

    def write_index(index: MarketIndex) -> dict[str, Any]:
        index_df = select_index_table(market, index)
        output.write(index.table, index_df)
        return {
            "table": index.table,
            "source": index_df.first().source,
            "series": {
                series: metal_weights.get(series, 1.0) for series in index.series
            },
            "rows": window.n_months,
            "columns": index_df.columns,
        }

    return run_concurrently(
        output.spark, [partial(write_index, index) for index in MARKET_INDICES]
    )


def publish_countries(countries: DataFrame, output: OutputFolder) -> dict[str, Any]:
    """Write the country table and return its provenance."""
    output.write("country_reference", countries)
    return {
        "table": "country_reference",
        "source": "curated",
        "series": {},
        "rows": countries.count(),
        "columns": countries.columns,
    }


def publish_market(
    downloads: DataFrame,
    countries: DataFrame,
    output: OutputFolder,
    window: AnalysisWindow = AnalysisWindow(),
    metal_weights: Mapping[str, float] = METAL_WEIGHTS,
) -> None:
    """Write the three index tables, the country table and the provenance record."""
    index_provenance, country_provenance = run_concurrently(
        output.spark,
        [
            partial(publish_indices, downloads, output, window, metal_weights),
            partial(publish_countries, countries, output),
        ],
    )
    _record_provenance([*index_provenance, country_provenance], output, window)


def publish_series_files(
    download_dir: str,
    backup_dir: str | None,
    output: OutputFolder,
    window: AnalysisWindow = AnalysisWindow(),
    metal_weights: Mapping[str, float] = METAL_WEIGHTS,
) -> None:
    """Write the three index tables and the provenance record from directories of series files.

    An index with an invalid or missing download falls back to the backup for all of its series.
    """
    downloads = read_series_feeds(output.spark, download_dir, backup_dir)
    _record_provenance(
        publish_indices(downloads, output, window, metal_weights), output, window
    )


def read_market(output: OutputFolder) -> DataFrame:
    """Read the three published index tables and join them into one row per month."""
    return join_index_tables(
        {index: output.read(index.table) for index in MARKET_INDICES}
    )


def publish_basket_manifest(descriptions: DataFrame, output: OutputFolder) -> None:
    """Write the output of ``baskets.describe_baskets`` as one timestamped JSON line per dataset."""
    output.write(
        "basket_manifest", descriptions.withColumn("generated_at", lit(_utc_now_iso()))
    )


def _record_provenance(
    datasets: list[dict], output: OutputFolder, window: AnalysisWindow
) -> None:
    provenance = {
        "generated_at": _utc_now_iso(),
        "window_start": window.start,
        "window_end": window.end,
        "index_base_date": window.start,
        "datasets": datasets,
    }
    write_json(output.spark, output.path(PROVENANCE_FILE), provenance)
    for dataset in datasets:
        logger.info("%(table)s: %(rows)d rows, source %(source)s", dataset)


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")

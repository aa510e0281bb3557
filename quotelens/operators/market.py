"""Market indices used to evaluate quotes: metals, energy and the euro exchange rate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelens.config import METAL_WEIGHTS, AnalysisWindow
from quotelens.functions.calendar import YEAR_AND_MONTH
from quotelens.functions.frames import (
    aggregate,
    with_derived_columns,
    create_literal_table,
)
from quotelens.functions.numeric import round_half_even
from quotelens.operators.baskets import (
    select_sources,
    index_value,
    compute_monthly_contributions,
)
from quotelens.operators.joins import with_group_aggregates
from quotelens.operators.series import monthly_means
from quotelens.schemas import INDEX_COLUMNS, INPUT_TABLES
from quotelens.session import materialize

MONTH_COLUMNS = ["date", "year", "month"]


@dataclass(frozen=True)
class MarketIndex:
    """Definition of a core index: its table, value column and underlying series."""

    dataset: str
    table: str
    column: str
    series: tuple[str, ...]
    series_places: int = 2

    @property
    def source_column(self) -> str:
        """Name of this index's ``source`` column in the wide market table."""
        return f"{self.dataset}_source"


MARKET_INDICES = (
    MarketIndex(
        "commodity", "commodity_index", "raw_material_index", tuple(METAL_WEIGHTS)
    ),
    MarketIndex(
        "energy", "energy_cost_index", "energy_cost_index", ("energy_index_raw",)
    ),
    MarketIndex(
        "exchange", "exchange_rate_index", "exchange_rate_index", ("eur_usd",), 4
    ),
)


def build_market_indices(
    observations: DataFrame,
    window: AnalysisWindow = AnalysisWindow(),
    metal_weights: Mapping[str, float] = METAL_WEIGHTS,
) -> DataFrame:
    """Build a wide table of the three indices, their series and sources, with one row per month."""
    if set(metal_weights) != set(METAL_WEIGHTS):
        raise ValueError(
            f"Metal weights are needed for exactly: {', '.join(METAL_WEIGHTS)}"
        )
    basket_rows = [
        (index.dataset, series, float(metal_weights.get(series, 1.0)))
        for index in MARKET_INDICES
        for series in index.series
    ]
    baskets = create_literal_table(
        observations.sparkSession, basket_rows, INPUT_TABLES["index_baskets"]
    )
    core_observations = observations.filter(
        col("series_id").isin([series for _, series, _ in basket_rows])
    )
    means = materialize(monthly_means(core_observations, window), "monthly-means")

    agg_exprs = dict(YEAR_AND_MONTH)
    for index in MARKET_INDICES:
        for series in index.series:
            value_expr = f"max(IF(series_id = '{series}', value, NULL))"
            agg_exprs[series] = round_half_even(value_expr, index.series_places)
        agg_exprs[index.column] = index_value(f"dataset = '{index.dataset}'")
        agg_exprs[index.source_column] = (
            f"max(IF(dataset = '{index.dataset}', source, NULL))"
        )
    contributions = compute_monthly_contributions(
        select_sources(baskets, means), means, window
    )
    return materialize(aggregate(contributions, ["date"], **agg_exprs), "market")


def select_index_table(market: DataFrame, index: MarketIndex) -> DataFrame:
    """Select one index from the ``build_market_indices`` output as a small table sorted by date."""
    measures = [*index.series, index.column, f"{index.source_column} AS source"]
    return (
        market.selectExpr(*MONTH_COLUMNS, *measures)
        .coalesce(1)
        .sortWithinPartitions("date")
    )


def join_index_tables(tables: Mapping[MarketIndex, DataFrame]) -> DataFrame:
    """Rejoin the ``select_index_table`` outputs, dropping months missing from any table."""
    renamed = [
        table.withColumnRenamed("source", index.source_column)
        for index, table in tables.items()
    ]
    return reduce(lambda left, right: left.join(right, MONTH_COLUMNS), renamed)


def trend_lines(market: DataFrame) -> DataFrame:
    """Return the three metals and three indices in long format, each starting at 100."""
    base_exprs = {
        f"base_{series}": f"min_by({series}, date)" for series in METAL_WEIGHTS
    }
    metal_exprs = {
        series.removesuffix("_usd_ton"): f"try_divide({series}, base_{series}) * 100"
        for series in METAL_WEIGHTS
    }
    rebased = with_derived_columns(
        with_group_aggregates(market, [], **base_exprs), **metal_exprs
    )
    return rebased.unpivot(
        "date", [*metal_exprs, *INDEX_COLUMNS], "line_name", "index_value"
    )

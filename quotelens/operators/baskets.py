"""Weighted baskets of market series, and source selection between live and fallback feeds.

A basket table has one row per ``dataset`` and ``series_id``, with the series' ``weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.config import AnalysisWindow
from quotelens.functions.calendar import months_in_window
from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import finite, round_half_even
from quotelens.functions.statistics import pearson, stable_mean
from quotelens.operators.joins import (
    join_dimension,
    join_salted,
    materialize_and_broadcast_if_small,
)
from quotelens.operators.ordering import top_n_per_group
from quotelens.operators.series import SERIES_KEY, complete_series
from quotelens.session import materialize


def select_sources(baskets: DataFrame, available_series: DataFrame) -> DataFrame:
    """Add ``is_live`` for each series, and the ``source`` of its dataset.

    ``available_series`` has any number of rows per series and feed with usable data. If any series
    lacks live data, its whole dataset uses the fallback, so an index never mixes feeds.
    """
    live_series = aggregate(
        available_series.filter("feed = 'live'"), ["series_id"], is_live="true"
    )
    members = join_dimension(
        baskets, live_series, "series_id", "left", spread_by=["dataset"]
    )
    members = members.fillna({"is_live": False})
    sources = aggregate(
        members, ["dataset"], source="IF(bool_and(is_live), 'live', 'fallback')"
    )
    joined = join_dimension(
        members, sources, "dataset", "inner", ["series_id"], origin=baskets
    )
    return materialize(joined, "basket-members")


def select_source_observations(
    observations: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Return each dataset's observations, filtered to its selected source."""
    members = select_sources(baskets, observations)
    # Observations have no unique key, so the salt includes the partition id to spread duplicates.
    salt_exprs = ["date", "value", "spark_partition_id()"]
    joined = join_dimension(observations, members, "series_id", "inner", salt_exprs)
    return joined.filter("feed = source").select(
        "dataset", "series_id", "source", "date", "value"
    )


def compute_monthly_contributions(
    members: DataFrame, means: DataFrame, window: AnalysisWindow
) -> DataFrame:
    """Expand each ``select_sources`` row to one per month, with ``value`` and ``contribution``."""
    series = complete_series(means, window).withColumnRenamed("feed", "source")
    member_months = with_derived_columns(
        members, date=f"explode({months_in_window(window)})"
    )
    # Force a sort-merge join: the planner ignores gap-filled months and might broadcast the series.
    joined = join_salted(
        member_months,
        series.hint("merge"),
        "series_id",
        "left",
        ["dataset"],
        members,
        ["source", "date"],
    )
    return with_derived_columns(joined, contribution=f"{finite('weight')} * rebased")


def index_value(is_member: str = "true") -> str:
    """Return SQL that sums monthly contributions into an index, or null if any is missing."""
    is_complete = f"count_if({is_member} AND contribution IS NULL) = 0"
    return f"IF({is_complete}, {round_half_even(f'sum(IF({is_member}, contribution, NULL))', 2)}, NULL)"


def compute_basket_indices(
    members: DataFrame, means: DataFrame, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Compute ``index_value`` per dataset and month from ``select_sources`` and ``monthly_means``."""
    contributions = compute_monthly_contributions(members, means, window)
    return aggregate(
        contributions, ["dataset", "date", "source"], index_value=index_value()
    )


def describe_baskets(
    members: DataFrame, means: DataFrame, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Return one row per dataset with the lineage and completeness of its index."""
    counts = aggregate(means, SERIES_KEY, n="sum(n_observations)")
    counts = counts.withColumnRenamed("feed", "source")
    lineage = aggregate(
        join_dimension(
            members, counts, "series_id", "left", ["dataset"], also_on=["source"]
        ),
        ["dataset", "source"],
        series_ids="sort_array(collect_list(series_id))",
        failed_series="sort_array(collect_list(IF(is_live, NULL, series_id)))",
        n_observations="coalesce(sum(n), 0)",
    )
    indices = compute_basket_indices(members, means, window)
    return with_derived_columns(
        lineage.join(
            aggregate(indices, ["dataset"], n_months="count(index_value)"), "dataset"
        ),
        window_start=f"DATE '{window.start}'",
        window_end=f"DATE '{window.end}'",
        index_base_date=f"DATE '{window.start}'",
    )


def find_index_extremes(indices: DataFrame) -> DataFrame:
    """Return the peak and trough of each index, breaking ties by earliest month."""
    return aggregate(
        indices.filter("index_value IS NOT NULL"),
        ["dataset"],
        peak_date="min_by(date, struct(-index_value, date))",
        peak_value="max(index_value)",
        peak_change_pct="max(index_value) - 100",
        trough_date="min_by(date, struct(index_value, date))",
        trough_value="min(index_value)",
        trough_change_pct="min(index_value) - 100",
    )


def find_most_correlated_indices(
    quotes: DataFrame, indices: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the indices most correlated with each component's monthly mean price.

    Quotes are aggregated to one row per catalogued component and month before the join, so the
    cost scales with the sum of the two input sizes rather than their product.
    """
    prices = aggregate(
        quotes, ["component_type", "date"], price=stable_mean("unit_price")
    )
    joined = indices.filter("index_value IS NOT NULL").join(
        materialize_and_broadcast_if_small(prices), "date"
    )
    correlations = aggregate(
        joined,
        ["component_type", "dataset"],
        n_months="count(*)",
        pearson_r=pearson("index_value", "price"),
    ).filter("n_months >= 3 AND pearson_r IS NOT NULL")
    order_by = f"{round_half_even('pearson_r', 6)} DESC, dataset"
    top_indices = top_n_per_group(
        correlations, ["component_type"], order_by, top_n, "driver_rank"
    )
    return top_indices.select(
        "component_type", "driver_rank", "dataset", "n_months", "pearson_r"
    )

"""Descriptive reports on quoted prices.

Unpartitioned windows are used only on aggregates with one row per catalogued component or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import finite, round_half_even
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.operators.ordering import with_group_row_number
from quotelens.operators.outliers import FENCES
from quotelens.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantiles_from_counts,
    value_counts,
)
from quotelens.session import materialize

# Sketch sizes: about 0.1% rank error for quartiles and 0.8% error for distinct supplier counts.
_QUANTILE_ACCURACY = 1000
_DISTINCT_LOG_BUCKETS = 14


def summarize_quote_log(raw_quotes: DataFrame) -> DataFrame:
    """Summarize the raw log in one row: row count, distinct counts, award rate and median price."""
    scoped_quotes = with_derived_columns(raw_quotes, scope="'all'")
    median = exact_quantiles(scoped_quotes, ["scope"], finite("unit_price"), median=0.5)
    return raw_quotes.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT supplier_id) AS n_suppliers",
        "count(DISTINCT component_type) AS n_components",
        "count(DISTINCT year, month) AS n_months",
        "avg(final_awarded) AS awarded_share",
    ).withColumn("median_unit_price", median.selectExpr("max(median)").scalar())


def rank_medians(quotes: DataFrame) -> DataFrame:
    """Rank components and countries separately by descending median price in whole euros."""
    labelled = quotes.selectExpr(
        "stack(2, 'component', component_type, 'country', country) AS (kind, label)",
        "unit_price",
    )
    medians = exact_quantiles(
        labelled, ["kind", "label"], "unit_price", median_price=0.5
    )
    rounded = with_derived_columns(
        medians, median_price=round_half_even("median_price", 0)
    )
    with_sort_key = with_derived_columns(rounded, dearest_first="-median_price")
    ranked = with_group_row_number(
        with_sort_key, ["kind"], ["dearest_first", "label"], "price_rank"
    )
    return ranked.drop("dearest_first")


def price_boxes(quotes: DataFrame) -> DataFrame:
    """Compute box plot statistics per component: quartiles, whiskers and outlier counts."""
    group_keys = ["component_type"]
    counts = materialize(value_counts(quotes, group_keys, "unit_price"), "value-counts")
    fences = with_derived_columns(
        quantiles_from_counts(counts, group_keys, **QUARTILES), **FENCES
    )
    box_stats = aggregate(
        counts.join(materialize_and_broadcast_if_small(fences), group_keys),
        group_keys,
        n_quotes="sum(n)",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_low="min(IF(value >= low_fence, least(value, q1), q1))",
        whisker_high="max(IF(value <= high_fence, greatest(value, q3), q3))",
        n_low_outliers="sum(IF(value < low_fence, n, 0))",
        n_high_outliers="sum(IF(value > high_fence, n, 0))",
    )
    rank_expr = "row_number() OVER (ORDER BY median_price DESC, component_type)"
    return box_stats.selectExpr(
        "component_type",
        f"bigint({rank_expr}) AS price_rank",
        "* EXCEPT (component_type)",
    )


def volatility_by_contract(raw_quotes: DataFrame) -> DataFrame:
    """Average the per-component price coefficient of variation for each contract type."""
    prices = raw_quotes.selectExpr(
        "component_type", "contract_type", f"{finite('unit_price')} AS price"
    )
    component_variation = aggregate(
        prices.dropna(),
        ["component_type", "contract_type"],
        variation="try_divide(stddev_samp(price), avg(price))",
    )
    return aggregate(
        component_variation,
        ["contract_type"],
        n_components="count(variation)",
        price_cv=round_half_even("avg(variation)", 3),
    )


def compare_prices_to_indices(quotes: DataFrame) -> DataFrame:
    """Compute monthly mean prices, rebased to the first month, and the mean quoted indices."""
    monthly = aggregate(
        quotes.filter("date IS NOT NULL"),
        ["date"],
        n_quotes="count(*)",
        avg_price="avg(unit_price)",
        avg_raw_material_index="avg(raw_material_index)",
        avg_energy_cost_index="avg(energy_cost_index)",
    )
    return monthly.selectExpr(
        "date",
        "n_quotes",
        "avg_price",
        "avg_price / first(avg_price) OVER (ORDER BY date) * 100 AS price_index",
        "avg_raw_material_index",
        "avg_energy_cost_index",
    )


def approx_market_summary(quotes: DataFrame) -> DataFrame:
    """Estimate price quartiles and supplier counts per component, by quarter and overall."""
    period_quotes = with_derived_columns(
        quotes, period="explode(array(quarter, 'all'))"
    ).filter("period IS NOT NULL")
    probabilities = ", ".join(map(str, QUARTILES.values()))
    supplier_sketch = f"hll_sketch_agg(xxhash64(supplier_id), {_DISTINCT_LOG_BUCKETS})"
    estimates = aggregate(
        period_quotes,
        ["component_type", "period"],
        n_quotes="count(*)",
        n_suppliers=f"hll_sketch_estimate({supplier_sketch})",
        quartiles=f"approx_percentile(unit_price, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quartiles = {name: col("quartiles")[idx] for idx, name in enumerate(QUARTILES)}
    return estimates.withColumns(quartiles).drop("quartiles")

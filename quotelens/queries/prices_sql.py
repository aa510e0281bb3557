"""The price queries in DuckDB SQL."""

from quotelens.queries.common_sql import median, round_half_even
from quotelens.queries.market_sql import BASKET_INDICES
from quotelens.queries.quotes_sql import CLEAN_QUOTES, PROCESSED_QUOTES, RAW_QUOTES


def _linear_regression_sql(x: str, y: str) -> str:
    has_x_variance = f"count(DISTINCT {x}) > 1"
    return f"""count({x}) AS n_quotes,
    CASE WHEN {has_x_variance} AND regr_syy({y}, {x}) > 0 THEN corr({y}, {x}) END AS pearson_r,
    CASE WHEN {has_x_variance} THEN regr_slope({y}, {x}) END AS slope,
    CASE WHEN {has_x_variance} THEN regr_intercept({y}, {x}) END AS intercept"""


_QUOTES_WITH_IQR_BOUNDS = f"""
    SELECT *, quantile_cont(unit_price, 0.25) OVER (PARTITION BY component_type) AS q1,
        quantile_cont(unit_price, 0.75) OVER (PARTITION BY component_type) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-6 AS low, q3 + 1.5 * (q3 - q1) + 1e-6 AS high
    FROM ({CLEAN_QUOTES})"""

DATASET_SUMMARY = f"""
SELECT count(*) AS n_rows, count(DISTINCT supplier_id) AS n_suppliers,
    count(DISTINCT component_type) AS n_components,
    count(DISTINCT year || '/' || month) AS n_months, avg(final_awarded) AS awarded_share,
    median(unit_price) AS median_unit_price
FROM ({RAW_QUOTES})"""

MEDIAN_PRICE = f"""
WITH clean AS ({CLEAN_QUOTES}),
labelled AS (
    SELECT 'component' AS kind, component_type AS label, unit_price FROM clean
    UNION ALL SELECT 'country', country, unit_price FROM clean),
medians AS (
    SELECT kind, label, {round_half_even(median("unit_price"), 0)} AS median_price
    FROM labelled GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY median_price DESC, label) AS price_rank
FROM medians"""

PRICE_DISTRIBUTION = f"""
SELECT component_type,
    row_number() OVER (ORDER BY median(unit_price) DESC, component_type) AS price_rank,
    count(*) AS n_quotes, q1, median(unit_price) AS median_price, q3,
    least(q1, min(unit_price) FILTER (unit_price BETWEEN low AND high)) AS whisker_low,
    greatest(q3, max(unit_price) FILTER (unit_price BETWEEN low AND high)) AS whisker_high,
    count(*) FILTER (unit_price < low) AS n_low_outliers,
    count(*) FILTER (unit_price > high) AS n_high_outliers
FROM ({_QUOTES_WITH_IQR_BOUNDS}) GROUP BY component_type, q1, q3"""

PRICE_OUTLIERS = f"""
SELECT row_no, quote_id, supplier_id, component_type, unit_price,
    if(unit_price < low, 'low', 'high') AS side, if(unit_price < low, low, high) AS fence
FROM ({_QUOTES_WITH_IQR_BOUNDS}) WHERE unit_price < low OR unit_price > high"""

CONTRACT_VOLATILITY = f"""
SELECT contract_type, count(cv) AS n_components, {round_half_even("avg(cv)", 3)} AS price_cv
FROM (
    SELECT component_type, contract_type, stddev_samp(unit_price) / nullif(avg(unit_price), 0) AS cv
    FROM ({RAW_QUOTES})
    WHERE component_type IS NOT NULL AND contract_type IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL"""

MONTHLY_COMOVEMENT = f"""
SELECT date, count(*) AS n_quotes, avg(unit_price) AS avg_price,
    100 * avg(unit_price) / first_value(avg(unit_price)) OVER (ORDER BY date) AS price_index,
    avg(raw_material_index) AS avg_raw_material_index,
    avg(energy_cost_index) AS avg_energy_cost_index
FROM ({PROCESSED_QUOTES}) WHERE date IS NOT NULL GROUP BY date"""

MATERIAL_SENSITIVITY = f"""
SELECT component_type, {_linear_regression_sql("raw_material_index", "unit_price")}
FROM ({CLEAN_QUOTES}) GROUP BY ALL"""

SCALE_ECONOMIES = f"""
SELECT {_linear_regression_sql("ln(order_volume)", "price_ratio_vs_median")} FROM ({PROCESSED_QUOTES})"""

PRICE_DRIVER_SCREEN = f"""
WITH prices AS (
    SELECT component_type, date, avg(unit_price) AS price FROM ({PROCESSED_QUOTES}) GROUP BY ALL),
fits AS (
    SELECT component_type, dataset, count(*) AS n_months, corr(price, index_value) AS pearson_r
    FROM prices JOIN ({BASKET_INDICES}) USING (date) WHERE index_value IS NOT NULL GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT price) > 1 AND count(DISTINCT index_value) > 1)
SELECT component_type,
    row_number() OVER (PARTITION BY component_type ORDER BY round(pearson_r, 6) DESC, dataset)
        AS driver_rank,
    dataset, n_months, pearson_r
FROM fits QUALIFY driver_rank <= 5"""

"""DuckDB SQL equivalents of the market series queries."""

from quotelens.queries.common_sql import finite_or_null, number, round_half_even

_MONTHS = "SELECT step, (DATE '2022-01-01' + to_months(step))::DATE AS date FROM range(36) t(step)"

SERIES_INGEST = f"""
SELECT * FROM (
    SELECT series_id, feed, TRY_CAST(trim(obs_date) AS DATE) AS date, {number("obs_value")} AS value
    FROM market_series WHERE regexp_full_match(obs_date, ' *[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] *'))
WHERE date >= '0001-01-01' AND value IS NOT NULL"""

MONTHLY_SERIES = f"""
WITH observations AS ({SERIES_INGEST}),
means AS (
    SELECT series_id, feed, date_trunc('month', date)::DATE AS date, count(*) AS n, avg(value) AS v
    FROM observations GROUP BY ALL),
grid AS (FROM (SELECT DISTINCT series_id, feed FROM observations), ({_MONTHS})),
flanked AS (
    SELECT *,
        max(step) FILTER (n > 0) OVER behind AS i0, arg_max(v, step) OVER behind AS v0,
        min(step) FILTER (n > 0) OVER ahead AS i1, arg_min(v, step) OVER ahead AS v1
    FROM grid LEFT JOIN means USING (series_id, feed, date)
    WINDOW behind AS (PARTITION BY series_id, feed ORDER BY step),
        ahead AS (PARTITION BY series_id, feed ORDER BY step DESC)),
filled AS (
    SELECT *, coalesce(v, v0 + (v1 - v0) * (step - i0) / nullif(i1 - i0, 0), v0, v1) AS value
    FROM flanked)
SELECT series_id, feed, date, year(date) AS year, month(date) AS month,
    coalesce(n, 0) AS n_observations, value,
    value / nullif(max(value) FILTER (step = 0) OVER (PARTITION BY series_id, feed), 0) * 100
        AS rebased
FROM filled"""


def _basket_members_sql(baskets_table: str) -> str:
    return f"""
    SELECT *, CASE WHEN bool_and(is_live) OVER (PARTITION BY dataset) THEN 'live' ELSE 'fallback'
        END AS source
    FROM (
        SELECT *, series_id IN (SELECT series_id FROM ({SERIES_INGEST}) WHERE feed = 'live')
            AS is_live
        FROM {baskets_table})"""


def _member_months_sql(baskets_table: str) -> str:
    return f"""
    SELECT slot.*, s.value, {finite_or_null("slot.weight")} * s.rebased AS term
    FROM (FROM ({_basket_members_sql(baskets_table)}), ({_MONTHS})) slot LEFT JOIN ({MONTHLY_SERIES}) s
        ON s.series_id = slot.series_id AND s.feed = slot.source AND s.date = slot.date"""


_INDEX_VALUE = (
    f"CASE WHEN count(term) = count(*) THEN {round_half_even('sum(term)', 2)} END"
)
_CORE_BASKETS = """(VALUES
    ('commodity', 'aluminum_usd_ton', 0.45e0), ('commodity', 'copper_usd_ton', 0.30e0),
    ('commodity', 'iron_ore_usd_ton', 0.25e0), ('energy', 'energy_index_raw', 1e0),
    ('exchange', 'eur_usd', 1e0)) core(dataset, series_id, weight)"""

MARKET_ACQUISITION = f"""
WITH indices AS (
    SELECT dataset, date, source, {_INDEX_VALUE} AS index_value,
        map(list(series_id), list(value)) AS series
    FROM ({_member_months_sql(_CORE_BASKETS)}) GROUP BY ALL)
SELECT date, year(date) AS year, month(date) AS month,
    {round_half_even("c.series['aluminum_usd_ton']", 2)} AS aluminum_usd_ton,
    {round_half_even("c.series['copper_usd_ton']", 2)} AS copper_usd_ton,
    {round_half_even("c.series['iron_ore_usd_ton']", 2)} AS iron_ore_usd_ton,
    c.index_value AS raw_material_index, c.source AS commodity_source,
    {round_half_even("e.series['energy_index_raw']", 2)} AS energy_index_raw,
    e.index_value AS energy_cost_index, e.source AS energy_source,
    {round_half_even("x.series['eur_usd']", 4)} AS eur_usd,
    x.index_value AS exchange_rate_index, x.source AS exchange_source
FROM indices c JOIN indices e USING (date) JOIN indices x USING (date)
WHERE c.dataset = 'commodity' AND e.dataset = 'energy' AND x.dataset = 'exchange'"""

SOURCE_FAILOVER = f"""
SELECT dataset, series_id, source, date, value
FROM ({_basket_members_sql("index_baskets")}) JOIN ({SERIES_INGEST}) USING (series_id) WHERE feed = source"""

BASKET_INDICES = f"""
SELECT dataset, date, source, {_INDEX_VALUE} AS index_value
FROM ({_member_months_sql("index_baskets")}) GROUP BY ALL"""

PROVENANCE_MANIFEST = f"""
WITH lists AS (
    SELECT dataset, source, list(series_id ORDER BY series_id) AS series_ids,
        coalesce(list(series_id ORDER BY series_id) FILTER (NOT is_live), []) AS failed_series
    FROM ({_basket_members_sql("index_baskets")}) GROUP BY ALL),
sizes AS (SELECT dataset, count(*) AS n FROM ({SOURCE_FAILOVER}) GROUP BY ALL),
months AS (SELECT dataset, count(index_value) AS n_months FROM ({BASKET_INDICES}) GROUP BY ALL)
SELECT lists.*, coalesce(n, 0) AS n_observations, n_months, DATE '2022-01-01' AS window_start,
    DATE '2024-12-01' AS window_end, DATE '2022-01-01' AS index_base_date
FROM lists LEFT JOIN sizes USING (dataset) JOIN months USING (dataset)"""

MACRO_TREND = f"""
SELECT date, line_name, index_value FROM (
    SELECT date,
        100 * aluminum_usd_ton / nullif(first_value(aluminum_usd_ton) OVER w, 0) AS aluminum,
        100 * copper_usd_ton / nullif(first_value(copper_usd_ton) OVER w, 0) AS copper,
        100 * iron_ore_usd_ton / nullif(first_value(iron_ore_usd_ton) OVER w, 0) AS iron_ore,
        raw_material_index, energy_cost_index, exchange_rate_index
    FROM ({MARKET_ACQUISITION}) WINDOW w AS (ORDER BY date))
UNPIVOT INCLUDE NULLS (index_value FOR line_name IN (
    aluminum, copper, iron_ore, raw_material_index, energy_cost_index, exchange_rate_index))"""

MACRO_EXTREMES = f"""
SELECT dataset,
    first(date ORDER BY index_value DESC, date) AS peak_date, max(index_value) AS peak_value,
    max(index_value) - 100 AS peak_change_pct,
    first(date ORDER BY index_value, date) AS trough_date, min(index_value) AS trough_value,
    min(index_value) - 100 AS trough_change_pct
FROM ({BASKET_INDICES}) WHERE index_value IS NOT NULL GROUP BY ALL"""

COVERAGE_GRID = f"""
WITH entries AS (
    SELECT DISTINCT supplier_id, unnest(served_components) AS component_type
    FROM supplier_register),
offers AS (
    SELECT supplier_id, component_type FROM supplier_register
    LEFT JOIN (FROM entries WHERE component_type IS NOT NULL) USING (supplier_id))
SELECT offers.*, year, month, raw_material_index, energy_cost_index, exchange_rate_index
FROM offers, ({MARKET_ACQUISITION})"""

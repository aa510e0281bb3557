"""DuckDB SQL equivalents of the benchmark queries."""

from quotelens.queries.common_sql import clip, finite_or_null, median, round_half_even
from quotelens.queries.market_sql import COVERAGE_GRID, MARKET_ACQUISITION
from quotelens.queries.quotes_sql import CLEAN_QUOTES, PROCESSED_QUOTES, RAW_QUOTES


def _excess_sql(column: str, threshold: float) -> str:
    return clip(f"{column}::DOUBLE - {threshold}", 0)


def _enrich_sql(quotes_query: str) -> str:
    return f"""
    SELECT q.*, k.* EXCLUDE (component_type), c.* EXCLUDE (country, region),
        t.price_mult AS contract_price_mult, t.volume_mult,
        s.archetype, {finite_or_null("s.base_capacity")} AS base_capacity,
        coalesce({finite_or_null("s.price_offset")}, 0) AS price_offset,
        coalesce({finite_or_null("s.quality_offset")}, 0) AS quality_offset,
        a.price_mult AS archetype_price_mult, a.* EXCLUDE (archetype, price_mult),
        coalesce({finite_or_null("r.region_prior")}, 0) AS region_prior
    FROM ({quotes_query}) q
    LEFT JOIN component_catalog k ON k.component_type = q.component_type
    LEFT JOIN country_reference c ON c.country = q.country
    LEFT JOIN contract_terms t ON t.contract_type = q.contract_type
    LEFT JOIN supplier_register s ON s.supplier_id = q.supplier_id
    LEFT JOIN supplier_archetypes a ON a.archetype = s.archetype
    LEFT JOIN region_priors r ON r.region = q.region"""


def should_cost_sql(quotes_query: str) -> str:
    """Return SQL that adds the eight price factors and the expected price to ``quotes_query``."""
    factor_product = """material_factor * energy_factor * capacity_factor * fx_factor
        * scale_factor * landed_factor * contract_factor * archetype_factor"""
    return f"""
    SELECT *, {round_half_even(f"base_price * {clip(factor_product, 0.30)}", 2)} AS expected_price,
        unit_price - expected_price AS price_gap
    FROM (
        SELECT *,
            1 + material_beta * (raw_material_index / 100 - 1) AS material_factor,
            1 + energy_beta * (energy_cost_index / 100 - 1) AS energy_factor,
            1 + capacity_beta * (supplier_capacity_utilization - 0.8) / 0.2 AS capacity_factor,
            1 + CASE WHEN currency = 'EUR' THEN 0.04 ELSE 0.28 END
                * (100 / nullif(exchange_rate_index, 0) - 1) AS fx_factor,
            CASE WHEN order_volume > 0 THEN pow(order_volume / 1000, -0.06) END AS scale_factor,
            1 + 0.06e0 * distance_to_germany_km / 5000 AS landed_factor,
            contract_price_mult AS contract_factor,
            archetype_price_mult * (1 + price_offset) AS archetype_factor
        FROM ({_enrich_sql(quotes_query)}))"""


_UTILIZATION = "supplier_capacity_utilization"
_EXPECTED_FREIGHT_EXPR = """CASE WHEN energy_cost_index > 0 AND order_volume > 0 THEN distance_to_germany_km
    * 0.018e0 * weight_factor * (energy_cost_index / 100) * sqrt(order_volume) END"""
_SEASONALITY_EXPR = (
    "CASE WHEN month BETWEEN 1 AND 12 THEN 0.04 * sin(2 * pi() * month / 12) END"
)
_EXPECTED_LEAD_TIME_EXPR = f"6 + distance_to_germany_km / 350 + lead_adj + 60 * {_excess_sql(_UTILIZATION, 0.88)}"
_EXPECTED_ON_TIME_RATE_EXPR = f"""otd + 0.01 * quality_offset - 0.25 * {_excess_sql(_UTILIZATION, 0.9)}
    - 0.0009 * {_excess_sql("lead_time_days", 30)}"""
_EXPECTED_DEFECT_RATE_EXPR = f"defect * (1 + 0.8 * {_excess_sql(_UTILIZATION, 0.88)}) * (1 - 0.08 * quality_offset)"
_EXPECTED_RISK_EXPR = f"""country_risk_score + risk_adj + 0.15 * {_excess_sql("lead_time_days", 30)}
    + 12 * {_excess_sql(_UTILIZATION, 0.92)} / 0.08"""


def _benchmark_sql(enriched_query: str) -> str:
    return f"""
    SELECT *,
        logistics_cost - expected_logistics_cost AS logistics_gap,
        order_volume - planned_volume AS volume_gap,
        {_UTILIZATION} - planned_utilization AS utilization_gap,
        lead_time_days - expected_lead_days AS lead_gap_days,
        on_time_delivery_rate - expected_on_time_rate AS on_time_gap,
        defect_rate - expected_defect_rate AS defect_gap,
        {round_half_even(clip("0.55 * expected_defect_rate", 0.0002, 0.12), 4)} AS expected_warranty_rate,
        warranty_claim_rate - expected_warranty_rate AS warranty_gap,
        risk_score_external - expected_risk_score AS risk_gap,
        sustainability_score - expected_sustainability_score AS sustainability_gap
    FROM (
        SELECT *,
            {round_half_even(_EXPECTED_FREIGHT_EXPR, 2)} AS expected_logistics_cost,
            {clip(round_half_even("base_volume * volume_mult", 0), 10)}::BIGINT AS planned_volume,
            {round_half_even(clip(f"base_capacity + {_SEASONALITY_EXPR}", 0.55, 0.99), 3)} AS planned_utilization,
            {round_half_even(clip(_EXPECTED_LEAD_TIME_EXPR, 3, 120), 0)}::BIGINT AS expected_lead_days,
            {round_half_even(clip(_EXPECTED_ON_TIME_RATE_EXPR, 0.55, 0.999), 4)} AS expected_on_time_rate,
            {round_half_even(clip(_EXPECTED_DEFECT_RATE_EXPR, 0.0005, 0.15), 4)} AS expected_defect_rate,
            {round_half_even(clip(_EXPECTED_RISK_EXPR, 1, 99), 1)} AS expected_risk_score,
            {round_half_even(clip("sustain + region_prior + 3 * quality_offset", 10, 99), 1)}
                AS expected_sustainability_score
        FROM ({enriched_query}))"""


_BENCHMARKED_RAW_QUOTES = _benchmark_sql(_enrich_sql(RAW_QUOTES))

ENRICH_QUOTES = f"""
SELECT row_no, quote_id, supplier_id, category, base_price, material_beta, energy_beta,
    capacity_beta, weight_factor, base_volume, supplier_region, currency, distance_to_germany_km,
    country_risk_score, contract_price_mult, volume_mult, archetype, base_capacity, price_offset,
    quality_offset, archetype_price_mult, otd, defect, risk_adj, sustain, lead_adj, region_prior
FROM ({_enrich_sql(RAW_QUOTES)})"""

SHOULD_COST = f"""
SELECT row_no, quote_id, unit_price, material_factor, energy_factor, capacity_factor, fx_factor,
    scale_factor, landed_factor, contract_factor, archetype_factor, expected_price, price_gap
FROM ({should_cost_sql(CLEAN_QUOTES)})"""

OVERPRICED_QUOTES = f"""
SELECT row_no, quote_id, supplier_id, component_type, unit_price, expected_price,
    100 * (unit_price / expected_price - 1) AS excess_pct, price_gap * order_volume AS excess_value
FROM ({should_cost_sql(CLEAN_QUOTES)})
WHERE expected_price > 0 AND unit_price - expected_price * 1.1 > 1e-6"""

SHOULD_COST_ACCURACY = f"""
SELECT component_type, contract_type, count(*) AS n_quotes, avg(abs(price_gap)) AS mae,
    sqrt(avg(price_gap ** 2)) AS rmse,
    1 - avg(price_gap ** 2) / nullif(var_pop(unit_price), 0) AS r2,
    100 * avg(abs(price_gap) / unit_price) AS mape_pct
FROM ({should_cost_sql(CLEAN_QUOTES)})
WHERE expected_price IS NOT NULL AND unit_price > 0.01 GROUP BY ALL"""

MARKET_COST_ATTRIBUTION = f"""
SELECT component_type, quarter, count(*) AS n_quotes, sum(total_order_value) AS spend,
    sum(total_order_value * (1 - 1 / material_factor)) AS material_effect,
    sum(total_order_value * (1 - 1 / energy_factor)) AS energy_effect,
    sum(total_order_value * (1 - 1 / fx_factor)) AS fx_effect,
    sum(total_order_value * (1 - 1 / (material_factor * energy_factor * fx_factor)))
        AS market_effect
FROM ({should_cost_sql(PROCESSED_QUOTES)})
WHERE quarter IS NOT NULL AND total_order_value IS NOT NULL
    AND material_factor > 0 AND energy_factor > 0 AND fx_factor > 0
GROUP BY ALL"""

MARKET_STRESS_TEST = f"""
SELECT supplier_id, component_type, max(n_quotes) AS n_quotes, max(spend) AS spend,
    min(total) AS best_spend, quantile_cont(total, 0.95) AS stressed_spend,
    max(total) AS worst_spend, first(date ORDER BY total DESC, date) AS worst_date
FROM (
    SELECT supplier_id, component_type, m.date, count(*) AS n_quotes,
        sum(total_order_value) AS spend,
        sum(total_order_value * (1 + material_beta * (m.raw_material_index / 100 - 1))
            * (1 + energy_beta * (m.energy_cost_index / 100 - 1))
            * (1 + CASE WHEN currency = 'EUR' THEN 0.04 ELSE 0.28 END
                * (100 / m.exchange_rate_index - 1))
            / (material_factor * energy_factor * fx_factor) ORDER BY row_no) AS total
    FROM ({should_cost_sql(PROCESSED_QUOTES)}) q
    LEFT JOIN ({MARKET_ACQUISITION}) m
        ON m.raw_material_index > 0 AND m.energy_cost_index > 0 AND m.exchange_rate_index > 0
    WHERE quarter IS NOT NULL AND total_order_value IS NOT NULL
        AND material_factor > 0 AND energy_factor > 0 AND fx_factor > 0
    GROUP BY ALL)
GROUP BY ALL"""

SPEND_BRIDGE = f"""
WITH yearly AS (
    SELECT supplier_id, component_type, year, sum(order_volume)::DOUBLE AS v,
        sum(total_order_value) AS s, s / v AS p,
        sum(order_volume * (material_factor * energy_factor * fx_factor)) / v AS m
    FROM ({should_cost_sql(PROCESSED_QUOTES)})
    WHERE quarter IS NOT NULL AND total_order_value IS NOT NULL AND unit_price > 0.01
        AND material_factor > 0 AND energy_factor > 0 AND fx_factor > 0
    GROUP BY supplier_id, component_type, year)
SELECT supplier_id, component_type, year,
    CASE WHEN a.v IS NULL THEN 'new' WHEN b.v IS NULL THEN 'lost' ELSE 'continued' END AS status,
    coalesce(a.s, 0) AS previous_spend, coalesce(b.s, 0) AS spend,
    coalesce((b.v - a.v) * a.p, spend - previous_spend) AS volume_effect,
    coalesce(b.v * a.p * (b.m / a.m - 1), 0) AS market_effect,
    coalesce(b.v * (b.p - a.p * b.m / a.m), 0) AS unexplained_effect
FROM (SELECT * REPLACE (year + 1 AS year) FROM yearly) a
FULL JOIN yearly b USING (supplier_id, component_type, year)
WHERE year IN (2023, 2024)"""

_PRICE_BOOK_GRID = f"""
SELECT g.supplier_id, component_type, contract_type, year, month, country, NULL::TEXT AS region,
    CASE WHEN raw_material_index > 0 THEN raw_material_index END AS raw_material_index,
    CASE WHEN energy_cost_index > 0 THEN energy_cost_index END AS energy_cost_index,
    CASE WHEN exchange_rate_index > 0 THEN exchange_rate_index END AS exchange_rate_index,
    {clip(round_half_even("base_volume * volume_mult", 0), 10)}::BIGINT AS order_volume,
    {round_half_even(clip(f"{finite_or_null('base_capacity')} + {_SEASONALITY_EXPR}", 0.55, 0.99), 3)} AS {_UTILIZATION},
    NULL::DOUBLE AS unit_price
FROM ({COVERAGE_GRID}) g JOIN component_catalog USING (component_type)
JOIN supplier_register USING (supplier_id), contract_terms"""

TARGET_PRICE_BOOK = f"""
WITH book AS (
    SELECT *, {round_half_even("expected_price + expected_logistics_cost / planned_volume", 2)}
        AS landed_unit_cost
    FROM (
        SELECT supplier_id, component_type, contract_type, year, month,
            order_volume AS planned_volume, {_UTILIZATION} AS planned_utilization, expected_price,
            {round_half_even(_EXPECTED_FREIGHT_EXPR, 2)} AS expected_logistics_cost,
            {round_half_even(clip(_EXPECTED_LEAD_TIME_EXPR, 3, 120), 0)}::BIGINT AS expected_lead_days
        FROM ({should_cost_sql(_PRICE_BOOK_GRID)}))),
medians AS (
    SELECT component_type, contract_type, year, month, {median("landed_unit_cost")} AS middle
    FROM book GROUP BY ALL)
SELECT book.*, landed_unit_cost / nullif(middle, 0) AS cost_ratio
FROM book JOIN medians USING (component_type, contract_type, year, month)"""

EXPECTED_LOGISTICS = f"SELECT row_no, expected_logistics_cost, logistics_gap FROM ({_BENCHMARKED_RAW_QUOTES})"

PLANNED_VOLUME_CAPACITY = f"""
SELECT row_no, planned_volume, volume_gap, planned_utilization, utilization_gap FROM ({_BENCHMARKED_RAW_QUOTES})"""

EXPECTED_LEAD_TIME = (
    f"SELECT row_no, expected_lead_days, lead_gap_days FROM ({_BENCHMARKED_RAW_QUOTES})"
)

EXPECTED_DELIVERY = f"SELECT row_no, expected_on_time_rate, on_time_gap FROM ({_BENCHMARKED_RAW_QUOTES})"

EXPECTED_QUALITY = f"""
SELECT row_no, expected_defect_rate, defect_gap, expected_warranty_rate, warranty_gap
FROM ({_BENCHMARKED_RAW_QUOTES})"""

EXPECTED_RISK = (
    f"SELECT row_no, expected_risk_score, risk_gap FROM ({_BENCHMARKED_RAW_QUOTES})"
)

EXPECTED_SUSTAINABILITY = f"""
SELECT row_no, expected_sustainability_score, sustainability_gap FROM ({_BENCHMARKED_RAW_QUOTES})"""

AWARD_PROPENSITY = f"""
WITH clean AS ({CLEAN_QUOTES}),
medians AS (SELECT component_type, {median("unit_price")} AS middle FROM clean GROUP BY ALL)
SELECT row_no, quote_id, unit_price / middle AS price_ratio,
    1 / (1 + exp(-(1.8 * (1 - price_ratio) + 3 * (on_time_delivery_rate - 0.9)
        - 25 * (defect_rate - 0.02) - 0.4))) AS award_probability,
    final_awarded - award_probability AS award_gap
FROM clean JOIN medians USING (component_type)"""

SUPPLIER_BENCHMARK_GAPS = f"""
SELECT supplier_id, count(*) AS n_quotes, avg(price_gap) AS avg_price_gap,
    avg(logistics_gap) AS avg_logistics_gap, avg(lead_gap_days) AS avg_lead_gap_days,
    avg(on_time_gap) AS avg_on_time_gap, avg(defect_gap) AS avg_defect_gap,
    avg(warranty_gap) AS avg_warranty_gap, avg(risk_gap) AS avg_risk_gap,
    avg(sustainability_gap) AS avg_sustainability_gap
FROM ({_benchmark_sql(should_cost_sql(CLEAN_QUOTES))}) GROUP BY ALL"""

"""The final output tables of the streaming jobs in DuckDB SQL."""

from quotelens.queries.benchmarks_sql import should_cost_sql
from quotelens.queries.common_sql import clip
from quotelens.queries.market_sql import SERIES_INGEST
from quotelens.queries.quotes_sql import QUOTE_STATUS, RAW_QUOTES
from quotelens.queries.suppliers_sql import SUPPLIER_SCORECARD

STREAM_QUOTE_INTAKE = f"""
SELECT row_no, quote_id, supplier_id, component_type, {clip("unit_price", 0.01)} AS unit_price,
    count(*) OVER (PARTITION BY quote_id) AS n_copies, {QUOTE_STATUS} AS status
FROM ({RAW_QUOTES}) QUALIFY row_no = min(row_no) OVER (PARTITION BY quote_id)"""

STREAM_SUPPLIER_SCORES = f"""
SELECT supplier_id, supplier_name, country, n_quotes, total_spend, final_supplier_score,
    supplier_category, recommended_action
FROM ({SUPPLIER_SCORECARD})"""

STREAM_PRICE_ALERTS = f"""
SELECT row_no, quote_id, supplier_id, component_type, unit_price, expected_price,
    price_gap * order_volume AS excess_value
FROM ({should_cost_sql(RAW_QUOTES)})
WHERE unit_price > 0 AND order_volume > 0 AND raw_material_index > 0 AND energy_cost_index > 0
    AND exchange_rate_index > 0 AND supplier_capacity_utilization BETWEEN 0 AND 1
    AND unit_price - 1.1 * expected_price > 1e-6"""

STREAM_MONTHLY_SERIES = f"""
SELECT series_id, feed, date_trunc('month', o.date)::DATE AS date, count(*) AS n_observations,
    avg(value) AS mean_value, max(o.date) AS last_observed
FROM ({SERIES_INGEST}) o GROUP BY ALL"""

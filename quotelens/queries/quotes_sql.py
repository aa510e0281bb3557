"""The quote queries in DuckDB SQL."""

from quotelens.queries.common_sql import (
    clip,
    finite_or_null,
    median,
    number,
    round_half_even,
)
from quotelens.queries.market_sql import MARKET_ACQUISITION
from quotelens.schemas import (
    DOUBLE,
    INDEX_COLUMNS,
    LONG,
    PROCESSED_COLUMNS,
    QUOTE_COLUMNS,
    QUOTE_FIELDS,
)

_COLUMNS = ", ".join(QUOTE_COLUMNS)
_FINITE_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}" if dtype == DOUBLE else name
    for name, dtype in QUOTE_FIELDS.items()
)
_FILL_WINDOWS = """
    earlier AS (ORDER BY year NULLS LAST, month NULLS LAST, row_no ROWS UNBOUNDED PRECEDING),
    later AS (ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, row_no DESC
        ROWS UNBOUNDED PRECEDING)"""

RAW_QUOTES = f"SELECT row_no, {_FINITE_COLUMNS} FROM supplier_quotes"

QUOTE_STATUS = """CASE
    WHEN supplier_id IS NULL OR component_type IS NULL OR country IS NULL OR unit_price IS NULL
        THEN 'missing_key'
    WHEN component_type NOT IN (SELECT component_type FROM component_catalog)
        THEN 'unknown_component'
    WHEN contract_type IS NULL OR contract_type NOT IN (SELECT contract_type FROM contract_terms)
        THEN 'unknown_contract'
    ELSE 'accepted' END"""


def _first_copies(quotes_sql: str) -> str:
    return f"SELECT * FROM ({quotes_sql}) QUALIFY row_no = min(row_no) OVER (PARTITION BY quote_id)"


def _clean_quotes_sql(quotes_sql: str) -> str:
    fill_exprs = ", ".join(
        f"""coalesce(last_value(CASE WHEN {name} > 0 THEN {name} END IGNORE NULLS) OVER earlier,
            last_value(CASE WHEN {name} > 0 THEN {name} END IGNORE NULLS) OVER later) AS {name}"""
        for name in INDEX_COLUMNS
    )
    return f"""
    SELECT * FROM (
        SELECT * REPLACE (
            {clip("on_time_delivery_rate", 0, 1)} AS on_time_delivery_rate,
            {clip("defect_rate", 0, 1)} AS defect_rate,
            {clip("warranty_claim_rate", 0, 1)} AS warranty_claim_rate,
            {clip("supplier_capacity_utilization", 0, 1)} AS supplier_capacity_utilization,
            {clip("unit_price", 0.01)} AS unit_price,
            {clip("order_volume", 1)} AS order_volume,
            {fill_exprs})
        FROM ({_first_copies(quotes_sql)}) WINDOW {_FILL_WINDOWS})
    WHERE {QUOTE_STATUS} = 'accepted'"""


def _processed_quotes_sql(quotes_sql: str) -> str:
    return f"""
    WITH clean AS ({_clean_quotes_sql(quotes_sql)}),
    medians AS (SELECT component_type, {median("unit_price")} AS middle FROM clean GROUP BY ALL)
    SELECT clean.*,
        CASE WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
            THEN make_date(year, month, 1) END AS date,
        year(date) || 'Q' || quarter(date) AS quarter,
        {round_half_even("unit_price * order_volume", 2)} AS total_order_value,
        {round_half_even("ln(1 + order_volume)", 4)} AS log_order_volume,
        {round_half_even("unit_price / middle", 4)} AS price_ratio_vs_median,
        {round_half_even("unit_price + logistics_cost / order_volume", 2)} AS landed_unit_cost,
        coalesce(region = 'Europe' AND country IN ('Germany', 'Italy', 'Spain'), false)
            AS is_eur_zone,
        region IS DISTINCT FROM 'Europe' AS is_overseas
    FROM clean JOIN medians USING (component_type)"""


def _cast_field_sql(position: int, name: str) -> str:
    text = f"nullif(fields[{position}], '')"
    if QUOTE_FIELDS[name] == LONG:
        return f"CASE WHEN {number(text)} % 1 = 0 THEN TRY_CAST({text} AS BIGINT) END AS {name}"
    return f"{number(text) if QUOTE_FIELDS[name] == DOUBLE else text} AS {name}"


def _null_count_sql(columns: list[str]) -> str:
    nulls_per_row = " + ".join(f"({name} IS NULL)::INT" for name in columns)
    return f"coalesce(sum({nulls_per_row}), 0)::BIGINT"


CLEAN_QUOTES = _clean_quotes_sql(RAW_QUOTES)

PROCESSED_QUOTES = _processed_quotes_sql(RAW_QUOTES)

PROCESSED_CSV_EXPORT = f"""
SELECT * REPLACE (
    nullif(quote_id, '') AS quote_id, nullif(supplier_id, '') AS supplier_id,
    nullif(supplier_name, '') AS supplier_name, nullif(component_type, '') AS component_type,
    nullif(component_category, '') AS component_category, nullif(country, '') AS country,
    nullif(region, '') AS region, nullif(contract_type, '') AS contract_type)
FROM ({PROCESSED_QUOTES})"""

QUOTE_FILES_LOAD = f"""
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS parts
    FROM quote_file_lines WHERE line_no <> 1 AND replace(line_text, ' ', '') <> ''),
unquoted AS (
    SELECT *, CASE WHEN len(parts) = 24 AND array_to_string(parts, ',') = line_text THEN
        [CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN parts] END AS fields
    FROM split)
SELECT line_id, file_name, line_no,
    CASE WHEN fields IS NULL THEN 'malformed' ELSE 'accepted' END AS status,
    {", ".join(_cast_field_sql(*field) for field in enumerate(QUOTE_COLUMNS, start=1))}
FROM unquoted"""

_UPLOADS = f"SELECT line_id AS row_no, {_COLUMNS} FROM ({QUOTE_FILES_LOAD}) WHERE status='accepted'"
_HISTORY_THEN_UPLOADS = f"""
    SELECT {{'origin': 'history', 'number': row_no}} AS row_no, {_COLUMNS} FROM ({RAW_QUOTES})
    UNION ALL SELECT {{'origin': 'upload', 'number': row_no}}, {_COLUMNS} FROM ({_UPLOADS})"""

QUOTE_FILES_PREPROCESS = _processed_quotes_sql(_UPLOADS)

INCREMENTAL_QUOTE_LOAD = f"""
SELECT row_no.origin AS origin, row_no.number AS source_no, * EXCLUDE (row_no)
FROM ({_processed_quotes_sql(_HISTORY_THEN_UPLOADS)})"""

SUPPLIER_MASTER = """
WITH suppliers AS (
    SELECT *, [c FOR c IN served_components IF c IS NOT NULL] AS served FROM supplier_register)
SELECT supplier_id, supplier_name, country, region, supplier_region, archetype,
    coalesce(len(served), 0) AS n_components_served,
    coalesce(array_to_string(served, '; '), '') AS components_served
FROM suppliers LEFT JOIN country_reference USING (country)"""

SUPPLIER_HISTORY = f"""
WITH taken AS (FROM ({PROCESSED_QUOTES}) WHERE date IS NOT NULL AND supplier_name IS NOT NULL),
months AS (
    SELECT DISTINCT ON (supplier_id, date) supplier_id, date, supplier_name, country
    FROM taken ORDER BY row_no DESC),
changes AS (
    FROM months WINDOW own AS (PARTITION BY supplier_id ORDER BY date)
    QUALIFY lag([supplier_name, country]) OVER own IS DISTINCT FROM [supplier_name, country]),
versions AS (
    SELECT supplier_id, row_number() OVER own AS version_no, supplier_name, country,
        date AS valid_from, lead(date) OVER own AS valid_to
    FROM changes WINDOW own AS (PARTITION BY supplier_id ORDER BY date))
SELECT v.*, max(date) AS last_quoted, count(*) AS n_quotes,
    coalesce(sum(total_order_value), 0) AS spend
FROM versions v JOIN taken t ON t.supplier_id = v.supplier_id
    AND date >= valid_from AND date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL"""

QUOTE_FACT_ASSEMBLY = f"""
SELECT q.row_no, q.quote_id AS source_quote_id, q.* EXCLUDE (row_no) REPLACE (
    printf('QT-%06d', row_number() OVER (
        ORDER BY q.year, q.month, q.supplier_id, q.component_type NULLS LAST, q.row_no))
        AS quote_id,
    s.supplier_name AS supplier_name, s.country AS country, c.region AS region,
    k.category AS component_category, m.raw_material_index AS raw_material_index,
    m.energy_cost_index AS energy_cost_index, m.exchange_rate_index AS exchange_rate_index)
FROM ({RAW_QUOTES}) q
JOIN supplier_register s ON s.supplier_id = q.supplier_id
JOIN ({MARKET_ACQUISITION}) m ON m.year = q.year AND m.month = q.month
LEFT JOIN country_reference c ON c.country = s.country
LEFT JOIN component_catalog k ON k.component_type = q.component_type"""

INDEX_FILL_LINEAGE = " UNION ALL ".join(f"""
    SELECT row_no, '{name}' AS index_name,
        CASE WHEN behind IS NOT NULL THEN 'forward' WHEN ahead IS NOT NULL THEN 'backward'
            ELSE 'none' END AS direction,
        coalesce(behind, ahead) AS donor_row_no,
        (SELECT {name} FROM supplier_quotes d WHERE d.row_no = coalesce(behind, ahead))
            AS filled_value
    FROM (
        SELECT row_no, {name} AS own,
            last_value(CASE WHEN {name} > 0 THEN row_no END IGNORE NULLS) OVER earlier AS behind,
            last_value(CASE WHEN {name} > 0 THEN row_no END IGNORE NULLS) OVER later AS ahead
        FROM ({_first_copies(RAW_QUOTES)}) WINDOW {_FILL_WINDOWS})
    WHERE own IS NULL OR own <= 0""" for name in INDEX_COLUMNS)

REJECTED_QUOTES = f"""
SELECT * FROM (
    SELECT row_no, quote_id, supplier_id,
        CASE WHEN row_no > min(row_no) OVER (PARTITION BY quote_id) THEN 'duplicate'
            ELSE {QUOTE_STATUS} END AS reason
    FROM ({RAW_QUOTES}))
WHERE reason <> 'accepted'"""

DUPLICATE_QUOTE_AUDIT = f"""
SELECT kept.row_no AS kept_row_no, kept.quote_id, count(*) AS n_dropped,
    count(*) FILTER ({" OR ".join(f"kept.{c} IS DISTINCT FROM other.{c}" for c in QUOTE_COLUMNS)})
        AS n_conflicting
FROM ({_first_copies(RAW_QUOTES)}) kept JOIN ({RAW_QUOTES}) other
    ON other.quote_id IS NOT DISTINCT FROM kept.quote_id AND other.row_no > kept.row_no
GROUP BY ALL"""

QUALITY_REPORT = f"""
SELECT 'raw' AS stage, count(*) AS n_rows, 24::BIGINT AS n_columns,
    {_null_count_sql(QUOTE_COLUMNS)} AS null_cells
FROM ({RAW_QUOTES})
UNION ALL
SELECT 'processed', count(*), 32, {_null_count_sql(PROCESSED_COLUMNS)} FROM ({PROCESSED_QUOTES})"""

QUOTE_REFERENCE_AUDIT = f"""
WITH checks(check_name) AS (VALUES ('unknown_supplier'), ('name_differs'), ('country_differs'),
    ('component_not_served'), ('unknown_country'), ('region_differs'), ('category_differs')),
failures AS (
    SELECT q.supplier_id, unnest([
        CASE WHEN s.supplier_id IS NULL THEN 'unknown_supplier'
            WHEN q.supplier_name IS DISTINCT FROM s.supplier_name THEN 'name_differs' END,
        CASE WHEN s.supplier_id IS NOT NULL AND q.country IS DISTINCT FROM s.country
            THEN 'country_differs' END,
        CASE WHEN s.supplier_id IS NOT NULL
            AND NOT coalesce(list_contains(s.served_components, q.component_type), false)
            THEN 'component_not_served' END,
        CASE WHEN c.country IS NULL THEN 'unknown_country'
            WHEN q.region IS DISTINCT FROM c.region THEN 'region_differs' END,
        CASE WHEN q.component_category IS DISTINCT FROM k.category THEN 'category_differs' END
    ]) AS check_name
    FROM ({CLEAN_QUOTES}) q
    LEFT JOIN supplier_register s ON s.supplier_id = q.supplier_id
    LEFT JOIN country_reference c ON c.country = q.country
    JOIN component_catalog k ON k.component_type = q.component_type)
SELECT check_name, count(supplier_id) AS n_quotes, count(DISTINCT supplier_id) AS n_suppliers
FROM checks LEFT JOIN failures USING (check_name) GROUP BY ALL"""

QUOTE_COVERAGE = f"""
WITH offers AS (
    SELECT DISTINCT supplier_id, unnest(served_components) AS component_type
    FROM supplier_register),
quotes AS (FROM ({PROCESSED_QUOTES}) WHERE date BETWEEN '2022-01-01' AND '2024-12-01')
SELECT supplier_id, component_type, count(date) AS n_quotes, count(DISTINCT date) AS months_quoted,
    count(DISTINCT date) / 36 AS coverage, max(date) AS last_quoted
FROM offers LEFT JOIN quotes USING (supplier_id, component_type)
WHERE component_type IS NOT NULL GROUP BY ALL"""

QUOTE_INDEX_AUDIT = f"WITH market AS ({MARKET_ACQUISITION}) " + " UNION ALL ".join(
    f"""
    SELECT m.date, '{name}' AS index_name, m.{name} AS final_value, count(q.row_no) AS n_quotes,
        count(q.row_no) FILTER (q.{name} IS NULL OR q.{name} <= 0) AS n_missing,
        avg(q.{name}) FILTER (q.{name} > 0) AS mean_quoted,
        max(abs(q.{name} - m.{name})) FILTER (q.{name} > 0) AS max_abs_gap
    FROM market m LEFT JOIN ({RAW_QUOTES}) q USING (year, month) GROUP BY m.date, m.{name}"""
    for name in INDEX_COLUMNS
)

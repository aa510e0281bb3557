"""The supplier queries in DuckDB SQL."""

from quotelens.operators.scorecard import SCORE_COLUMNS
from quotelens.queries.common_sql import median, round_half_even
from quotelens.queries.quotes_sql import CLEAN_QUOTES, PROCESSED_QUOTES

_SUPPLIER = "supplier_id, supplier_name, country"
_DEFAULT_WEIGHTED_SCORE = (
    "0.30 * cost + 0.25 * delivery + 0.20 * quality + 0.15 * risk + 0.10 * green"
)


def _rollup_sql(peer_group: str) -> str:
    return f"""
    SELECT {peer_group} AS pool, {_SUPPLIER},
        coalesce(string_agg(DISTINCT component_category, '; ' ORDER BY component_category), '')
            AS component_categories_served,
        avg(unit_price) AS avg_unit_price, avg(price_ratio_vs_median) AS avg_price_ratio,
        avg(lead_time_days) AS avg_lead_time_days,
        avg(on_time_delivery_rate) AS avg_on_time_delivery_rate,
        avg(defect_rate) AS avg_defect_rate, avg(warranty_claim_rate) AS avg_warranty_claim_rate,
        avg(risk_score_external) AS avg_risk_score_external,
        avg(sustainability_score) AS avg_sustainability_score, count(quote_id) AS n_quotes,
        avg(final_awarded) AS awarded_rate, coalesce(sum(total_order_value), 0) AS total_spend
    FROM ({PROCESSED_QUOTES}) WHERE supplier_name IS NOT NULL AND {peer_group} IS NOT NULL GROUP BY ALL"""


def _min_max_scale_sql(metric: str) -> str:
    min_expr = f"min({metric}) OVER peers"
    max_expr = f"max({metric}) OVER peers"
    return f"""CASE WHEN {max_expr} - {min_expr} <= 1e-8 + 1e-5 * abs({min_expr}) THEN 50
        ELSE ({metric} - {min_expr}) / ({max_expr} - {min_expr}) * 100 END"""


def _dimension_scores_sql(peer_group: str = "'all'") -> str:
    return f"""
    SELECT *, 100 - {_min_max_scale_sql("avg_price_ratio")} AS cost,
        {_min_max_scale_sql("avg_on_time_delivery_rate")} AS delivery,
        100 - {_min_max_scale_sql("avg_defect_rate + 0.5 * avg_warranty_claim_rate")} AS quality,
        100 - {_min_max_scale_sql("avg_risk_score_external")} AS risk,
        {_min_max_scale_sql("avg_sustainability_score")} AS green
    FROM ({_rollup_sql(peer_group)}) WINDOW peers AS (PARTITION BY pool)"""


def _decisions_sql(scores_sql: str, score_expr: str = _DEFAULT_WEIGHTED_SCORE) -> str:
    return f"""
    SELECT *, CASE supplier_category
        WHEN 'High Risk' THEN 'Reduce dependency'
        WHEN 'Strategic Partner' THEN 'Prioritize for long-term contract'
        WHEN 'Reliable but Expensive' THEN if(risk < 45, 'Reduce dependency', 'Renegotiate price')
        WHEN 'Cost Efficient'
            THEN if(quality >= 50, 'Develop as strategic partner', 'Monitor quality risk')
        ELSE if(quality < 50, 'Monitor quality risk', 'Keep as backup supplier')
        END AS recommended_action
    FROM (
        SELECT *, CASE
            WHEN risk < 40 AND NOT premium OR quality < 38 AND risk < 58 THEN 'High Risk'
            WHEN final_supplier_score >= 72 AND least(cost, delivery, quality, risk) >= 50
                THEN 'Strategic Partner'
            WHEN premium AND cost < 55 THEN 'Reliable but Expensive'
            WHEN cost >= 58 AND risk >= 45 THEN 'Cost Efficient'
            ELSE 'Needs Improvement' END AS supplier_category
        FROM (
            SELECT *, {round_half_even(score_expr, 1)} AS final_supplier_score,
                coalesce(delivery >= 62 AND quality >= 62, false) AS premium
            FROM ({scores_sql})))"""


SUPPLIER_ROLLUP = f"""SELECT * EXCLUDE (pool) FROM ({_rollup_sql("'all'")})"""

DIMENSION_SCORES = f"""
SELECT {_SUPPLIER}, cost AS cost_competitiveness_score, delivery AS delivery_reliability_score,
    quality AS quality_performance_score, risk AS risk_exposure_score,
    green AS sustainability_score_norm, final_supplier_score
FROM ({_decisions_sql(_dimension_scores_sql())})"""

SUPPLIER_DECISIONS = f"""
SELECT {_SUPPLIER}, final_supplier_score, supplier_category, recommended_action
FROM ({_decisions_sql(_dimension_scores_sql())})"""

SUPPLIER_SCORECARD = f"""
SELECT {_SUPPLIER}, component_categories_served, avg_unit_price, avg_lead_time_days,
    avg_on_time_delivery_rate, avg_defect_rate, avg_warranty_claim_rate, avg_risk_score_external,
    avg_sustainability_score, final_supplier_score, supplier_category, recommended_action,
    {round_half_even("cost", 1)} AS cost_competitiveness_score,
    {round_half_even("delivery", 1)} AS delivery_reliability_score,
    {round_half_even("quality", 1)} AS quality_performance_score,
    {round_half_even("risk", 1)} AS risk_exposure_score,
    {round_half_even("green", 1)} AS sustainability_score_norm,
    avg_price_ratio, n_quotes, awarded_rate, total_spend
FROM ({_decisions_sql(_dimension_scores_sql())})"""

DECISION_COUNTS = f"""
WITH card AS ({SUPPLIER_SCORECARD})
SELECT 'category' AS kind, supplier_category AS label, count(*) AS n_suppliers
FROM card GROUP BY supplier_category
UNION ALL SELECT 'action', recommended_action, count(*) FROM card GROUP BY recommended_action"""

CATEGORY_PROFILE = f"""
SELECT supplier_category,
    row_number() OVER (ORDER BY list_position(['Strategic Partner', 'Reliable but Expensive',
        'Cost Efficient', 'High Risk', 'Needs Improvement'], supplier_category)) AS display_order,
    avg(cost_competitiveness_score) AS avg_cost, avg(delivery_reliability_score) AS avg_delivery,
    avg(quality_performance_score) AS avg_quality, avg(risk_exposure_score) AS avg_risk,
    avg(sustainability_score_norm) AS avg_sustainability
FROM ({SUPPLIER_SCORECARD}) GROUP BY supplier_category"""


def _spend_share_sql(group_col: str) -> str:
    return f"""
    WITH card AS ({SUPPLIER_SCORECARD})
    SELECT {group_col}, count(*) AS n_suppliers, avg(final_supplier_score) AS avg_final_score,
        sum(card.total_spend) AS total_spend,
        sum(card.total_spend) / nullif((SELECT sum(total_spend) FROM card), 0) AS spend_share
    FROM card GROUP BY {group_col}"""


CATEGORY_SPEND_SHARE = _spend_share_sql("supplier_category")

ACTION_SPEND_SHARE = _spend_share_sql("recommended_action")

COUNTRY_SPEND_SHARE = _spend_share_sql("country")

ARCHETYPE_CROSSTAB = f"""
SELECT archetype,
    count(*) FILTER (supplier_category = 'Strategic Partner') AS strategic_partner,
    count(*) FILTER (supplier_category = 'Reliable but Expensive') AS reliable_but_expensive,
    count(*) FILTER (supplier_category = 'Cost Efficient') AS cost_efficient,
    count(*) FILTER (supplier_category = 'High Risk') AS high_risk,
    count(*) FILTER (supplier_category = 'Needs Improvement') AS needs_improvement
FROM ({SUPPLIER_SCORECARD}) JOIN supplier_register USING (supplier_id)
WHERE archetype IS NOT NULL GROUP BY ALL"""

ARCHETYPE_AGREEMENT = f"""
SELECT count(*) AS n_compared,
    count(*) FILTER (supplier_category = replace(archetype, 'Underperformer', 'Needs Improvement'))
        AS n_agree,
    n_agree / nullif(n_compared, 0) AS agreement
FROM ({SUPPLIER_SCORECARD}) JOIN supplier_register USING (supplier_id)
WHERE archetype IN ('Strategic Partner', 'Cost Efficient', 'Reliable but Expensive', 'High Risk',
    'Underperformer')"""

COST_RELIABILITY_QUADRANTS = f"""
WITH card AS ({SUPPLIER_SCORECARD}),
medians AS (
    SELECT {median("cost_competitiveness_score")} AS median_cost,
        {median("delivery_reliability_score")} AS median_delivery
    FROM card)
SELECT {_SUPPLIER}, supplier_category, cost_competitiveness_score, delivery_reliability_score,
    median_cost, median_delivery,
    CASE WHEN cost_competitiveness_score + delivery_reliability_score IS NOT NULL THEN
        if(cost_competitiveness_score >= median_cost, 'cheap_', 'expensive_')
        || if(delivery_reliability_score >= median_delivery, 'reliable', 'unreliable')
    END AS quadrant
FROM card, medians"""

RISK_SPEND_EXPOSURE = f"""
SELECT {_SUPPLIER}, supplier_category, avg_risk_score_external, final_supplier_score, total_spend,
    600 * total_spend / nullif(max(total_spend) OVER (PARTITION BY supplier_category), 0) + 30
        AS bubble_size
FROM ({SUPPLIER_SCORECARD})"""

TOP_BOTTOM_SUPPLIERS = f"""
WITH scored AS (FROM ({SUPPLIER_DECISIONS}) WHERE final_supplier_score IS NOT NULL)
SELECT 'top' AS side,
    row_number() OVER (ORDER BY final_supplier_score DESC, {_SUPPLIER}) AS place, *
FROM scored QUALIFY place <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY final_supplier_score, {_SUPPLIER}) AS place, *
FROM scored QUALIFY place <= 5"""

RENEGOTIATION_TARGETS = f"""
WITH quotes AS ({PROCESSED_QUOTES}),
medians AS (SELECT component_type, {median("unit_price")} AS median_price FROM quotes GROUP BY ALL)
SELECT {_SUPPLIER}, component_type, count(*) AS n_quotes,
    coalesce(sum(total_order_value), 0) AS spend, median_price,
    coalesce(sum((unit_price - median_price) * order_volume) FILTER (unit_price > median_price), 0)
        AS savings_potential
FROM quotes JOIN medians USING (component_type) JOIN ({SUPPLIER_DECISIONS}) USING ({_SUPPLIER})
WHERE recommended_action = 'Renegotiate price' GROUP BY ALL"""

HIGH_RISK_CONCENTRATION = f"""
SELECT country, component_type, count(DISTINCT supplier_id) AS n_suppliers,
    count(DISTINCT supplier_id) FILTER (supplier_category = 'High Risk') AS n_high_risk_suppliers,
    coalesce(sum(total_order_value), 0) AS spend,
    coalesce(sum(total_order_value) FILTER (supplier_category = 'High Risk'), 0) AS high_risk_spend,
    high_risk_spend / nullif(spend, 0) AS high_risk_share
FROM ({PROCESSED_QUOTES}) JOIN ({SUPPLIER_DECISIONS}) USING ({_SUPPLIER})
GROUP BY country, component_type"""

SUPPLIER_FRONTIER = f"""
WITH entrants AS MATERIALIZED (
    FROM (SELECT DISTINCT component_type, {_SUPPLIER} FROM ({CLEAN_QUOTES}))
    JOIN ({SUPPLIER_SCORECARD}) USING ({_SUPPLIER})
    WHERE {" AND ".join(f"{score} IS NOT NULL" for score in SCORE_COLUMNS)})
SELECT s.component_type, s.supplier_id, s.supplier_name, s.country, s.final_supplier_score,
    r.supplier_id IS NULL AS is_frontier, r.supplier_id AS replacement_supplier_id,
    r.supplier_name AS replacement_supplier_name, r.country AS replacement_country,
    r.final_supplier_score AS replacement_score
FROM entrants s LEFT JOIN entrants r
    ON r.component_type = s.component_type AND r.supplier_id <> s.supplier_id
    AND {" AND ".join(f"r.{score} >= s.{score}" for score in SCORE_COLUMNS)}
    AND ({" OR ".join(f"r.{score} > s.{score}" for score in SCORE_COLUMNS)})
QUALIFY row_number() OVER (
    PARTITION BY s.component_type, s.supplier_id, s.supplier_name, s.country
    ORDER BY r.final_supplier_score DESC, r.supplier_id, r.supplier_name, r.country) = 1"""

DEPENDENCY_REDUCTION_PLAN = f"""
WITH parties AS (
    SELECT component_type, {_SUPPLIER}, final_supplier_score AS score,
        recommended_action = 'Reduce dependency' AS gives,
        coalesce(sum(CASE WHEN recommended_action = 'Reduce dependency' THEN order_volume
            ELSE floor(order_volume * (1 - supplier_capacity_utilization))::BIGINT END), 0)
            AS units,
        sum(order_volume * landed_unit_cost)
            / sum(order_volume) FILTER (landed_unit_cost IS NOT NULL) AS cost
    FROM ({PROCESSED_QUOTES}) JOIN ({SUPPLIER_DECISIONS}) USING ({_SUPPLIER})
    WHERE order_volume IS NOT NULL
        AND recommended_action NOT IN ('Renegotiate price', 'Monitor quality risk')
    GROUP BY ALL),
queued AS (
    SELECT *, sum(units) OVER (PARTITION BY component_type, gives
        ORDER BY CASE WHEN gives THEN score ELSE -score END NULLS LAST, {_SUPPLIER}) AS reach,
        coalesce(sum(units) FILTER (NOT gives) OVER (PARTITION BY component_type), 0) AS room
    FROM parties)
SELECT g.component_type, g.supplier_id AS from_supplier_id, g.supplier_name AS from_supplier_name,
    g.country AS from_country, t.supplier_id AS to_supplier_id, t.supplier_name AS to_supplier_name,
    t.country AS to_country,
    (least(g.reach, t.reach) - greatest(g.reach - g.units, t.reach - t.units))::BIGINT AS volume,
    volume * (t.cost - g.cost) AS cost_change
FROM queued g JOIN queued t USING (component_type) WHERE g.gives AND NOT t.gives AND volume > 0
UNION ALL
SELECT component_type, {_SUPPLIER}, NULL, NULL, NULL, least(units, reach - room)::BIGINT, NULL
FROM queued WHERE gives AND reach > room"""

AWARD_SAVINGS_AUDIT = f"""
WITH usable AS (FROM ({PROCESSED_QUOTES}) WHERE unit_price > 0.01)
SELECT a.row_no, a.quote_id, a.supplier_id, a.component_type, a.date, a.landed_unit_cost,
    b.row_no AS alternative_row_no, b.supplier_id AS alternative_supplier_id,
    b.landed_unit_cost AS alternative_landed_unit_cost,
    (a.landed_unit_cost - b.landed_unit_cost) * a.order_volume AS missed_saving
FROM usable a JOIN usable b USING (component_type, contract_type, date)
WHERE a.final_awarded = 1 AND b.final_awarded = 0 AND b.supplier_id != a.supplier_id
    AND b.landed_unit_cost < a.landed_unit_cost
    AND b.on_time_delivery_rate >= a.on_time_delivery_rate AND b.defect_rate <= a.defect_rate
QUALIFY row_number() OVER (PARTITION BY a.row_no ORDER BY b.landed_unit_cost, b.row_no) = 1"""

_SCORES_PER_SCENARIO = f"""
    FROM ({_dimension_scores_sql()}), (
        SELECT scenario, cost_competitiveness AS w1, delivery_reliability AS w2,
            quality_performance AS w3, risk_exposure AS w4, sustainability AS w5
        FROM weight_scenarios WHERE abs(w1 + w2 + w3 + w4 + w5 - 1) <= 0.00001
        UNION ALL
        SELECT scenario, 0.30, 0.25, 0.20, 0.15, 0.10 FROM weight_scenarios
        WHERE isfinite(COLUMNS(* EXCLUDE (scenario))) IS NOT TRUE)"""
_SCENARIO_WEIGHTED_SCORE = (
    "w1 * cost + w2 * delivery + w3 * quality + w4 * risk + w5 * green"
)

SCORECARD_SCENARIOS = f"""
SELECT scenario, {_SUPPLIER}, final_supplier_score,
    CASE WHEN final_supplier_score IS NOT NULL THEN
        rank() OVER (PARTITION BY scenario ORDER BY final_supplier_score DESC NULLS LAST)
    END AS score_rank,
    supplier_category, recommended_action
FROM ({_decisions_sql(_SCORES_PER_SCENARIO, _SCENARIO_WEIGHTED_SCORE)})"""

YEARLY_SCORECARD = f"""
WITH yearly AS ({_decisions_sql(_dimension_scores_sql("year(date)"))}),
previous AS (
    SELECT pool + 1 AS pool, {_SUPPLIER}, final_supplier_score AS previous_score,
        supplier_category AS previous_category
    FROM yearly)
SELECT pool AS year, {_SUPPLIER}, final_supplier_score, supplier_category, recommended_action,
    previous_score, previous_category
FROM yearly LEFT JOIN previous USING (pool, {_SUPPLIER})"""

COMPONENT_SHORTLIST = f"""
SELECT pool AS component_type,
    row_number() OVER (PARTITION BY pool ORDER BY final_supplier_score DESC, {_SUPPLIER}) AS place,
    {_SUPPLIER}, n_quotes, final_supplier_score, supplier_category, recommended_action
FROM ({_decisions_sql(_dimension_scores_sql("component_type"))})
WHERE final_supplier_score IS NOT NULL QUALIFY place <= 10"""

SUPPLIER_KPIS = f"""
SELECT supplier_id, country, count(*) AS n_quotes,
    avg(on_time_delivery_rate) AS avg_on_time_delivery_rate, avg(defect_rate) AS avg_defect_rate,
    avg(lead_time_days) AS avg_lead_time_days, avg(risk_score_external) AS avg_risk_score_external
FROM ({CLEAN_QUOTES}) GROUP BY ALL"""

REGION_RISK = f"""
SELECT region, count(*) AS n_quotes, {round_half_even("avg(risk_score_external)", 1)} AS avg_risk
FROM ({CLEAN_QUOTES}) WHERE region IS NOT NULL GROUP BY ALL"""

"""Explicit schemas for the input and output tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


QUOTE_FIELDS = {
    "quote_id": STRING,
    "supplier_id": STRING,
    "supplier_name": STRING,
    "component_type": STRING,
    "component_category": STRING,
    "country": STRING,
    "region": STRING,
    "year": LONG,
    "month": LONG,
    "order_volume": LONG,
    "unit_price": DOUBLE,
    "raw_material_index": DOUBLE,
    "energy_cost_index": DOUBLE,
    "exchange_rate_index": DOUBLE,
    "lead_time_days": LONG,
    "on_time_delivery_rate": DOUBLE,
    "defect_rate": DOUBLE,
    "warranty_claim_rate": DOUBLE,
    "supplier_capacity_utilization": DOUBLE,
    "logistics_cost": DOUBLE,
    "risk_score_external": DOUBLE,
    "contract_type": STRING,
    "sustainability_score": DOUBLE,
    "final_awarded": LONG,
}
DERIVED_FIELDS = {
    "date": DATE,
    "quarter": STRING,
    "total_order_value": DOUBLE,
    "log_order_volume": DOUBLE,
    "price_ratio_vs_median": DOUBLE,
    "landed_unit_cost": DOUBLE,
    "is_eur_zone": BOOLEAN,
    "is_overseas": BOOLEAN,
}
QUOTE_COLUMNS = list(QUOTE_FIELDS)
PROCESSED_COLUMNS = [*QUOTE_FIELDS, *DERIVED_FIELDS]
INDEX_COLUMNS = ["raw_material_index", "energy_cost_index", "exchange_rate_index"]

INPUT_TABLES = {
    "supplier_quotes": _build_schema(
        row_no=LONG, **QUOTE_FIELDS, received_at=TIMESTAMP
    ),
    "quote_file_lines": _build_schema(
        line_id=LONG,
        file_name=STRING,
        line_no=LONG,
        line_text=STRING,
        delivered_at=TIMESTAMP,
    ),
    "supplier_register": _build_schema(
        supplier_id=STRING,
        supplier_name=STRING,
        country=STRING,
        archetype=STRING,
        served_components=STRING_ARRAY,
        base_capacity=DOUBLE,
        price_offset=DOUBLE,
        quality_offset=DOUBLE,
    ),
    "market_series": _build_schema(
        series_id=STRING,
        feed=STRING,
        obs_date=STRING,
        obs_value=STRING,
        fetched_at=TIMESTAMP,
    ),
    "index_baskets": _build_schema(dataset=STRING, series_id=STRING, weight=DOUBLE),
    "component_catalog": _build_schema(
        component_type=STRING,
        category=STRING,
        base_price=DOUBLE,
        material_beta=DOUBLE,
        energy_beta=DOUBLE,
        capacity_beta=DOUBLE,
        weight_factor=DOUBLE,
        base_volume=DOUBLE,
    ),
    "country_reference": _build_schema(
        country=STRING,
        region=STRING,
        supplier_region=STRING,
        currency=STRING,
        distance_to_germany_km=LONG,
        country_risk_score=LONG,
    ),
    "contract_terms": _build_schema(
        contract_type=STRING, price_mult=DOUBLE, volume_mult=DOUBLE
    ),
    "supplier_archetypes": _build_schema(
        archetype=STRING,
        price_mult=DOUBLE,
        otd=DOUBLE,
        defect=DOUBLE,
        risk_adj=DOUBLE,
        sustain=DOUBLE,
        lead_adj=DOUBLE,
    ),
    "region_priors": _build_schema(region=STRING, region_prior=DOUBLE),
    "weight_scenarios": _build_schema(
        scenario=STRING,
        cost_competitiveness=DOUBLE,
        delivery_reliability=DOUBLE,
        quality_performance=DOUBLE,
        risk_exposure=DOUBLE,
        sustainability=DOUBLE,
    ),
}

_MONTH_FIELDS = {"date": DATE, "year": LONG, "month": LONG}

COMMODITY_INDEX = _build_schema(
    **_MONTH_FIELDS,
    aluminum_usd_ton=DOUBLE,
    copper_usd_ton=DOUBLE,
    iron_ore_usd_ton=DOUBLE,
    raw_material_index=DOUBLE,
    source=STRING,
)
ENERGY_INDEX = _build_schema(
    **_MONTH_FIELDS, energy_index_raw=DOUBLE, energy_cost_index=DOUBLE, source=STRING
)
EXCHANGE_INDEX = _build_schema(
    **_MONTH_FIELDS, eur_usd=DOUBLE, exchange_rate_index=DOUBLE, source=STRING
)
BASKET_MANIFEST = _build_schema(
    dataset=STRING,
    source=STRING,
    series_ids=STRING_ARRAY,
    failed_series=STRING_ARRAY,
    n_observations=LONG,
    n_months=LONG,
    window_start=DATE,
    window_end=DATE,
    index_base_date=DATE,
    generated_at=STRING,
)
SUPPLIER_MASTER = _build_schema(
    supplier_id=STRING,
    supplier_name=STRING,
    country=STRING,
    region=STRING,
    supplier_region=STRING,
    archetype=STRING,
    n_components_served=LONG,
    components_served=STRING,
)
QUOTE_FACTS = _build_schema(**QUOTE_FIELDS)
PROCESSED_QUOTES = _build_schema(row_no=LONG, **QUOTE_FIELDS, **DERIVED_FIELDS)
REJECTED_QUOTES = _build_schema(
    row_no=LONG, **QUOTE_FIELDS, received_at=TIMESTAMP, reason=STRING
)
ACCEPTED_QUOTES = _build_schema(row_no=LONG, **QUOTE_FIELDS)
SUPPLIER_HISTORY = _build_schema(
    supplier_id=STRING,
    version_no=LONG,
    supplier_name=STRING,
    country=STRING,
    valid_from=DATE,
    valid_to=DATE,
    last_quoted=DATE,
    n_quotes=LONG,
    spend=DOUBLE,
)
MALFORMED_LINES = _build_schema(
    line_id=LONG, file_name=STRING, line_no=LONG, line_text=STRING
)
_MODEL_METRICS = {
    "n_rows": LONG,
    "n_test": LONG,
    "mae": DOUBLE,
    "rmse": DOUBLE,
    "r2": DOUBLE,
    "mape_pct": DOUBLE,
    "r2_train": DOUBLE,
}
MODEL_COMPARISON = _build_schema(model=STRING, **_MODEL_METRICS, is_best=BOOLEAN)
FOREST_DEPTHS = _build_schema(forest=STRING, **_MODEL_METRICS, greatest_depth=LONG)
PRICE_PREDICTIONS = _build_schema(
    row_no=LONG,
    component_type=STRING,
    actual_unit_price=DOUBLE,
    predicted_unit_price=DOUBLE,
    model=STRING,
)
FEATURE_IMPORTANCE = _build_schema(
    feature=STRING, importance=DOUBLE, importance_rank=LONG, source_model=STRING
)
PRICE_BOOK = _build_schema(
    supplier_id=STRING,
    component_type=STRING,
    contract_type=STRING,
    year=LONG,
    month=LONG,
    planned_volume=LONG,
    planned_utilization=DOUBLE,
    expected_price=DOUBLE,
    expected_logistics_cost=DOUBLE,
    expected_lead_days=LONG,
    landed_unit_cost=DOUBLE,
    cost_ratio=DOUBLE,
)
PRICED_QUOTES = _build_schema(
    row_no=LONG,
    quote_id=STRING,
    supplier_id=STRING,
    component_type=STRING,
    unit_price=DOUBLE,
    status=STRING,
    model=STRING,
    expected_price=DOUBLE,
    is_overpriced=BOOLEAN,
)
AWARD_COEFFICIENTS = _build_schema(term=STRING, coefficient=DOUBLE)
SCORECARD = _build_schema(
    supplier_id=STRING,
    supplier_name=STRING,
    country=STRING,
    component_categories_served=STRING,
    avg_unit_price=DOUBLE,
    avg_lead_time_days=DOUBLE,
    avg_on_time_delivery_rate=DOUBLE,
    avg_defect_rate=DOUBLE,
    avg_warranty_claim_rate=DOUBLE,
    avg_risk_score_external=DOUBLE,
    avg_sustainability_score=DOUBLE,
    final_supplier_score=DOUBLE,
    supplier_category=STRING,
    recommended_action=STRING,
    cost_competitiveness_score=DOUBLE,
    delivery_reliability_score=DOUBLE,
    quality_performance_score=DOUBLE,
    risk_exposure_score=DOUBLE,
    sustainability_score_norm=DOUBLE,
    avg_price_ratio=DOUBLE,
    n_quotes=LONG,
    awarded_rate=DOUBLE,
    total_spend=DOUBLE,
)

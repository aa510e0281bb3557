"""Price book of each supplier's expected price, freight and lead time, ahead of any quote."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from quotelens.config import AnalysisWindow, CostModel
from quotelens.functions.frames import with_derived_columns, null_non_finite
from quotelens.functions.numeric import finite, positive, round_half_even
from quotelens.operators import expectations
from quotelens.operators.enrichment import enrich
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.operators.quantiles import exact_quantiles
from quotelens.operators.should_cost import COST_TABLES, with_should_cost
from quotelens.operators.star_schema import build_offer_grid
from quotelens.schemas import INDEX_COLUMNS, PRICE_BOOK
from quotelens.session import materialize

_PEER_GROUP_KEY = ["component_type", "contract_type", "year", "month"]
_SUPPLIER_PROFILE_COLUMNS = [
    "country",
    "archetype",
    "base_capacity",
    "price_offset",
    "quality_offset",
]
_PLACEHOLDER_QUOTE_COLUMNS = [
    "order_volume",
    "supplier_capacity_utilization",
    "unit_price",
    "logistics_cost",
    "lead_time_days",
]


def compute_target_prices(
    master_data: Mapping[str, DataFrame],
    market: DataFrame,
    window: AnalysisWindow = AnalysisWindow(),
    model: CostModel = CostModel(),
) -> DataFrame:
    """Compute target prices per supplier, offered catalogue component, contract type and month.

    Each row is priced as a quote at the typical order volume and supplier capacity utilization.
    ``cost_ratio`` is its landed unit cost divided by the median across suppliers. ``master_data``
    maps table names to the inputs of the should-cost formula.
    """
    lookups = {name: master_data[name] for name in COST_TABLES}
    suppliers = null_non_finite(lookups.pop("supplier_register"))
    suppliers = suppliers.fillna(0.0, ["price_offset", "quality_offset"])
    contract_types = (
        lookups["contract_terms"].selectExpr("collect_list(contract_type)").scalar()
    )
    offer_grid = build_offer_grid(suppliers, market, window, _SUPPLIER_PROFILE_COLUMNS)
    offer_grid = with_derived_columns(
        offer_grid.withColumn("contract_type", explode(contract_types)),
        **{name: positive(name) for name in INDEX_COLUMNS},
        **dict.fromkeys(_PLACEHOLDER_QUOTE_COLUMNS, "bigint(NULL)"),
    )
    catalogued = enrich(offer_grid, **lookups).filter("category IS NOT NULL")
    planned = with_derived_columns(
        expectations.with_volume_and_capacity(catalogued),
        order_volume="planned_volume",
        supplier_capacity_utilization="planned_utilization",
    )
    priced = (
        planned.transform(with_should_cost, model)
        .transform(expectations.with_logistics, model)
        .transform(expectations.with_lead_time)
    )
    landed_cost_expr = round_half_even(
        "expected_price + try_divide(expected_logistics_cost, planned_volume)", 2
    )
    price_book = with_derived_columns(
        priced, landed_unit_cost=finite(landed_cost_expr)
    ).select(*PRICE_BOOK.names[:-1])
    price_book = materialize(price_book, "price-book")
    medians = exact_quantiles(
        price_book, _PEER_GROUP_KEY, "landed_unit_cost", median_cost=0.5
    )
    joined = price_book.join(
        materialize_and_broadcast_if_small(medians), _PEER_GROUP_KEY, "left"
    )
    return with_derived_columns(
        joined, cost_ratio="try_divide(landed_unit_cost, median_cost)"
    ).select(*PRICE_BOOK.names)

"""Enrich quotes with master data. Join keys match exactly, and no quote is dropped or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.functions.frames import null_non_finite
from quotelens.operators.joins import join_dimension, broadcast_if_small

ATTRIBUTE_COLUMNS = [
    "category",
    "base_price",
    "material_beta",
    "energy_beta",
    "capacity_beta",
    "weight_factor",
    "base_volume",
    "supplier_region",
    "currency",
    "distance_to_germany_km",
    "country_risk_score",
    "contract_price_mult",
    "volume_mult",
    "archetype",
    "base_capacity",
    "price_offset",
    "quality_offset",
    "archetype_price_mult",
    "otd",
    "defect",
    "risk_adj",
    "sustain",
    "lead_adj",
    "region_prior",
]

_SUPPLIER_COLUMNS = [
    "supplier_id",
    "archetype",
    "base_capacity",
    "price_offset",
    "quality_offset",
]


def enrich(
    quotes: DataFrame,
    *,
    component_catalog: DataFrame | None = None,
    country_reference: DataFrame | None = None,
    contract_terms: DataFrame | None = None,
    supplier_register: DataFrame | None = None,
    supplier_archetypes: DataFrame | None = None,
    region_priors: DataFrame | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join attributes from the given dimension tables; archetypes require ``supplier_register``.

    Unmatched or non-finite attributes are null, except that the two supplier offsets and the
    region prior default to zero. For cleaned quotes, pass the raw log as ``origin``, where skewed
    supplier keys are cheaper to detect.
    """
    enriched = quotes
    if supplier_register is not None:
        # The only join that may shuffle comes first, while the rows are still narrow.
        suppliers = null_non_finite(supplier_register.select(*_SUPPLIER_COLUMNS))
        enriched = join_dimension(
            enriched, suppliers, "supplier_id", "left", ["row_no"], origin
        )
        enriched = enriched.fillna(0.0, ["price_offset", "quality_offset"])
    if supplier_archetypes is not None:
        archetypes = supplier_archetypes.withColumnRenamed(
            "price_mult", "archetype_price_mult"
        )
        enriched = _join_attributes(enriched, archetypes, "archetype")
    if component_catalog is not None:
        enriched = _join_attributes(enriched, component_catalog, "component_type")
    if country_reference is not None:
        enriched = _join_attributes(
            enriched, country_reference.drop("region"), "country"
        )
    if contract_terms is not None:
        contracts = contract_terms.withColumnRenamed(
            "price_mult", "contract_price_mult"
        )
        enriched = _join_attributes(enriched, contracts, "contract_type")
    if region_priors is not None:
        enriched = _join_attributes(enriched, region_priors, "region").fillna(
            0.0, ["region_prior"]
        )
    return enriched


def _join_attributes(
    quotes: DataFrame, attributes: DataFrame, join_key: str
) -> DataFrame:
    return quotes.join(
        broadcast_if_small(null_non_finite(attributes)), join_key, "left"
    )

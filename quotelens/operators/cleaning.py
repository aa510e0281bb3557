"""Cleaning rules for raw quotes.

Order matters: deduplicate, clip, fill the indices, drop invalid rows. An invalid first occurrence
therefore takes precedence over a valid later one, and a row dropped as invalid can still supply
index values for gap filling. ``plans.preparation.QuoteLog`` applies the rules in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.functions.frames import with_derived_columns, null_non_finite
from quotelens.functions.numeric import clip, finite, positive
from quotelens.operators.duplicates import flag_duplicates
from quotelens.operators.gap_fill import fill_gaps, nulls_last_key
from quotelens.operators.joins import broadcast_if_small
from quotelens.schemas import INDEX_COLUMNS

PRICE_FLOOR = 0.01
FILL_PERIOD = ["year", "month"]

_RATE_COLUMNS = [
    "on_time_delivery_rate",
    "defect_rate",
    "warranty_claim_rate",
    "supplier_capacity_utilization",
]
_VALUE_RULES = {
    **{name: clip(name, 0, 1) for name in _RATE_COLUMNS},
    "unit_price": clip("unit_price", PRICE_FLOOR),
    "order_volume": clip("order_volume", 1),
    **{name: positive(name) for name in INDEX_COLUMNS},
}
_HAS_KEYS = " AND ".join(
    f"{value} IS NOT NULL"
    for value in ("supplier_id", "component_type", "country", finite("unit_price"))
)


def clip_values(quotes: DataFrame) -> DataFrame:
    """Clip whichever measures are present to their valid ranges; unusable values become null."""
    rules = {
        name: rule for name, rule in _VALUE_RULES.items() if name in quotes.columns
    }
    return with_derived_columns(null_non_finite(quotes), **rules)


def fill_indices(quotes: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """Forward-fill null indices in year, month and row order, then backfill leading nulls."""
    return fill_gaps(quotes, INDEX_COLUMNS, FILL_PERIOD, origin)


def keep_valid(
    quotes: DataFrame, components: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Keep quotes with a supplier, a country and a price, and a known component and contract."""
    return (
        quotes.filter(_HAS_KEYS)
        .join(broadcast_if_small(components), "component_type", "left_semi")
        .join(broadcast_if_small(contracts), "contract_type", "left_semi")
    )


def with_status(
    quotes: DataFrame, components: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Add ``status``: ``accepted`` if the row passes ``keep_valid``, else its first failed check."""
    known_components = components.selectExpr(
        "component_type", "true AS _known_component"
    )
    known_contracts = contracts.selectExpr("contract_type", "true AS _known_contract")
    joined = quotes.join(broadcast_if_small(known_components), "component_type", "left")
    joined = joined.join(broadcast_if_small(known_contracts), "contract_type", "left")
    status = f"""CASE
        WHEN NOT ({_HAS_KEYS}) THEN 'missing_key'
        WHEN _known_component IS NULL THEN 'unknown_component'
        WHEN _known_contract IS NULL THEN 'unknown_contract'
        ELSE 'accepted'
    END"""
    return with_derived_columns(joined, status=status).drop(
        "_known_component", "_known_contract"
    )


def get_rejected_rows(
    raw: DataFrame, components: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return the raw rows that cleaning rejects, unmodified, each with its ``reason``."""
    validated = with_status(flag_duplicates(raw), components, contracts)
    with_reason = with_derived_columns(
        validated, reason="IF(is_later_copy, 'duplicate', status)"
    )
    return with_reason.filter("reason != 'accepted'").select(*raw.columns, "reason")


def find_index_fill_sources(quotes: DataFrame) -> DataFrame:
    """Return one row per missing index value in deduplicated quotes, with the quote that fills it."""
    sort_key = nulls_last_key([*FILL_PERIOD, "row_no"])
    readings = with_derived_columns(
        quotes.selectExpr(
            "row_no", *FILL_PERIOD, *INDEX_COLUMNS, f"{sort_key} AS place"
        ),
        **{
            name: f"IF({positive(name)} IS NULL, NULL, struct(place, {name} AS value))"
            for name in INDEX_COLUMNS
        },
    )
    filled = fill_gaps(readings, INDEX_COLUMNS, FILL_PERIOD)
    fill_sources = filled.unpivot(
        ["row_no", "place"], INDEX_COLUMNS, "index_name", "donor"
    )
    return fill_sources.filter("NOT donor.place.row_no <=> row_no").selectExpr(
        "row_no",
        "index_name",
        """CASE WHEN donor IS NULL THEN 'none' WHEN donor.place < place THEN 'forward'
            ELSE 'backward' END AS direction""",
        "donor.place.row_no AS donor_row_no",
        "donor.value AS filled_value",
    )

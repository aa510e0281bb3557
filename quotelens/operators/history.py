"""Type 2 slowly changing dimension (SCD) tracking each supplier's name and country."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns

_SUPPLIER_WINDOW_TEMPLATE = "OVER (PARTITION BY supplier_id ORDER BY {})"


def build_supplier_versions(quotes: DataFrame) -> DataFrame:
    """Build one row per supplier version, starting a new one when the name or country changes.

    Each month uses the name and country of its last quote. Months without quotes do not end a
    version, and quotes without a date or supplier name are excluded. Quotes are pre-aggregated by
    month so the windows process at most one row per month, even for the largest supplier.
    """
    monthly = aggregate(
        quotes.filter("date IS NOT NULL AND supplier_name IS NOT NULL"),
        ["supplier_id", "date"],
        identity="max_by(struct(supplier_name, country), row_no)",
        n_quotes="count(*)",
        spend="sum(total_order_value)",
    )
    date_window = _SUPPLIER_WINDOW_TEMPLATE.format("date")
    flagged = with_derived_columns(
        monthly, is_change=f"NOT identity <=> lag(identity) {date_window}"
    )
    versions = aggregate(
        with_derived_columns(flagged, version_no=f"count_if(is_change) {date_window}"),
        ["supplier_id", "version_no", "identity"],
        valid_from="min(date)",
        last_quoted="max(date)",
        n_quotes="sum(n_quotes)",
        spend="coalesce(sum(spend), 0)",
    )
    return versions.selectExpr(
        "supplier_id",
        "version_no",
        "identity.*",
        "valid_from",
        f"lead(valid_from) {_SUPPLIER_WINDOW_TEMPLATE.format('version_no')} AS valid_to",
        "last_quoted",
        "n_quotes",
        "spend",
    )

"""Build the supplier dimension, the quote fact table, and the supplier-component-month grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotelens.config import AnalysisWindow
from quotelens.functions.calendar import in_window, months_in_window
from quotelens.functions.frames import aggregate, with_derived_columns, null_non_finite
from quotelens.operators.joins import (
    join_dimension,
    broadcast_if_small,
    materialize_and_broadcast_if_small,
)
from quotelens.operators.ordering import with_row_number
from quotelens.schemas import INDEX_COLUMNS, QUOTE_COLUMNS, SUPPLIER_MASTER

_FACT_SORT_COLUMNS = ["year", "month", "supplier_id", "component_type", "row_no"]
_OFFERED_COMPONENTS = "array_distinct(array_compact(served_components))"


def build_supplier_dimension(register: DataFrame, countries: DataFrame) -> DataFrame:
    """Return every registered supplier with its geography and a delimited list of its components."""
    geography = countries.select("country", "region", "supplier_region")
    return with_derived_columns(
        register.join(broadcast_if_small(geography), "country", "left"),
        n_components_served="bigint(coalesce(array_size(array_compact(served_components)), 0))",
        components_served="concat_ws('; ', served_components)",
    ).select(*SUPPLIER_MASTER.names)


def quote_facts(
    submitted_quotes: DataFrame,
    register: DataFrame,
    countries: DataFrame,
    components: DataFrame,
    market: DataFrame,
) -> DataFrame:
    """Conform the quotes of registered suppliers to master data and assign sequential ids.

    Name, country, region, category and the three indices are replaced by the reference values.
    Quotes outside the months of ``market`` are dropped. ``source_quote_id`` holds the original id.
    """
    replaced_columns = [
        "supplier_name",
        "country",
        "region",
        "component_category",
        *INDEX_COLUMNS,
    ]
    quotes = null_non_finite(
        submitted_quotes.select("row_no", *QUOTE_COLUMNS).drop(*replaced_columns)
    )
    indices = materialize_and_broadcast_if_small(
        market.select("year", "month", *INDEX_COLUMNS)
    )
    suppliers = register.select("supplier_id", "supplier_name", "country")
    categories = components.selectExpr(
        "component_type", "category AS component_category"
    )
    registered = join_dimension(
        quotes, suppliers, "supplier_id", "inner", spread_by=["row_no"]
    )
    accepted = registered.join(indices, ["year", "month"], "left_semi")
    # Join the small lookups after numbering the rows to avoid sorting and storing their columns.
    facts = (
        with_row_number(accepted, _FACT_SORT_COLUMNS, "number")
        .join(indices, ["year", "month"])
        .join(
            broadcast_if_small(countries.select("country", "region")), "country", "left"
        )
        .join(broadcast_if_small(categories), "component_type", "left")
        .withColumnRenamed("quote_id", "source_quote_id")
    )
    sequential_id = (
        "'QT-' || lpad(string(number), greatest(6, length(string(number))), '0')"
    )
    return with_derived_columns(facts, quote_id=sequential_id).select(
        "row_no", "source_quote_id", *QUOTE_COLUMNS
    )


def build_offer_grid(
    register: DataFrame,
    market: DataFrame,
    window: AnalysisWindow = AnalysisWindow(),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per supplier, offered component and month, with that month's indices.

    A supplier with no components still gets one row per month, with a null component.
    ``extra_columns`` lists additional register columns to pass through.
    """
    offers = register.selectExpr(
        "supplier_id",
        *extra_columns,
        f"explode_outer({_OFFERED_COMPONENTS}) AS component_type",
    )
    grid = with_derived_columns(offers, date=f"explode({months_in_window(window)})")
    monthly_indices = broadcast(market.filter(in_window("date", window)))
    return grid.join(monthly_indices, "date").select(
        "supplier_id", "component_type", "year", "month", *INDEX_COLUMNS, *extra_columns
    )


def compute_offer_coverage(
    quotes: DataFrame, register: DataFrame, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Compute the fraction of months with a quote for each supplier and offered component."""
    offer_key = ["supplier_id", "component_type"]
    monthly_counts = aggregate(
        quotes.filter(in_window("date", window)), [*offer_key, "date"], n="count(*)"
    )
    activity = aggregate(
        monthly_counts,
        offer_key,
        n="sum(n)",
        months="count(*)",
        last_quoted="max(date)",
    )
    offers = register.selectExpr(
        "supplier_id", f"explode({_OFFERED_COMPONENTS}) AS component_type"
    )
    return offers.join(activity, offer_key, "left").selectExpr(
        *offer_key,
        "coalesce(n, 0) AS n_quotes",
        "coalesce(months, 0) AS months_quoted",
        f"coalesce(months, 0) / {window.n_months} AS coverage",
        "last_quoted",
    )

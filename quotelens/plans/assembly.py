"""Publish the star schema: the supplier dimension (stage 2) and, on demand, the quote facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.operators.star_schema import quote_facts, build_supplier_dimension
from quotelens.plans.acquisition import read_market
from quotelens.sources.outputs import OutputFolder


def publish_supplier_master(
    register: DataFrame, countries: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write and return the supplier dimension, with one row per registered supplier."""
    supplier_dim = build_supplier_dimension(register, countries)
    output.write("supplier_master", supplier_dim)
    return supplier_dim


def publish_quote_facts(
    submitted_quotes: DataFrame,
    register: DataFrame,
    components: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Write the fact table, using the index and country tables that stage 1 wrote to ``output``.

    Returns the facts, including each quote's ``row_no`` and originally submitted ID.
    """
    countries = output.read("country_reference")
    facts = quote_facts(
        submitted_quotes, register, countries, components, read_market(output)
    )
    output.write("quote_facts", facts)
    return facts

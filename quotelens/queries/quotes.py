"""Queries that load, clean, audit and publish the quotes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelens.config import AnalysisWindow
from quotelens.operators import audits, cleaning, duplicates
from quotelens.operators.features import with_order_value
from quotelens.operators.history import build_supplier_versions
from quotelens.operators.market import build_market_indices
from quotelens.operators.ordering import split_by_range
from quotelens.operators.star_schema import compute_offer_coverage
from quotelens.plans.acquisition import INDEX_TABLES
from quotelens.plans.assembly import publish_quote_facts, publish_supplier_master
from quotelens.plans.incremental import IncrementalQuoteTable
from quotelens.plans.preparation import (
    LOG_TABLES,
    QuoteLog,
    load_quote_lines,
    publish_processed,
)
from quotelens.queries.market import market_acquisition, series_ingest
from quotelens.sources.fingerprints import publishing
from quotelens.sources.inputs import read_table
from quotelens.sources.outputs import OutputFolder
from quotelens.sources.text_files import accepted_quotes, read_quote_lines


def supplier_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the supplier dimension: every registered supplier with geography and components."""
    register = read_table(spark, data_dir, "supplier_register")
    countries = read_table(spark, data_dir, "country_reference")
    return publish_supplier_master(
        register, countries, OutputFolder.at(spark, output_dir)
    )


def supplier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of supplier names and countries and return the stored rows."""
    quotes = QuoteLog.read(spark, data_dir).valid
    output = OutputFolder.at(spark, output_dir)
    output.write("supplier_history", build_supplier_versions(with_order_value(quotes)))
    return output.read("supplier_history")


def quote_fact_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quote fact table, conformed to master data and final indices, with new quote IDs.

    The indices are read from ``output_dir``, and are published there first if they are missing.
    """
    output = OutputFolder.at(spark, output_dir)
    if not output.has(*INDEX_TABLES, "country_reference"):
        market_acquisition(spark, data_dir, output.root)
    raw_quotes = read_table(spark, data_dir, "supplier_quotes")
    register = read_table(spark, data_dir, "supplier_register")
    components = read_table(spark, data_dir, "component_catalog")
    return publish_quote_facts(raw_quotes, register, components, output)


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes after deduplication, range clipping, index imputation and filtering."""
    return QuoteLog.read(spark, data_dir).clean


def processed_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean quotes with their derived features and return the stored rows."""
    with publishing(
        spark, data_dir, LOG_TABLES, output_dir, "processed_quotes"
    ) as output:
        publish_processed(QuoteLog.read(spark, data_dir), output)
    return output.read("processed_quotes")


def processed_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the processed quotes as standard CSV for other tools and return the stored rows."""
    output = OutputFolder.at(spark, output_dir)
    output.write("processed_quotes_csv", QuoteLog.read(spark, data_dir).processed)
    return output.read("processed_quotes_csv")


def quote_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse uploaded CSV lines into typed quotes, flagging and quarantining malformed lines.

    If ``files_dir`` is set, the lines are read from the CSV files in that directory.
    """
    if files_dir:
        lines = read_quote_lines(spark, files_dir)
    else:
        lines = read_table(spark, data_dir, "quote_file_lines")
    return load_quote_lines(lines, OutputFolder.at(spark, output_dir))


def quote_files_preprocess(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Preprocess uploaded CSV files, publish the result as CSV and return the stored rows.

    If ``files_dir`` is set, the lines are read from the CSV files in that directory.
    """
    output = OutputFolder.at(spark, output_dir)
    uploads = accepted_quotes(quote_files_load(spark, data_dir, output.root, files_dir))
    publish_processed(QuoteLog.of(uploads, data_dir), output, "processed_uploads")
    return output.read("processed_uploads")


def incremental_quote_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Merge the uploads into the processed history in batches and return the final stored table.

    Each batch simulates a scheduled run: the table is reopened and the previous batch is replayed
    in case it was interrupted. Lines already loaded into ``output_dir`` are skipped, regardless of
    the batch boundaries used to load them.
    """
    output = OutputFolder.at(spark, output_dir)
    quote_log = QuoteLog.read(spark, data_dir)
    path = output.path("incremental_quotes")
    open_table = partial(
        IncrementalQuoteTable, spark, path, quote_log.components, quote_log.contracts
    )
    open_table().load_history(quote_log.raw)
    uploads = accepted_quotes(quote_files_load(spark, data_dir, output.root))
    batches = split_by_range(uploads, "row_no", n_batches)
    for batch_index, batch in enumerate(batches):
        table = open_table()
        if batch_index:
            table.load_uploads(batches[batch_index - 1])
        table.load_uploads(batch)
    return open_table().read()


def index_fill_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index value imputed during cleaning, with its source quote."""
    raw_quotes = read_table(spark, data_dir, "supplier_quotes")
    return cleaning.find_index_fill_sources(duplicates.first_copies(raw_quotes))


def rejected_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that cleaning removes and return each with its rejection reason."""
    output = OutputFolder.at(spark, output_dir)
    quote_log = QuoteLog.read(spark, data_dir)
    output.write(
        "rejected_quotes",
        cleaning.get_rejected_rows(
            quote_log.raw, quote_log.components, quote_log.contracts
        ),
    )
    return output.read("rejected_quotes").select(
        "row_no", "quote_id", "supplier_id", "reason"
    )


def duplicate_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated quote IDs with counts of dropped and conflicting rows."""
    return duplicates.audit_duplicates(read_table(spark, data_dir, "supplier_quotes"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and null cells before and after preprocessing."""
    quote_log = QuoteLog.read(spark, data_dir)
    return audits.quality_report(quote_log.raw, quote_log.processed)


def quote_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean quotes that conflict with the supplier, country or component master data."""
    quote_log = QuoteLog.read(spark, data_dir)
    register = read_table(spark, data_dir, "supplier_register")
    countries = read_table(spark, data_dir, "country_reference")
    return audits.audit_master_data(
        quote_log.valid, register, countries, quote_log.components
    )


def quote_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing quoted index values and deviation from the final value, by month and index."""
    final_indices = build_market_indices(series_ingest(spark, data_dir))
    return audits.audit_index_readings(
        read_table(spark, data_dir, "supplier_quotes"), final_indices
    )


def quote_coverage(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = AnalysisWindow()
) -> DataFrame:
    """Compute the share of months in which each supplier quoted each component it offers."""
    register = read_table(spark, data_dir, "supplier_register")
    return compute_offer_coverage(
        QuoteLog.read(spark, data_dir).valid, register, window
    )

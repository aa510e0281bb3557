"""Queries that run several stages and list the tables that they publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.config import ModelSettings, RunConfig
from quotelens.plans.acquisition import INDEX_TABLES, publish_indices
from quotelens.plans.preparation import LOG_TABLES, QuoteLog, publish_processed
from quotelens.plans.pricing import has_run, publish_price_models
from quotelens.plans.reporting import REPORTS, publish_reports, get_table_sizes
from quotelens.plans.scoring import SCORECARD_TABLES, publish_scorecard
from quotelens.plans.stages import run_stages, summarize_stage_tables
from quotelens.sources.fingerprints import is_current, fingerprint_sources
from quotelens.sources.inputs import read_table
from quotelens.sources.outputs import OutputFolder


def report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Publish the ten report tables used by the figures and return one summary row per table.

    The reports are built from the stored output of upstream stages. Upstream tables that are
    missing from ``output_dir``, or were built from different input files, are published first.
    """
    output = OutputFolder.at(spark, output_dir)
    if not is_current(spark, data_dir, output.origin(*INDEX_TABLES)):
        with output.made_from(
            fingerprint_sources(spark, data_dir, ["market_series"]), *INDEX_TABLES
        ):
            publish_indices(read_table(spark, data_dir, "market_series"), output)
    if not is_current(spark, data_dir, output.origin("processed_quotes")):
        with output.made_from(
            fingerprint_sources(spark, data_dir, LOG_TABLES), "processed_quotes"
        ):
            publish_processed(QuoteLog.read(spark, data_dir), output)
    quotes = output.read("processed_quotes")
    lineage = output.origin("processed_quotes")
    if output.origin(*SCORECARD_TABLES) != lineage:
        with output.made_from(lineage, *SCORECARD_TABLES):
            publish_scorecard(quotes, output)
    if not has_run(output, settings, data_dir):
        publish_price_models(quotes, output, settings, lineage)
    publish_reports(output)
    return get_table_sizes(output, list(enumerate(REPORTS, start=1)), "figure")


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run all six stages, from raw inputs to reports, and return one summary row per main table.

    The data stages run first. A second run skips them as complete and runs the analysis stages.
    """
    output = OutputFolder.at(spark, output_dir)
    config = RunConfig(data_dir, output.root, models=settings)
    run_stages(spark, config, only=[1, 2, 3])
    run_stages(spark, config)
    return summarize_stage_tables(output)

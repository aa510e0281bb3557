"""The six pipeline stages from raw data to reports, run in order and resumable if interrupted."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelens.config import RunConfig
from quotelens.plans.acquisition import INDEX_TABLES, publish_market
from quotelens.plans.assembly import publish_supplier_master
from quotelens.plans.preparation import (
    LOG_TABLES,
    QuoteLog,
    publish_processed,
    publish_quote_files,
)
from quotelens.plans.pricing import HELD_OUT_TABLE, publish_price_models
from quotelens.plans.reporting import REPORTS, publish_reports, get_table_sizes
from quotelens.plans.scoring import publish_scorecard
from quotelens.session import scratch_scope
from quotelens.sources.filesystem import read_completion_marker, write_json
from quotelens.sources.fingerprints import fingerprint_sources
from quotelens.sources.inputs import read_table
from quotelens.sources.outputs import OutputFolder
from quotelens.sources.text_files import read_series_feeds

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its output tables and the sources, settings and stages it depends on."""

    number: int
    name: str
    run: Callable[[OutputFolder, RunConfig], object]
    tables: tuple[str, ...]
    side_tables: tuple[str, ...] = ()
    sources: Callable[[RunConfig], list[str]] = lambda _: []
    settings: tuple[str, ...] = ()
    after: tuple[int, ...] = ()


def _market_sources(config: RunConfig) -> list[str]:
    """List stage 1 sources. A trailing slash distinguishes a directory from a same-named table."""
    series_dirs = [
        f"{path}/" for path in (config.series_files, config.backup_series_files) if path
    ]
    return [*(series_dirs or ["market_series"]), "country_reference"]


def _quote_sources(config: RunConfig) -> list[str]:
    quotes_table, *lookup_tables = LOG_TABLES
    return [
        f"{config.quote_files}/" if config.quote_files else quotes_table,
        *lookup_tables,
    ]


def _run_market_stage(output: OutputFolder, config: RunConfig) -> None:
    if config.series_files or config.backup_series_files:
        downloads = read_series_feeds(
            output.spark, config.series_files, config.backup_series_files
        )
    else:
        downloads = read_table(output.spark, config.data_dir, "market_series")
    countries = read_table(output.spark, config.data_dir, "country_reference")
    publish_market(downloads, countries, output, config.window, config.metal_weights)


def _run_supplier_master_stage(output: OutputFolder, config: RunConfig) -> None:
    register = read_table(output.spark, config.data_dir, "supplier_register")
    countries = read_table(output.spark, config.data_dir, "country_reference")
    publish_supplier_master(register, countries, output)


def _prepare(output: OutputFolder, config: RunConfig) -> None:
    if config.quote_files:
        publish_quote_files(config.quote_files, output, line_end=None)
        raw = output.read("accepted_quotes")
    else:
        raw = read_table(output.spark, config.data_dir, "supplier_quotes")
    publish_processed(QuoteLog.of(raw, config.data_dir), output)


def _run_model_stage(output: OutputFolder, config: RunConfig) -> None:
    quotes = output.read("processed_quotes")
    lineage = output.origin("processed_quotes")
    publish_price_models(quotes, output, config.models, lineage)


def _run_scoring_stage(output: OutputFolder, config: RunConfig) -> None:
    publish_scorecard(output.read("processed_quotes"), output, config.score_weights)


STAGES = (
    Stage(
        1,
        "market indices",
        _run_market_stage,
        tables=(*INDEX_TABLES, "country_reference"),
        sources=_market_sources,
        settings=("window", "metal_weights"),
    ),
    Stage(
        2,
        "supplier master",
        _run_supplier_master_stage,
        tables=("supplier_master",),
        sources=lambda _: ["supplier_register", "country_reference"],
    ),
    Stage(
        3,
        "processed quotes",
        _prepare,
        tables=("processed_quotes",),
        sources=_quote_sources,
    ),
    Stage(
        4,
        "price models",
        _run_model_stage,
        tables=("price_model_comparison",),
        side_tables=("price_predictions", "feature_importance", HELD_OUT_TABLE),
        settings=("models",),
        after=(3,),
    ),
    Stage(
        5,
        "supplier scorecard",
        _run_scoring_stage,
        tables=("supplier_scorecard",),
        side_tables=("supplier_scorecard_exact",),
        settings=("score_weights",),
        after=(3,),
    ),
    Stage(
        6,
        "reports",
        lambda output, _: publish_reports(output),
        tables=tuple(REPORTS),
        after=(1, 3, 4, 5),
    ),
)
ALL_STAGES = tuple(stage.number for stage in STAGES)


def run_stages(
    spark: SparkSession,
    config: RunConfig,
    only: Collection[int] = ALL_STAGES,
    force: bool = False,
) -> list[int]:
    """Run the selected stages in order and return the numbers of those that were executed.

    Each stage writes a completion marker after its last write. It is skipped if its output tables
    are unchanged and the marker matches the current input fingerprints, settings and upstream
    run IDs. ``force`` reruns the stages regardless of their markers.
    """
    output = OutputFolder(spark, config.output_dir)
    selected_stages = [stage for stage in STAGES if stage.number in only]
    sources = {source for stage in selected_stages for source in stage.sources(config)}
    fingerprints = fingerprint_sources(spark, config.data_dir, sources)
    executed = []
    for stage in selected_stages:
        lineage = {source: fingerprints[source] for source in stage.sources(config)}
        for number in stage.after:
            lineage |= output.origin(*STAGES[number - 1].tables) or {}
        cache_key = {name: repr(getattr(config, name)) for name in stage.settings} | {
            "origin": lineage
        }
        cache_key |= {
            f"stage {n}": _read_completion_marker(output, n).get("run_id")
            for n in stage.after
        }
        is_current = output.origin(*stage.tables, *stage.side_tables) == lineage
        if (
            is_current
            and not force
            and _read_completion_marker(output, stage.number).get("basis") == cache_key
        ):
            logger.info("Stage %d (%s) is already finished", stage.number, stage.name)
            continue
        _execute_stage(stage, output, config, cache_key)
        executed.append(stage.number)
    return executed


def summarize_stage_tables(output: OutputFolder) -> DataFrame:
    """Return the stage number and row count for each main table of a completed run."""
    tables = [(stage.number, name) for stage in STAGES for name in stage.tables]
    return get_table_sizes(output, tables, "stage").drop("n_columns")


def get_stage_durations(output: OutputFolder) -> dict[str, float | None]:
    """Return durations in seconds by stage name, with None for incomplete stages."""
    return {
        stage.name: _read_completion_marker(output, stage.number).get("seconds")
        for stage in STAGES
    }


def _execute_stage(
    stage: Stage, output: OutputFolder, config: RunConfig, cache_key: dict
) -> None:
    """Run a stage and mark it complete, clearing the old marker first in case the run fails."""
    logger.info("Stage %d (%s) starts", stage.number, stage.name)
    path = _completion_marker_path(output, stage.number)
    write_json(output.spark, path, {})
    start_time = time.monotonic()
    with output.made_from(cache_key["origin"], *stage.tables, *stage.side_tables):
        with scratch_scope(output.spark):
            stage.run(output, config)
    seconds = round(time.monotonic() - start_time, 1)
    write_json(
        output.spark,
        path,
        {"run_id": uuid.uuid4().hex, "basis": cache_key, "seconds": seconds},
    )


def _completion_marker_path(output: OutputFolder, stage_number: int) -> str:
    return output.path(f"receipts/stage_{stage_number}.json")


def _read_completion_marker(output: OutputFolder, stage_number: int) -> dict:
    """Read a stage's completion marker; empty if the stage or the marker write was interrupted."""
    return read_completion_marker(
        output.spark, _completion_marker_path(output, stage_number)
    )

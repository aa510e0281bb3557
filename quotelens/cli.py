"""Command-line interface to run pipeline stages, a query or a single job, or to list queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from quotelens.config import ModelSettings, RunConfig
from quotelens.plans.acquisition import publish_series_files
from quotelens.plans.preparation import publish_quote_files
from quotelens.plans.pricing import publish_forest_depths
from quotelens.plans.stages import ALL_STAGES, STAGES, run_stages
from quotelens.queries import catalogue
from quotelens.session import build_session
from quotelens.sources.outputs import MissingTableError, OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelens").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MissingTableError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotelens", description="Price and supplier analytics"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the stages, skipping those that are finished"
    )
    run_parser.set_defaults(command=_handle_run)
    run_parser.add_argument(
        "--config", type=Path, help="TOML file with folders, window, weights and seed"
    )
    run_parser.add_argument("--data-dir", help="folder of the input tables")
    run_parser.add_argument("--output-dir", help="folder to publish into")
    run_parser.add_argument(
        "--stages",
        type=int,
        nargs="+",
        choices=ALL_STAGES,
        default=ALL_STAGES,
        help=", ".join(f"{stage.number}: {stage.name}" for stage in STAGES),
    )
    run_parser.add_argument(
        "--redo", action="store_true", help="run finished stages again"
    )

    query_parser = subparsers.add_parser(
        "query", help="run one query, and show or save its result"
    )
    query_parser.set_defaults(command=_handle_query)
    query_parser.add_argument("name", choices=catalogue(), metavar="NAME")
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output-dir", help="folder to publish into, for a query that publishes"
    )
    query_parser.add_argument(
        "--files-dir", help="folder of CSV files, for a query that loads files"
    )
    query_parser.add_argument(
        "--model-dir", help="folder of a training run, for a query that prices"
    )
    query_parser.add_argument(
        "--save", help="new folder in which to store the result as Parquet"
    )

    indices_parser = subparsers.add_parser(
        "indices", help="build the index tables from series files"
    )
    indices_parser.set_defaults(command=_handle_indices)
    indices_parser.add_argument(
        "--download-dir", required=True, help="folder of one CSV file per series"
    )
    indices_parser.add_argument(
        "--backup-dir", help="folder of files to use where a download failed"
    )
    indices_parser.add_argument(
        "--output-dir", required=True, help="folder to publish into"
    )

    load_parser = subparsers.add_parser(
        "load", help="load CSV quote files, setting malformed lines aside"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument(
        "--files-dir", required=True, help="folder of CSV files with a header"
    )
    load_parser.add_argument(
        "--output-dir", required=True, help="folder to publish into"
    )
    load_parser.add_argument(
        "--crlf", action="store_true", help="let carriage returns end lines too"
    )

    forests_parser = subparsers.add_parser(
        "forests", help="show what a depth limit costs the price forest"
    )
    forests_parser.set_defaults(command=_handle_forests)
    forests_parser.add_argument(
        "--output-dir", required=True, help="folder with the processed quotes"
    )
    forests_parser.add_argument(
        "--depth", type=int, default=ModelSettings().forest_depth
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )
    return parser


def _handle_run(arguments: argparse.Namespace) -> None:
    try:
        settings = (
            tomllib.loads(arguments.config.read_text()) if arguments.config else {}
        )
        config = RunConfig.from_dict(
            settings | _get_provided_options(arguments, "data_dir", "output_dir")
        )
    except (TypeError, ValueError) as error:
        raise SystemExit(f"Invalid configuration: {error}") from error
    run_stages(build_session(), config, arguments.stages, arguments.redo)


def _handle_query(arguments: argparse.Namespace) -> None:
    query = catalogue()[arguments.name]
    options = _get_provided_options(arguments, "output_dir", "files_dir", "model_dir")
    if unsupported_options := options.keys() - inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    result_df = query(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _handle_indices(arguments: argparse.Namespace) -> None:
    output = OutputFolder(build_session(), arguments.output_dir)
    publish_series_files(arguments.download_dir, arguments.backup_dir, output)


def _load(arguments: argparse.Namespace) -> None:
    output = OutputFolder(build_session(), arguments.output_dir)
    records_df = publish_quote_files(
        arguments.files_dir, output, None if arguments.crlf else "\n"
    )
    records_df.groupBy("status").count().show()


def _handle_forests(arguments: argparse.Namespace) -> None:
    output = OutputFolder(build_session(), arguments.output_dir)
    settings = ModelSettings(forest_depth=arguments.depth)
    publish_forest_depths(output.read("processed_quotes"), output, settings)
    output.read("forest_depth_comparison").show()


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in catalogue().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _get_provided_options(arguments: argparse.Namespace, *names: str) -> dict[str, str]:
    return {name: value for name in names if (value := getattr(arguments, name))}

"""Stage 6: publish the data table for each of the ten figures, for use with any charting tool."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from quotelens.models.diagnostics import leading_features, summarize_fit
from quotelens.operators import price_reports, sensitivity, supplier_reports
from quotelens.operators.market import trend_lines
from quotelens.plans.acquisition import INDEX_TABLES, read_market
from quotelens.plans.pricing import MODEL_TABLES
from quotelens.session import run_concurrently
from quotelens.sources.outputs import OutputFolder

_MARKET_TABLE = "market"
_QUOTES_TABLE = "processed_quotes"
_SCORECARD_TABLE = "supplier_scorecard_exact"

# Report name -> (builder function, input tables), in figure order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "macro_trend": (trend_lines, [_MARKET_TABLE]),
    "price_distribution": (price_reports.price_boxes, [_QUOTES_TABLE]),
    "material_sensitivity": (sensitivity.material_lines, [_QUOTES_TABLE]),
    "scale_economies": (sensitivity.volume_line, [_QUOTES_TABLE]),
    "cost_reliability_quadrants": (supplier_reports.quadrants, [_SCORECARD_TABLE]),
    "top_bottom_suppliers": (supplier_reports.best_and_worst, [_SCORECARD_TABLE]),
    "risk_spend_exposure": (supplier_reports.spend_exposure, [_SCORECARD_TABLE]),
    "fit_summary": (summarize_fit, ["price_model_comparison", "price_predictions"]),
    "top_features": (leading_features, ["feature_importance"]),
    "category_profile": (supplier_reports.profile_categories, [_SCORECARD_TABLE]),
}


def publish_reports(output: OutputFolder) -> None:
    """Rebuild and overwrite the report tables from the upstream tables in ``output``."""
    tables = [_QUOTES_TABLE, _SCORECARD_TABLE, *MODEL_TABLES]
    output.require(*INDEX_TABLES, *tables)
    inputs = {name: output.read(name) for name in tables} | {
        _MARKET_TABLE: read_market(output)
    }

    def write_report(name: str) -> None:
        build_report, input_tables = REPORTS[name]
        output.write(name, build_report(*(inputs[table] for table in input_tables)))

    run_concurrently(output.spark, [partial(write_report, name) for name in REPORTS])


def get_table_sizes(
    output: OutputFolder, tables: Sequence[tuple[int, str]], number_col: str
) -> DataFrame:
    """Return each published table's row and column counts, with its number in ``number_col``."""

    def get_size(number: int, name: str) -> DataFrame:
        df = output.read(name)
        return df.selectExpr(
            f"{number}L AS {number_col}",
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)}L AS n_columns",
        )

    sizes = run_concurrently(
        output.spark, [partial(get_size, *entry) for entry in tables]
    )
    return reduce(DataFrame.unionByName, sizes)

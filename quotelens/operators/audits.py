"""Data quality checks on quotes, and reconciliation against master data and market indices."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import finite, positive
from quotelens.operators.joins import broadcast_if_small
from quotelens.schemas import INDEX_COLUMNS, PROCESSED_COLUMNS, QUOTE_COLUMNS

_PROFILED_COLUMNS = {"raw": QUOTE_COLUMNS, "processed": PROCESSED_COLUMNS}

_MASTER_DATA_COLUMNS = [
    "supplier_id",
    "supplier_name",
    "country",
    "region",
    "component_type",
    "component_category",
]
_MASTER_DATA_CHECKS = {
    "unknown_supplier": "supplier IS NULL",
    "name_differs": "supplier IS NOT NULL AND NOT supplier_name <=> supplier.supplier_name",
    "country_differs": "supplier IS NOT NULL AND NOT country <=> supplier.country",
    "component_not_served": """supplier IS NOT NULL
        AND array_contains(supplier.served_components, component_type) IS NOT TRUE""",
    "unknown_country": "listed_region IS NULL",
    "region_differs": "listed_region IS NOT NULL AND NOT region <=> listed_region",
    "category_differs": "NOT component_category <=> category",
}


def quality_report(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Count the rows, columns and missing values of the quotes before and after preprocessing."""
    raw_profile = raw.select(*_profile_aggregates("raw", raw))
    return raw_profile.union(
        processed.select(*_profile_aggregates("processed", processed))
    )


class QualityObserver:
    """Collects the ``quality_report`` metrics by observing a job's existing passes."""

    def __init__(self) -> None:
        self._watched: dict[str, tuple[DataFrame, Observation]] = {}

    def __call__(self, stage: str, quotes: DataFrame) -> DataFrame:
        """Observe the ``raw``, ``distinct`` or ``processed`` quotes during their first action."""
        observation = Observation()
        self._watched[stage] = quotes, observation
        return quotes.observe(observation, *_profile_aggregates(stage, quotes))

    def report(self) -> dict[str, Any]:
        """Return row, column and null counts by stage, and the number of duplicates dropped.

        Call this after the observed passes have run. A task retried after executor loss is observed
        twice, and Spark skips a pass whose result must be empty. Both are detected by checking the
        raw row count, which Parquet provides without reading a column. The metrics are then
        recomputed directly.
        """
        raw = self._watched["raw"][0]
        metrics = {
            stage: _get_observed_metrics(observation)
            for stage, (_, observation) in self._watched.items()
        }
        if not all(metrics.values()) or metrics["raw"]["n_rows"] != raw.count():
            for stage, (quotes, _) in self._watched.items():
                metrics[stage] = (
                    quotes.select(*_profile_aggregates(stage, quotes)).first().asDict()
                )
        metric_names = {
            "rows": "n_rows",
            "columns": "n_columns",
            "null_cells": "null_cells",
        }
        report = {
            stage: {key: metrics[stage][metric] for key, metric in metric_names.items()}
            for stage in _PROFILED_COLUMNS
        }
        return report | {
            "duplicates_dropped": metrics["raw"]["n_rows"]
            - metrics["distinct"]["n_rows"]
        }


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the metrics, or an empty dict for a skipped pass, where ``get`` would fail."""
    return observation.get if observation._jo.getRow().length() else {}


def _profile_aggregates(stage: str, quotes: DataFrame) -> list[Column]:
    dtypes = dict(quotes.dtypes)
    columns = _PROFILED_COLUMNS.get(stage, [])
    values = (finite(name) if dtypes[name] == "double" else name for name in columns)
    n_missing = " + ".join(["0", *(f"int({value} IS NULL)" for value in values)])
    return [
        lit(stage).alias("stage"),
        expr("count(*) AS n_rows"),
        expr(f"{len(columns)}L AS n_columns"),
        expr(f"coalesce(sum({n_missing}), 0) AS null_cells"),
    ]


def audit_master_data(
    quotes: DataFrame,
    supplier_register: DataFrame,
    countries: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Return one row per check, with the number of quotes and suppliers that fail it.

    Quotes are pre-aggregated by their master data columns, so each combination is checked once.
    """
    quote_counts = aggregate(quotes, _MASTER_DATA_COLUMNS, n="count(*)")
    suppliers = supplier_register.selectExpr(
        "supplier_id", "struct(supplier_name, country, served_components) AS supplier"
    )
    regions = countries.selectExpr("country", "region AS listed_region")
    joined = (
        quote_counts.join(broadcast_if_small(suppliers), "supplier_id", "left")
        .join(broadcast_if_small(regions), "country", "left")
        .join(
            broadcast_if_small(components.select("component_type", "category")),
            "component_type",
            "left",
        )
    )
    failure_counts = {
        name: f"sum(IF({condition}, n, 0))"
        for name, condition in _MASTER_DATA_CHECKS.items()
    }
    per_supplier = aggregate(joined, ["supplier_id"], **failure_counts)
    totals = {
        name: f"struct(coalesce(sum({name}), 0) AS n_quotes, count_if({name} > 0) AS n_suppliers)"
        for name in failure_counts
    }
    per_check = aggregate(per_supplier, [], **totals).unpivot(
        [], list(totals), "check_name", "n"
    )
    return per_check.select("check_name", "n.*")


def audit_index_readings(quotes: DataFrame, market: DataFrame) -> DataFrame:
    """Compare index values on raw quotes with the final value, per ``market`` month and index."""
    cleaned = with_derived_columns(
        quotes, **{name: positive(name) for name in INDEX_COLUMNS}
    )
    summaries = {
        name: f"""struct(count(*) AS n_quotes, count({name}) AS n_usable, avg({name}) AS mean,
            min({name}) AS low, max({name}) AS high)"""
        for name in INDEX_COLUMNS
    }
    quoted_stats = aggregate(cleaned, ["year", "month"], **summaries)
    quoted_stats = quoted_stats.unpivot(
        ["year", "month"], INDEX_COLUMNS, "index_name", "quoted"
    )
    final_values = market.unpivot(
        ["date", "year", "month"], INDEX_COLUMNS, "index_name", "final_value"
    )
    return final_values.join(
        quoted_stats, ["year", "month", "index_name"], "left"
    ).selectExpr(
        "date",
        "index_name",
        "final_value",
        "coalesce(quoted.n_quotes, 0) AS n_quotes",
        "coalesce(quoted.n_quotes - quoted.n_usable, 0) AS n_missing",
        "quoted.mean AS mean_quoted",
        "greatest(abs(quoted.low - final_value), abs(quoted.high - final_value)) AS max_abs_gap",
    )

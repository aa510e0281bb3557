"""Builders for small test inputs. All names and figures are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelens.config import ModelSettings
from quotelens.functions.frames import create_literal_table
from quotelens.plans.preparation import QuoteLog
from quotelens.schemas import INDEX_COLUMNS, INPUT_TABLES, QUOTE_COLUMNS, SCORECARD

FIXED_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

# Small models for testing pipeline logic. Accuracy is tested with full-size models.
FAST_MODEL_SETTINGS = ModelSettings(forest_trees=4, forest_depth=4, boosting_trees=2)

VALID_QUOTE = {
    "quote_id": "Q",
    "supplier_id": "S1",
    "supplier_name": "Example Works",
    "component_type": "Axle",
    "component_category": "Chassis",
    "country": "Germany",
    "region": "Europe",
    "year": 2022,
    "month": 1,
    "order_volume": 1000,
    "unit_price": 100.0,
    "raw_material_index": 100.0,
    "energy_cost_index": 100.0,
    "exchange_rate_index": 100.0,
    "lead_time_days": 20,
    "on_time_delivery_rate": 0.9,
    "defect_rate": 0.02,
    "warranty_claim_rate": 0.01,
    "supplier_capacity_utilization": 0.8,
    "logistics_cost": 500.0,
    "risk_score_external": 30.0,
    "contract_type": "Spot",
    "sustainability_score": 60.0,
    "final_awarded": 1,
}

MASTER_ROWS = {
    "component_catalog": [
        ("Axle", "Chassis", 100.0, 0.5, 0.2, 0.1, 1.0, 800.0),
        ("Mirror", "Body", 20.0, 0.1, 0.1, 0.1, 0.5, 4.0),
    ],
    "contract_terms": [("Spot", 1.0, 1.0), ("Annual Contract", 0.9, 1.5)],
    "country_reference": [
        ("Germany", "Europe", "Home", "EUR", 0, 10),
        ("India", "Asia", "South Asia", "INR", 10_000, 50),
    ],
    "supplier_register": [
        ("S1", "Example Works", "Germany", "Balanced", ["Axle"], 0.8, None, 0.0)
    ],
    "supplier_archetypes": [("Balanced", 1.0, 0.9, 0.02, 0.0, 60.0, 0.0)],
    "region_priors": [("Europe", 5.0)],
}


def table(
    spark: SparkSession, name: str, rows: Iterable[tuple] | None = None
) -> DataFrame:
    """Build an input table from the given rows, defaulting to its ``MASTER_ROWS``."""
    return create_literal_table(
        spark, MASTER_ROWS[name] if rows is None else rows, INPUT_TABLES[name]
    )


def make_master_data(spark: SparkSession) -> dict[str, DataFrame]:
    """Build all master tables, keyed by name."""
    return {name: table(spark, name) for name in MASTER_ROWS}


def write_master_data(spark: SparkSession, data_dir: Path) -> None:
    """Write all master tables to ``data_dir`` as Parquet files."""
    for name, df in make_master_data(spark).items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")


def make_catalogues(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build the component and contract lookup tables."""
    return table(spark, "component_catalog"), table(spark, "contract_terms")


def quotes(spark: SparkSession, overrides: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build one quote per override of ``VALID_QUOTE``; default row numbers and IDs start at 1."""
    names = INPUT_TABLES["supplier_quotes"].names
    records = [
        {
            **VALID_QUOTE,
            "row_no": row_no,
            "quote_id": f"Q{row_no}",
            "received_at": FIXED_TIMESTAMP,
            **override,
        }
        for row_no, override in enumerate(overrides, start=1)
    ]
    return table(
        spark,
        "supplier_quotes",
        [[record[name] for name in names] for record in records],
    )


def make_quote_log(
    spark: SparkSession, overrides: Iterable[Mapping[str, Any]]
) -> QuoteLog:
    """Build a ``QuoteLog`` from ``quotes`` and the catalogues."""
    return QuoteLog(quotes(spark, overrides), *make_catalogues(spark))


def make_scorecard(
    spark: SparkSession, overrides: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build one scorecard row per override, defaulting to ``VALID_QUOTE``'s supplier and nulls."""
    records = [
        [(VALID_QUOTE | override).get(name) for name in SCORECARD.names]
        for override in overrides
    ]
    return create_literal_table(spark, records, SCORECARD)


def market(spark: SparkSession, monthly_values: Iterable[tuple]) -> DataFrame:
    """Build a monthly table of the three market indices, starting in January 2022."""
    rows = [
        (date(2022, month, 1), 2022, month, *values)
        for month, values in enumerate(monthly_values, 1)
    ]
    index_schema = ", ".join(f"{name} double" for name in INDEX_COLUMNS)
    return create_literal_table(
        spark, rows, f"date date, year bigint, month bigint, {index_schema}"
    )


def make_quote_line(**overrides: str) -> str:
    """Format ``VALID_QUOTE`` as a CSV line, overriding the given fields with raw text."""
    return ",".join(str((VALID_QUOTE | overrides)[name]) for name in QUOTE_COLUMNS)


def make_market_series(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build the market series table from (series, feed, date string, value) tuples."""
    return table(
        spark,
        "market_series",
        [(*row[:3], str(row[3]), FIXED_TIMESTAMP) for row in rows],
    )


def column(df: DataFrame, name: str, order: str = "row_no") -> list:
    """Collect the values of one column, sorted by the ``order`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def evaluate_expression(
    spark: SparkSession, expression: str, values: Iterable, data_type: str
) -> list:
    """Evaluate a SQL expression with column ``x`` set to each value."""
    df = create_literal_table(
        spark, enumerate(values), f"row_no bigint, x {data_type}"
    ).repartition(2)
    return column(df.selectExpr("row_no", f"{expression} AS result"), "result")


@contextmanager
def unreadable(*folders: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under ``folders`` so that any read fails."""
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.rglob("*.parquet")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        if file.exists():
            file.write_bytes(content)

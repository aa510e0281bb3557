"""The output directory where jobs publish tables for downstream jobs to read."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelens import schemas
from quotelens.session import new_scratch_path
from quotelens.sources.csv import read_csv, write_csv
from quotelens.sources.filesystem import (
    is_committed,
    read_completion_marker,
    overwrite_writer,
    write_json,
)

# Stored inside the table directory, so overwriting the table also removes it.
_ORIGIN_FILE = "_origin.json"


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a published table. If ``schema`` is None, it is read from the files."""

    format: str = "parquet"
    schema: StructType | None = None
    partition_by: str | None = None


# CSV for user-facing tables, Parquet for downstream jobs. Unlisted tables use ``TableLayout()``.
TABLE_LAYOUTS = {
    "commodity_index": TableLayout("csv", schemas.COMMODITY_INDEX),
    "energy_cost_index": TableLayout("csv", schemas.ENERGY_INDEX),
    "exchange_rate_index": TableLayout("csv", schemas.EXCHANGE_INDEX),
    "country_reference": TableLayout("csv", schemas.INPUT_TABLES["country_reference"]),
    "basket_manifest": TableLayout("json", schemas.BASKET_MANIFEST),
    "supplier_master": TableLayout("csv", schemas.SUPPLIER_MASTER),
    "supplier_history": TableLayout("parquet", schemas.SUPPLIER_HISTORY),
    "quote_facts": TableLayout("parquet", schemas.QUOTE_FACTS),
    "processed_quotes": TableLayout(
        "parquet", schemas.PROCESSED_QUOTES, partition_by="year"
    ),
    "processed_quotes_csv": TableLayout("csv", schemas.PROCESSED_QUOTES),
    "processed_uploads": TableLayout("csv", schemas.PROCESSED_QUOTES),
    "rejected_quotes": TableLayout("parquet", schemas.REJECTED_QUOTES),
    "accepted_quotes": TableLayout("parquet", schemas.ACCEPTED_QUOTES),
    "malformed_lines": TableLayout("parquet", schemas.MALFORMED_LINES),
    "price_model_comparison": TableLayout("csv", schemas.MODEL_COMPARISON),
    "price_predictions": TableLayout("csv", schemas.PRICE_PREDICTIONS),
    "feature_importance": TableLayout("csv", schemas.FEATURE_IMPORTANCE),
    "forest_depth_comparison": TableLayout("csv", schemas.FOREST_DEPTHS),
    "priced_quotes": TableLayout("parquet", schemas.PRICED_QUOTES),
    "price_book": TableLayout("parquet", schemas.PRICE_BOOK, partition_by="year"),
    "award_coefficients": TableLayout("csv", schemas.AWARD_COEFFICIENTS),
    "supplier_scorecard": TableLayout("csv", schemas.SCORECARD),
    "supplier_scorecard_exact": TableLayout("parquet", schemas.SCORECARD),
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing or partially written."""


@dataclass(frozen=True)
class OutputFolder:
    """A root directory with one subdirectory per named table."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> OutputFolder:
        """Return an ``OutputFolder`` at ``root``, defaulting to a new shared scratch path."""
        return cls(spark, root or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of a table or file."""
        return f"{self.root}/{name}"

    def has(self, *names: str) -> bool:
        """Return whether all the given tables are committed."""
        return all(is_committed(self.spark, self.path(name)) for name in names)

    def require(self, *names: str) -> None:
        """Raise ``MissingTableError`` listing any tables that are missing or partially written."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTableError(
                f"{self.root} has no complete table {', '.join(missing)}; "
                "run the stage that publishes it first"
            )

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, selecting the declared columns if it has a schema."""
        layout = TABLE_LAYOUTS.get(name, TableLayout())
        if layout.schema:
            df = df.selectExpr(*layout.schema.names)
        if layout.format == "csv":
            write_csv(df, self.path(name))
        else:
            overwrite_writer(df).save(
                self.path(name), layout.format, partitionBy=layout.partition_by
            )

    def read(self, name: str) -> DataFrame:
        """Read a published table with its columns in the declared order."""
        self.require(name)
        layout = TABLE_LAYOUTS.get(name, TableLayout())
        if layout.format == "csv":
            return read_csv(self.spark, self.path(name), layout.schema)
        df = self.spark.read.load(self.path(name), layout.format, layout.schema)
        return df.selectExpr(*layout.schema.names) if layout.schema else df

    @contextmanager
    def made_from(self, fingerprints: Mapping[str, str], *names: str) -> Iterator[None]:
        """Record the ``fingerprint_sources`` result for each table once the block succeeds."""
        yield
        for name in names:
            write_json(self.spark, self.path(f"{name}/{_ORIGIN_FILE}"), fingerprints)

    def origin(self, *names: str) -> dict[str, str] | None:
        """Return the tables' source fingerprints; None if they differ or a table is uncommitted."""
        markers = [
            read_completion_marker(self.spark, self.path(f"{name}/{_ORIGIN_FILE}"))
            for name in names
        ]
        return (
            markers[0]
            if self.has(*names) and markers.count(markers[0]) == len(names)
            else None
        )

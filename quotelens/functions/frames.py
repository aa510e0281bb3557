"""Apply named SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelens.functions.numeric import finite


def with_derived_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per expression."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, group_keys: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Group by ``group_keys`` and compute the given aggregates. With no keys, return one row."""
    agg_columns = [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
    return df.groupBy(*group_keys).agg(*agg_columns)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_derived_columns(
        df, **{name: finite(f"`{name}`") for name in double_columns}
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame. If it exceeds ``max_rows``, raise without fetching it in full."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"There may be at most {max_rows} {description}")
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small typed DataFrame from Python records, such as a hard-coded lookup table.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their size.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""Spark helpers shared by the operators: input columns, staging tables and skew handling."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from quotelens.session import materialize, scratch_scope, with_settings
from quotelens.sizing import SHUFFLE_PARTITIONS_SETTING

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    ARROW_BATCH_SETTING: "16m",
}

# By default, Parquet writes 100 rows to a page before checking its size.
_LARGE_ROW_SETTINGS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input Parquet table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and have Spark clean up its shuffle files.

    Losing an executor then only requires recomputing from the last staged table, and disks hold
    shuffle data for one step at a time. Set ``large_rows`` for multi-megabyte rows, so that readers
    load only a few at once.
    """
    parquet_settings = _LARGE_ROW_SETTINGS if large_rows else {}
    return materialize(df, label, _STAGING_SETTINGS | parquet_settings)


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write a new persistent table with the settings that ``stage`` uses for ``large_rows``."""
    with_settings(df, _STAGING_SETTINGS | _LARGE_ROW_SETTINGS).write.parquet(path)


def freeing_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to clean up its staged tables, except those its result depends on."""

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(df.sparkSession) as scope:
            return scope.keep(operator(df, *args, **kwargs))

    return wrapper


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> list[Column]:
    """Return a non-null composite key (``key_id``, ``key_hash``) built from a row's id and text."""
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64(text()).alias("key_hash"),
    ]


def packed_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid column name collisions."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Expand the ``packed_row`` struct. New columns replace same-named ones or are appended."""
    computed_df = df.select(
        "row", *(column.alias(f"new_{name}") for name, column in new_columns.items())
    )
    pending = {name: computed_df[f"new_{name}"] for name in new_columns}
    names = df.schema["row"].dataType.names
    row_columns = [
        pending.pop(name.lower(), computed_df["row"][name]).alias(name)
        for name in names
    ]
    return computed_df.select(
        *row_columns, *(column.alias(name) for name, column in pending.items())
    )


def vector_norm() -> Column:
    """Return the L2 norm of ``embedding``; null if it is null, zero or has null/non-finite values."""
    sum_squares = (
        "aggregate(embedding, 0d, (total, x) -> total + double(x) * double(x))"
    )
    safe_sqrt = "total -> if(total > 0 AND total < double('inf'), sqrt(total), NULL)"
    return expr(f"transform(array({sum_squares}), {safe_sqrt})[0]")


def salt(df: DataFrame, *spread_by: str) -> Column:
    """Return a salt that spreads a key's rows over as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(*spread_by), get_shuffle_partitions(df))


def with_group_aggregates(
    input_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    having: str = "true",
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups whose aggregates satisfy ``having``.

    Each entry in ``totals`` pairs ``F.min``, ``F.max`` or ``F.sum`` with its input column. Groups
    are salted on the ``spread_by`` columns and pre-aggregated to one row per salt value, so
    arbitrarily skewed keys are supported.
    """
    salted_df = input_df.withColumn("_part", salt(input_df, *spread_by))
    partials_df = salted_df.groupBy(key, "_part").agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in totals.items())
    )
    window = Window.partitionBy(key)
    totals_df = partials_df.withColumns(
        {name: totals[name][0](name).over(window) for name in totals}
    )
    return salted_df.join(totals_df.filter(having), [key, "_part"]).drop("_part")


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed fact table to a large dimension table with one row per key.

    Each dimension row is replicated only to the salt values that have fact rows for its key.
    """
    salted_df = fact_df.withColumn("_part", salt(fact_df, *spread_by))
    replicated_df = salted_df.select(key, "_part").distinct().join(dim_df, key)
    return salted_df.join(replicated_df, [key, "_part"], how).drop("_part")

"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from quotelens.functions.frames import aggregate, create_literal_table
from quotelens.session import materialize
from quotelens.sizing import SHUFFLE_PARTITIONS_SETTING, is_small

# Keys with at least this share of the rows are salted, so there are at most 1 / share hot keys.
HOT_KEY_SHARE = 0.001

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 32
_MAX_SALTS = 8192


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise leave the join strategy to the planner."""
    return broadcast(df) if is_small(df) else df


def materialize_and_broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, for an aggregate whose size is unknown until materialized."""
    return (
        broadcast(summary)
        if is_small(summary)
        else broadcast_if_small(materialize(summary, "summary"))
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    origin: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Left- or inner-join facts to a dimension that grows with the data.

    Broadcasts the dimension if it is small and falls back to ``join_salted`` otherwise.
    """
    if is_small(dimension):
        return facts.join(broadcast(dimension), [key, *also_on], how)
    return join_salted(facts, dimension, key, how, spread_by, origin, also_on)


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    origin: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Left- or inner-join on ``key`` and ``also_on``, salting hot keys to avoid skew.

    Fact rows with a hot key are distributed across shuffle partitions by hashing the ``spread_by``
    expressions, and only the dimension rows for those keys are replicated. Null keys never match,
    so those rows can go to any partition. Salting is skipped for small fact tables.

    Detecting hot keys scans the key column twice. If ``facts`` is expensive to compute, pass its
    stored source table as ``origin`` to scan that instead.
    """
    origin = facts if origin is None else origin
    if is_small(origin):
        return facts.join(dimension, [key, *also_on], how)
    schema = StructType([origin.schema[key]]).add("_salts", "integer")
    hot_keys = broadcast(
        create_literal_table(
            facts.sparkSession, compute_salt_counts(origin, key).items(), schema
        )
    )
    n_salts = coalesce("_salts", lit(1))
    row_hash = F.hash(*map(expr, spread_by))
    salt = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, n_salts))
    salted_facts = (
        facts.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    salted_dimension = (
        dimension.join(hot_keys, key, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return salted_facts.join(salted_dimension, [key, "_salt", *also_on], how).drop(
        "_salt"
    )


def compute_salt_counts(facts: DataFrame, key: str) -> dict[object, int]:
    """Return the number of salts for each hot key, proportional to its share of the fact rows.

    The frequent-items sketch can return false positives, so an exact count verifies its candidates.
    """
    candidates = (
        facts.select(key).dropna().stat.freqItems([key], HOT_KEY_SHARE).first()[0]
    )
    candidate_key = when(col(key).isin(candidates), col(key))
    counts = dict(facts.groupBy(candidate_key).count().collect())
    total = sum(counts.values())
    n_partitions = int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return {
        value: min(
            math.ceil(_SALTS_PER_PARTITION * n_partitions * count / total), _MAX_SALTS
        )
        for value, count in counts.items()
        if value is not None and count >= HOT_KEY_SHARE * total
    }


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, or global aggregates if ``keys`` is empty.

    Avoids a window, which would shuffle each group into a single task. Keys must not be null.
    """
    aggregated = aggregate(df, keys, **aggregates)
    if keys:
        return df.join(materialize_and_broadcast_if_small(aggregated), list(keys))
    row = aggregated.first()
    return df.withColumns(
        {name: lit(row[name]).cast(dtype) for name, dtype in aggregated.dtypes}
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with matching keys in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` without matching keys in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    join_condition = " AND ".join(f"{key} <=> _other_{key}" for key in keys)
    return df.join(broadcast_if_small(other_keys), expr(join_condition), how)

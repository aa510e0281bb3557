"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` holds all distinct values of a group in one buffer. This module counts the
values first, which distributes each group across the cluster. While the counts are still large,
each bucket of values that cannot contain a target rank is collapsed into one weighted row, which
preserves the exact values at the target ranks. Only the bounded remainder is sorted per group.

Group keys must not be null, and values must be finite or null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import double
from quotelens.operators.joins import broadcast_if_small
from quotelens.session import materialize
from quotelens.sizing import is_small

QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}

# Buckets per natural-log unit in each narrowing pass. A bucket in the last pass can contain only
# a few million distinct doubles, regardless of the data.
_RESOLUTIONS = (2**10, 2**30)

# Shifts the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 746


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, /, **probabilities: float
) -> DataFrame:
    """Return one row per group with a linearly interpolated quantile per named probability."""
    counts = materialize(value_counts(df, keys, column), "value-counts")
    return quantiles_from_counts(counts, keys, **probabilities)


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` of a column per group."""
    values = df.selectExpr(*keys, f"{column} AS value").filter("value IS NOT NULL")
    return aggregate(values, [*keys, "value"], n="count(*)")


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], /, **probabilities: float
) -> DataFrame:
    """Compute exact quantiles from a materialized ``value_counts`` result or a union of several."""
    for resolution in _RESOLUTIONS:
        if is_small(counts):
            break
        counts = _narrow_value_counts(counts, keys, probabilities.values(), resolution)
    quantiles = {
        name: _quantile_sql(probability) for name, probability in probabilities.items()
    }
    return aggregate(_with_ranks(counts, keys), keys, **quantiles)


def _with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count ``reach`` and the group's highest zero-based rank ``last_rank``.

    Each row covers the ranks ``reach - n`` to ``reach - 1``.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING"
    return with_derived_columns(
        counts,
        reach=f"sum(n) OVER ({window_prefix} AND CURRENT ROW)",
        last_rank=f"sum(n) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) - 1",
    )


def _quantile_sql(probability: float) -> str:
    rank = f"{double(probability)} * last_rank"
    lower = f"min(IF(reach > floor({rank}), value, NULL))"
    upper = f"min(IF(reach > ceil({rank}), value, NULL))"
    fraction = f"max({rank} - floor({rank}))"
    return f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"


def _narrow_value_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Iterable[float],
    resolution: int,
) -> DataFrame:
    magnitude = f"floor((ln(abs(value)) + {_LOG_OFFSET}) * {resolution})"
    bucketed = with_derived_columns(
        counts, value_range=f"IF(value = 0, 0, bigint(signum(value)) * {magnitude})"
    )
    bucket_key = [*keys, "value_range"]
    buckets = aggregate(bucketed, bucket_key, value="min(value)", n="sum(n)")
    buckets = materialize(_with_ranks(buckets, keys), "value-ranges")
    ranks = [f"{double(probability)} * last_rank" for probability in probabilities]
    has_target_rank = " OR ".join(
        f"(reach > floor({rank}) AND reach - n <= ceil({rank}))" for rank in ranks
    )
    candidates = bucketed.join(
        broadcast_if_small(buckets.filter(has_target_rank).select(*bucket_key)),
        bucket_key,
        "left_semi",
    )
    collapsed = buckets.filter(f"NOT ({has_target_rank})").select(*keys, "value", "n")
    narrowed = aggregate(candidates, [*keys, "value"], n="sum(n)").unionByName(
        collapsed
    )
    return materialize(narrowed, "value-counts")

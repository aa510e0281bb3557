"""Operations over a global sort order that avoid shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, broadcast, row_number

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.operators.joins import with_group_aggregates
from quotelens.session import NARROW_ROW_ARROW_SETTINGS, materialize
from quotelens.sizing import is_small


def ordered_slices(
    frame: DataFrame, order: Sequence[str], thin: Callable | None = None
) -> DataFrame:
    """Range-partition a table into slices of similar size, sorted ascending with nulls last.

    Adds ``_slice``, the partition id, and ``_place``, which increases with the sort order and is
    consecutive within a slice. Range boundaries are randomly sampled, so the result is materialized
    to keep reads consistent. ``order`` must be unique. For a narrow table, ``thin`` can filter the
    sorted Arrow batches before materialization.
    """
    sort_keys = [asc_nulls_last(name) for name in order]
    partitioned = frame.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    if thin:
        partitioned = partitioned.mapInArrow(thin, partitioned.schema)
    indexed = with_derived_columns(
        partitioned,
        _slice="spark_partition_id()",
        _place="monotonically_increasing_id()",
    )
    return materialize(indexed, "slices", NARROW_ROW_ARROW_SETTINGS if thin else None)


def with_row_number(
    frame: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, sorted by a unique ``order``.

    Only the slice sizes are accumulated in a single task, and the resulting offsets are broadcast.
    """
    slices = ordered_slices(frame, order)
    sizes = aggregate(slices, ["_slice"], size="count(*)", first_place="min(_place)")
    offsets = sizes.selectExpr(
        "_slice", "sum(size) OVER (ORDER BY _slice) - size - first_place + 1 AS _shift"
    )
    numbered = with_derived_columns(
        slices.join(broadcast(offsets), "_slice"), **{output_col: "_place + _shift"}
    )
    return numbered.drop("_slice", "_place", "_shift")


def with_running_total(
    frame: DataFrame, order: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add a running total of the integer column ``amount_col``, excluding the current row."""
    slices = ordered_slices(frame, order)
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = aggregate(slices, ["_slice"], total=f"sum({amount_col})").selectExpr(
        "_slice",
        f"coalesce(sum(total) OVER (ORDER BY _slice {preceding_rows}), 0) AS _shift",
    )
    local_sum = f"coalesce(sum({amount_col}) OVER (PARTITION BY _slice ORDER BY _place {preceding_rows}), 0)"
    summed = with_derived_columns(
        slices.join(broadcast(offsets), "_slice"),
        **{output_col: f"_shift + {local_sum}"},
    )
    return summed.drop("_slice", "_place", "_shift")


def with_group_row_number(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Only small tables sort a group in a single task."""
    if is_small(frame):
        window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order))
        return frame.withColumn(output_col, row_number().over(window).cast("bigint"))
    numbered = with_group_aggregates(
        with_row_number(frame, [*keys, *order], output_col),
        keys,
        _first=f"min({output_col})",
    )
    return with_derived_columns(
        numbered, **{output_col: f"{output_col} - _first + 1"}
    ).select(*frame.columns, output_col)


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL ``order``, numbered in ``rank_col``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles few rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    top_rows = with_derived_columns(frame, **{rank_col: rank_expr}).filter(
        f"{rank_col} <= {n}"
    )
    return with_derived_columns(top_rows, **{rank_col: f"bigint({rank_col})"})


def split_by_range(frame: DataFrame, range_col: str, n_parts: int) -> list[DataFrame]:
    """Split a table into ascending, equal-width ranges of a non-null integer or timestamp column.

    The split is deterministic and assigns each row to exactly one part. Each part filters directly
    on the column, so predicate pushdown can skip data outside its range.
    """
    is_timestamp = dict(frame.dtypes)[range_col] == "timestamp"
    numeric_expr = f"unix_micros({range_col})" if is_timestamp else range_col
    bound_template = "timestamp_micros({})" if is_timestamp else "{}"
    low, high = aggregate(
        frame, [], low=f"min({numeric_expr})", high=f"max({numeric_expr})"
    ).first()
    if low is None:
        return [frame] * n_parts
    boundaries = [
        low + (high - low + 1) * part // n_parts for part in range(n_parts + 1)
    ]
    return [
        frame.filter(
            f"{range_col} >= {bound_template.format(start)} AND {range_col} < {bound_template.format(end)}"
        )
        for start, end in pairwise(boundaries)
    ]

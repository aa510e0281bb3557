"""Forward-fill nulls across a whole table, then backfill any leading nulls.

Only the sort keys and the columns to fill are sorted. They are range-partitioned evenly regardless
of how row numbers are distributed, and each partition receives one carry value from the preceding
ones, so a skewed month does not reduce parallelism. After sorting, only rows with nulls and rows
that may supply a fill value are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.operators.ordering import ordered_slices
from quotelens.session import materialize
from quotelens.sizing import is_small

_ROWS_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def fill_gaps(
    rows: DataFrame,
    columns: Sequence[str],
    period: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``columns``, ordering by ``period`` (nulls last) and the unique ``row_no``.

    Fill values are broadcast if they are few. Otherwise only rows with nulls are joined to them.
    Pass ``origin`` to compute them from a table of the same rows that is cheaper to read the
    required columns from.
    """
    has_gap = " OR ".join(f"{name} IS NULL" for name in columns)
    carry_columns = [f"_carry_{name}" for name in columns]
    projected = (rows if origin is None else origin).select("row_no", *period, *columns)
    carried = with_carry_values(
        projected, columns, [*period, "row_no"], thin=_make_gap_fill_filter(columns)
    )
    fill_values = materialize(
        carried.filter(has_gap).select("row_no", *carry_columns), "fills"
    )

    def apply_fills(df: DataFrame, fill_values: DataFrame) -> DataFrame:
        fill_exprs = {name: f"coalesce({name}, _carry_{name})" for name in columns}
        return with_derived_columns(
            df.join(fill_values, "row_no", "left"), **fill_exprs
        ).select(*rows.columns)

    if is_small(fill_values):
        return apply_fills(rows, broadcast(fill_values))
    return rows.filter(f"NOT ({has_gap})").union(
        apply_fills(rows.filter(has_gap), fill_values)
    )


def fill_within_periods(
    rows: DataFrame, columns: Sequence[str], period: Sequence[str]
) -> DataFrame:
    """Like ``fill_gaps``, but only forward-fill from earlier values in the same period."""
    period_key = {"_own_period": nulls_last_key(period)}
    start_exprs = {
        f"_from_{name}": f"min(IF({name} IS NULL, NULL, row_no))" for name in columns
    }
    starts = materialize_and_broadcast_if_small(
        aggregate(
            with_derived_columns(rows, **period_key), ["_own_period"], **start_exprs
        )
    )
    filled = with_derived_columns(fill_gaps(rows, columns, period), **period_key).join(
        starts, "_own_period"
    )
    value_exprs = {
        name: f"IF(row_no >= _from_{name}, {name}, NULL)" for name in columns
    }
    return with_derived_columns(filled, **value_exprs).select(*rows.columns)


def nulls_last_key(columns: Sequence[str]) -> str:
    """Build a non-null struct expression that sorts like ``columns`` with nulls last."""
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in columns)
    return f"struct({fields})"


def with_carry_values(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    first_prefix: str = "",
    thin: Callable | None = None,
) -> DataFrame:
    """Add ``_carry_<column>``: the previous non-null value, falling back to the first overall.

    ``order`` must be unique. For pre-aggregated rows, such as those from ``boundary_aggregates``,
    the first value is read from the column prefixed with ``first_prefix``. For large tables,
    ``thin`` is passed to ``ordered_slices`` and only the rows it keeps are returned.
    """
    if is_small(rows):
        order_by = ", ".join(f"{name} NULLS LAST" for name in order)
        return with_derived_columns(
            rows, **_carry_expressions(columns, order_by, first_prefix)
        )
    slices = ordered_slices(rows, order, thin)
    slice_boundaries = aggregate(
        slices, ["_slice"], **boundary_aggregates(columns, "_place", first_prefix)
    )
    carry_exprs = _carry_expressions(columns, "_slice", "_first_")
    slice_carries = with_derived_columns(slice_boundaries, **carry_exprs).select(
        "_slice", *carry_exprs
    )
    preceding_window = f"PARTITION BY _slice ORDER BY _place {_ROWS_BEFORE}"
    row_carry_exprs = {
        f"_carry_{name}": f"coalesce(last({name}, true) OVER ({preceding_window}), _carry_{name})"
        for name in columns
    }
    joined = slices.join(broadcast(slice_carries), "_slice")
    return with_derived_columns(joined, **row_carry_exprs).drop("_slice", "_place")


def boundary_aggregates(
    columns: Sequence[str], order_col: str, first_prefix: str = ""
) -> dict[str, str]:
    """Build aggregates for the first (``_first_<name>``) and last (``<name>``) non-null values."""

    def boundary_expr(agg_func: str, column: str) -> str:
        return f"{agg_func}({column}, IF({column} IS NULL, NULL, {order_col}))"

    first_exprs = {
        f"_first_{name}": boundary_expr("min_by", first_prefix + name)
        for name in columns
    }
    return first_exprs | {name: boundary_expr("max_by", name) for name in columns}


def _make_gap_fill_filter(columns: Sequence[str]) -> Callable:
    """Build a filter for sorted batches that keeps rows with nulls and their possible fill sources.

    A complete row is needed for forward fill only if the next row has a null (possibly in the next
    batch), and for backfill only if it is the first complete row.
    """

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            has_gap = np.any(
                [np.asarray(batch[name].is_null()) for name in columns], axis=0
            )
            keep_mask = has_gap | np.append(has_gap[1:], True)
            keep_mask[has_gap.argmin()] = True
            yield batch.filter(keep_mask)

    return filter_batches


def _carry_expressions(
    columns: Sequence[str], order: str, first_prefix: str
) -> dict[str, str]:
    return {
        f"_carry_{name}": f"""coalesce(
            last({name}, true) OVER (ORDER BY {order} {_ROWS_BEFORE}),
            first({first_prefix}{name}, true) OVER (ORDER BY {order} {_ALL_ROWS}))"""
        for name in columns
    }

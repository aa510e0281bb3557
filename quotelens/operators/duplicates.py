"""Deduplicate quotes by id, keeping the lowest ``row_no``. Null ids are treated as equal."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from quotelens.functions.frames import aggregate, with_derived_columns, null_non_finite
from quotelens.operators.ordering import top_n_per_group
from quotelens.schemas import QUOTE_COLUMNS
from quotelens.session import materialize
from quotelens.sizing import is_small

# A log above this multiple of the small-table limit likely has too many duplicate ids to broadcast.
_LISTABLE_LOG_SIZE = 64

# Size limits for the duplicate bitmap and its log, as multiples of the small-table limit. Bitmap
# rows are pairs of numbers, which use far less memory relative to their stored size than strings.
# The bitmap of a larger log is not expected to fit.
_MARKS_SIZE = 6
_MARKABLE_LOG_SIZE = 2048

_IS_LATER_COPY = "quote_id <=> _repeated_id AND row_no > _first_row_no"
_WORD = "shiftright(row_no, 6)"
_BIT = "shiftleft(1L, int(row_no & 63))"


class _DuplicateLookup(NamedTuple):
    """A broadcast table that matches only duplicate rows, once each. Its last column is non-null."""

    table: DataFrame
    on: Column


def first_copies(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the first row for each quote id.

    If the duplicate ids, or else a bitmap of duplicate rows, can be broadcast, the quotes
    themselves are not shuffled. Otherwise each task shuffles only its own first row per id, so even
    heavily duplicated ids do not cause skew.
    """
    return _drop_duplicates(quotes, _build_duplicate_lookup(quotes))


def deduplicate_for_reuse(
    quotes: DataFrame, watch: Callable[[str, DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return ``first_copies`` twice: for repeated column-pruned scans, and for one full scan.

    If deduplication needs a shuffle, the result is materialized so that it runs only once. ``watch``
    is applied to the ``raw`` and ``distinct`` quotes on the single pass that reads all columns.
    """
    lookup = _build_duplicate_lookup(quotes)
    observed = watch("distinct", _drop_duplicates(watch("raw", quotes), lookup))
    if lookup is not None:
        return _drop_duplicates(quotes, lookup), observed
    materialized = materialize(observed, "first-copies")
    return materialized, materialized


def flag_duplicates(quotes: DataFrame) -> DataFrame:
    """Add ``is_later_copy``, which is true for the rows that ``first_copies`` drops."""
    lookup = _build_duplicate_lookup(quotes)
    if lookup is not None:
        joined = quotes.join(*lookup, "left")
        flagged = with_derived_columns(
            joined, is_later_copy=f"{lookup.table.columns[-1]} IS NOT NULL"
        )
        return flagged.drop(*lookup.table.columns)
    first_rows = aggregate(quotes, ["quote_id"], row_no="min(row_no)")
    flags = first_rows.selectExpr("row_no", "false AS is_later_copy")
    return quotes.join(flags, "row_no", "left").fillna({"is_later_copy": True})


def audit_duplicates(quotes: DataFrame) -> DataFrame:
    """Report each duplicate id's retained row, the rows dropped, and how many conflict with it."""
    duplicate_ids = _broadcast_duplicate_ids(quotes)
    if duplicate_ids is not None:
        quotes = quotes.join(
            duplicate_ids, expr("quote_id <=> _repeated_id"), "left_semi"
        )
    versions = aggregate(
        null_non_finite(quotes), QUOTE_COLUMNS, row_no="min(row_no)", n="count(*)"
    )
    per_id = aggregate(
        versions,
        ["quote_id"],
        kept_row_no="min(row_no)",
        n_dropped="sum(n) - 1",
        n_conflicting="sum(n) - min_by(n, row_no)",
    )
    duplicates = per_id.filter("n_dropped > 0")
    return duplicates.select("kept_row_no", "quote_id", "n_dropped", "n_conflicting")


def _drop_duplicates(quotes: DataFrame, later: _DuplicateLookup | None) -> DataFrame:
    if later is not None:
        return quotes.join(*later, "left_anti")
    return top_n_per_group(quotes, ["quote_id"], "row_no", 1, "_copy").drop("_copy")


def _build_duplicate_lookup(quotes: DataFrame) -> _DuplicateLookup | None:
    """Build a lookup of duplicates by id or else by row number; None if too large to broadcast."""
    if (duplicate_ids := _broadcast_duplicate_ids(quotes)) is not None:
        return _DuplicateLookup(duplicate_ids, expr(_IS_LATER_COPY))
    if (bitmap := _broadcast_duplicate_bitmap(quotes)) is not None:
        return _DuplicateLookup(
            bitmap, expr(f"{_WORD} = _word AND (_later & {_BIT}) != 0")
        )
    return None


def _broadcast_duplicate_bitmap(quotes: DataFrame) -> DataFrame | None:
    """Return a bitmap of duplicate row numbers in 64-bit words, or None if too large to broadcast.

    Only the ids and their row numbers are shuffled, and each task sends an id once.
    """
    if not is_small(quotes, times=_MARKABLE_LOG_SIZE):
        return None
    first_rows = aggregate(quotes, ["quote_id"], row_no="min(row_no)")
    bits = quotes.selectExpr(f"{_WORD} AS _word", f"{_BIT} AS sent", "0L AS kept")
    bits = bits.union(first_rows.selectExpr(_WORD, "0L", _BIT))
    bitmap = aggregate(bits, ["_word"], _later="bit_or(sent) & ~bit_or(kept)")
    bitmap = materialize(bitmap.filter("_later != 0"), "later-copies")
    return broadcast(bitmap) if is_small(bitmap, times=_MARKS_SIZE) else None


def _broadcast_duplicate_ids(quotes: DataFrame) -> DataFrame | None:
    """Return duplicate ids and their first row numbers, hinted for broadcast, or None if too large."""
    if not is_small(quotes, times=_LISTABLE_LOG_SIZE):
        return None
    id_counts = aggregate(
        quotes, ["quote_id"], _first_row_no="min(row_no)", n="count(*)"
    )
    duplicate_ids = id_counts.filter("n > 1").selectExpr(
        "quote_id AS _repeated_id", "_first_row_no"
    )
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    return broadcast(duplicate_ids) if is_small(duplicate_ids) else None

"""Sparse suffix sorting for exact detection of all duplicate windows in text.

A window is ``length`` consecutive bytes. Its anchor (minimizer) is the position of its eight-byte
substring with the smallest hash, so identical windows have the same anchor offset. Adjacent windows
usually share an anchor: with 50-byte windows, one position in 22 is an anchor. Only suffixes that
start at anchors are sorted, and each stores the bytes of all its windows on both sides of the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quotelens.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_column,
    binary_column_to_numpy,
    sliding_uint64_windows,
    lengths_to_offsets,
    broadcast_segment_reduce,
    concat_ranges,
    run_offsets,
)

ANCHOR_BYTES = 8

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


def multikey_quicksort(
    rows: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices that sort a byte matrix's rows, optionally within each ``offsets`` range.

    Implements three-way radix quicksort (Bentley and Sedgewick, 1997) with eight-byte symbols.
    Each partition is split around a pivot symbol, and rows equal to it advance to their next
    symbol, so shared prefixes are never compared twice. Steps are vectorised over active partitions.
    """
    n_rows = len(rows)
    n_symbols = -(-rows.shape[1] // 8)
    symbols = np.zeros((n_symbols, n_rows, 8), np.uint8)
    for depth, symbol in enumerate(symbols):
        chunk = rows[:, 8 * depth : 8 * depth + 8]
        symbol[:, : chunk.shape[1]] = chunk
    symbols = symbols.view("<u8").ravel().byteswap(inplace=True)
    offsets = np.array([0, n_rows]) if offsets is None else offsets
    starts, sizes = offsets[:-1], np.diff(offsets)
    depths = np.zeros_like(sizes)
    order = np.empty(n_rows, np.int64)
    rng = np.random.default_rng(0)

    # Index of each active row's current symbol, grouped by partition.
    cursors = np.arange(n_rows)
    while True:
        is_done = (sizes <= 1) | (depths == n_symbols)
        done_mask = np.repeat(is_done, sizes)
        order[concat_ranges(starts[is_done], sizes[is_done])] = cursors[
            done_mask
        ] % max(n_rows, 1)
        cursors, active = cursors[~done_mask], np.flatnonzero(~is_done)
        if not len(active):
            return order
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
        values, cursor_starts = symbols[cursors], lengths_to_offsets(sizes)[:-1]
        pivot_indices = cursor_starts + (rng.random(len(sizes)) * sizes).astype(
            np.int64
        )
        pivots = np.repeat(values[pivot_indices], sizes)
        less, greater = values < pivots, values > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, cursor_starts, dtype=np.int64)
            for mask in (less, greater)
        )
        below, equal, above = (
            cursors.compress(mask) for mask in (less, ~(less | greater), greater)
        )
        cursors = np.concatenate([below, equal + n_rows, above])
        starts = np.concatenate([starts, starts + n_less, starts + sizes - n_greater])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        depths = np.concatenate([depths, depths + 1, depths])


class SuffixLayout:
    """Binary record layout of an anchored suffix, for windows of ``length`` bytes.

    The anchor is at column ``reach`` of ``context``. The record's windows cover ``before`` bytes to
    the left of that column and ``after`` bytes starting at it; the rest are zeroed. ``start`` is
    the first window's offset in its document. ``key`` overlays the suffix and the fields after it,
    so even records with identical suffixes can be split across buckets.
    """

    def __init__(self, length: int) -> None:
        if not 2 * ANCHOR_BYTES <= length <= 255:
            raise ValueError("The length of a window must be from 16 to 255 bytes")
        self.length = length
        self.reach = length - ANCHOR_BYTES
        self.width = width = self.reach + length
        fields = {
            "context": ((np.uint8, width), 0),
            "before": (np.uint8, width),
            "after": (np.uint8, width + 1),
            "doc_id": ("<i8", width + 2),
            "start": ("<i4", width + 10),
            "key": (f"S{length + 14}", self.reach),
        }
        self.dtype = np.dtype(fields)
        self.bytes_per_suffix = (self.reach + 2) / 2

    def fields(self, records: np.ndarray) -> np.ndarray:
        """View a byte matrix with one record per row as a structured array."""
        return records.view(self.dtype)[:, 0]

    def extract(self, ids: np.ndarray, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield suffix records covering every window exactly once, in batches of a few thousand."""
        data, offsets = binary_column_to_numpy(texts)
        last_window_starts = offsets[1:] - self.length
        text_bounds = np.sort(np.concatenate([offsets, last_window_starts + 1]))
        contexts = sliding_window_view(
            np.pad(data, (self.reach, self.length)), self.width
        )
        columns = np.arange(self.width) - self.reach
        counts = np.arange(self.length + 1)[:, None]
        left_masks = np.where(columns >= -counts, 255, 0).astype(np.uint8)
        right_masks = np.where(columns < counts, 255, 0).astype(np.uint8)

        for base in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            anchors = self._anchors(
                data[base : base + _WINDOWS_PER_BATCH + self.length - 1]
            )
            is_boundary = np.ones(len(anchors) + 1, bool)
            is_boundary[1:-1] = anchors[1:] != anchors[:-1]
            in_batch = slice(*np.searchsorted(text_bounds, [base, base + len(anchors)]))
            is_boundary[text_bounds[in_batch] - base] = True
            bounds = np.flatnonzero(is_boundary) + base
            text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            is_valid = bounds[:-1] <= last_window_starts[text_idx]
            text_idx = text_idx[is_valid]
            first = bounds[:-1][is_valid]
            last = bounds[1:][is_valid] - 1
            anchor = anchors[first - base].astype(np.int64) + base

            records = np.empty((len(first), self.dtype.itemsize), np.uint8)
            fields = self.fields(records)
            before = anchor - first
            after = last + self.length - anchor
            records[:, : self.width] = (
                contexts[anchor] & left_masks[before] & right_masks[after]
            )
            fields["before"], fields["after"] = before, after
            fields["doc_id"], fields["start"] = ids[text_idx], first - offsets[text_idx]
            yield records

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each window's leftmost minimum-hash position via a span-doubling sliding minimum."""
        hashes = (
            ~sliding_uint64_windows(data)[: len(data) - ANCHOR_BYTES + 1] * GOLDEN_GAMMA
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima & _POSITION_MASK

    def find_repeats(self, records: np.ndarray, splitters: list[bytes]) -> pa.Table:
        """Sort one bucket and return ``(doc_id, start, end, window)`` rows.

        A row with a null ``window`` is a range that also occurs in a document with a smaller id.
        Other rows are the earliest local occurrence of a window that may recur across a splitter.
        """
        records = records[self._suffix_order(records)]
        is_duplicate = _is_later_duplicate(
            self.fields(records)["doc_id"], records[:, : self.width + 2]
        )
        duplicates = self.fields(records[is_duplicate])
        records = records[~is_duplicate]
        fields = self.fields(records)

        # Column c of these masks corresponds to the window starting at column c of the context.
        columns = np.arange(self.reach + 1)
        first = self.reach - fields["before"]
        last = fields["after"] - ANCHOR_BYTES
        window_mask = (columns >= first[:, None]) & (columns <= last[:, None])
        repeated = self._repeated_windows(records, window_mask)
        context_starts = fields["start"] - first

        # Every window in a record contains its anchor, so any subset forms one contiguous range.
        matched = np.flatnonzero(repeated.any(axis=1))
        starts = context_starts[matched] + repeated[matched].argmax(axis=1)
        ends = (
            context_starts[matched]
            + self.width
            - repeated[matched, ::-1].argmax(axis=1)
        )
        row, column = np.nonzero(
            window_mask & ~repeated & self._may_cross(records, splitters)
        )
        windows = sliding_window_view(records, self.length, axis=1)[row, column]
        window_starts = context_starts[row] + column
        duplicate_ends = (
            duplicates["start"] + duplicates["before"] + duplicates["after"]
        )
        return pa.concat_tables(
            [
                _ranges(duplicates["doc_id"], duplicates["start"], duplicate_ends),
                _ranges(fields["doc_id"][matched], starts, ends),
                _ranges(
                    fields["doc_id"][row],
                    window_starts,
                    window_starts + self.length,
                    windows,
                ),
            ]
        )

    def _suffix_order(self, records: np.ndarray) -> np.ndarray:
        """Return the sort order by suffix, keeping records with identical windows adjacent."""
        left, suffix, extent, _ = np.hsplit(
            records, [self.reach, self.width, self.width + 2]
        )
        return multikey_quicksort(np.hstack([suffix, left, extent]))

    def _repeated_windows(
        self, records: np.ndarray, window_mask: np.ndarray
    ) -> np.ndarray:
        """Flag windows of sorted, distinct records that also occur in a document with a smaller id.

        Late-starting windows all contain the leading bytes of the suffix, on which the records are
        already sorted. Early-starting windows all contain the bytes ending with the anchor.
        Windows are only compared when multiple documents share such a core substring.
        """
        ids = self.fields(records)["doc_id"]
        repeated = np.zeros_like(window_mask)
        middle = self.reach // 2
        for columns in (range(middle, self.reach + 1), range(middle)):
            rows = np.flatnonzero(
                window_mask[:, columns.start : columns.stop].any(axis=1)
            )
            core = slice(columns[-1], columns[0] + self.length)
            if core.start < self.reach:
                anchor_runs = _equal_row_offsets(
                    records[rows, self.reach : self.length]
                )
                rows = rows[
                    multikey_quicksort(
                        records[rows, core.start : self.reach], anchor_runs
                    )
                ]
            runs = _equal_row_offsets(records[rows, core])
            min_ids = broadcast_segment_reduce(np.minimum, ids[rows], runs)
            max_ids = broadcast_segment_reduce(np.maximum, ids[rows], runs)
            run_ids = np.repeat(runs[:-1], np.diff(runs))[min_ids < max_ids]
            rows = rows[min_ids < max_ids]
            for column in columns:
                has_window = window_mask[rows, column]
                window_rows = rows[has_window]
                windows = records[window_rows, column : column + self.length]
                non_core = np.delete(
                    windows, slice(core.start - column, core.stop - column), axis=1
                )
                order = multikey_quicksort(non_core, run_offsets(run_ids[has_window]))
                repeated[window_rows[order], column] = _is_later_duplicate(
                    ids[window_rows[order]], windows[order]
                )
        return repeated

    def _may_cross(self, records: np.ndarray, splitters: list[bytes]) -> np.ndarray:
        """Flag windows whose anchored suffix is a splitter's prefix; only these can cross buckets."""
        max_prefix_len = np.zeros(len(records), np.int64)
        for splitter in splitters:
            splitter_suffix = np.frombuffer(splitter, np.uint8, self.length)
            mismatches = records[:, self.reach : self.width] != splitter_suffix
            prefix_len = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), self.length
            )
            max_prefix_len = np.maximum(max_prefix_len, prefix_len)
        return np.arange(self.reach + 1) + ANCHOR_BYTES <= max_prefix_len[:, None]


def _equal_row_offsets(rows: np.ndarray) -> np.ndarray:
    return run_offsets(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0])


def _is_later_duplicate(ids: np.ndarray, sorted_rows: np.ndarray) -> np.ndarray:
    return ids > broadcast_segment_reduce(
        np.minimum, ids, _equal_row_offsets(sorted_rows)
    )


def _ranges(
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: np.ndarray | None = None,
) -> pa.Table:
    if windows is None:
        window = pa.nulls(len(ids), pa.binary())
    else:
        window = build_binary_column(
            windows.ravel(), np.arange(len(ids) + 1) * windows.shape[1]
        )
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.table({"doc_id": ids.astype(np.int64), **bounds, "window": window})

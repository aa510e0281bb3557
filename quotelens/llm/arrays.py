"""Executor-side helpers for variable-length columns stored as flat NumPy values and offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to call ``release_memory`` after its last batch.

    Spark reuses Python workers across tasks, so idle workers would otherwise retain peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with identical keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def broadcast_segment_reduce(
    reduction: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment and broadcast the result to its elements. Segments must be non-empty."""
    return np.repeat(reduction.reduceat(values, offsets[:-1]), np.diff(offsets))


def list_column_to_numpy(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column with no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), list_offsets(column)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return a list column's offsets into its flattened values, treating null lists as empty."""
    return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def binary_column_to_numpy(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_column(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list column from values and offsets. Inverse of ``list_column_to_numpy``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from bytes and offsets. Inverse of ``binary_column_to_numpy``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield segment ranges of at most ``chunk_size`` values each, not counting the last segment."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly ``target_bytes`` of a string or binary column."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            binary_column_to_numpy(batch[column])[1], target_bytes
        ):
            yield batch.slice(start, end - start)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def find_words(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True in ``word_mask``, split at ``offsets``."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    return starts, np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, n_chunks)
    chunks = sliding_uint64_windows(data)[np.repeat(starts, n_chunks) + chunk_offsets]
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    hashes = hash_uint64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1])


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode uint32 lists as varints (seven bits per byte), so small values use fewer bytes."""
    values = values.astype(np.uint32)
    byte_lengths = sum((values >= 1 << shift for shift in (7, 14, 21, 28)), np.uint8(1))
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions, values = positions[has_more] + 1, values[has_more] >> 7
    return build_binary_column(data, byte_offsets[offsets])


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into values and offsets. Inverse of ``encode_varints``."""
    data, offsets = binary_column_to_numpy(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending_indices = np.arange(len(ends))
    positions = ends - 1
    while len(positions):
        has_more = data[positions] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more]
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
        positions = positions - 1
    return values, np.searchsorted(ends, offsets)

"""Task-local operations on n-grams of word ids, stored as a matrix with one column per n-gram.

The rows hold the context, nearest word first, followed by the target word. Sorting in this order
makes n-grams with the same context contiguous, as well as contexts with the same backoff context.
"""

from __future__ import annotations

import numpy as np

from quotelens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets

# Reserved ids for start-of-text padding and out-of-vocabulary words. Regular word ids follow.
START_ID, UNKNOWN_ID, FIRST_WORD_ID = 0, 1, 2


def extract_ngrams(
    token_ids: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with id 0."""
    ngrams = np.zeros((order, len(token_ids)), np.int32)
    ngrams[-1] = token_ids
    starts = lengths_to_offsets(lengths)[:-1]
    for row in range(order - 1):
        ngrams[row, 1:] = ngrams[row - 1, :-1]
        ngrams[row, starts] = 0
    return ngrams


def to_backoff_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop the most distant context word from each n-gram."""
    return np.delete(ngrams, -2, axis=0)


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    keys = _sort_keys(ngrams)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = offsets_to_segment_ids(offsets)
    return ngrams.take(order[offsets[:-1]], axis=1), inverse


def count(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts.

    When an n-gram fits in one int64, sorting the packed keys directly is several times faster
    than calling ``distinct``.
    """
    bits = int(ngrams.max(initial=0)).bit_length()
    if bits * len(ngrams) > 63:
        return sum_counts_by_ngram(ngrams, np.ones(ngrams.shape[1]))
    keys = np.zeros(ngrams.shape[1], np.int64)
    for row in ngrams:
        keys <<= bits
        keys |= row
    keys.sort()
    offsets = run_offsets(keys)
    distinct_ngrams = (
        keys.take(offsets[:-1]) >> bits * np.arange(len(ngrams))[::-1, None]
    )
    distinct_ngrams &= (1 << bits) - 1
    return distinct_ngrams, np.diff(offsets)


def sum_counts_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the sum of ``counts`` for each."""
    ngrams, inverse = distinct(ngrams)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def search_sorted_ngrams(
    table: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up n-grams in a sorted table, returning a match mask and the matches' table indices."""
    table_keys, lookup_keys = np.split(
        _sort_keys(np.hstack([table, ngrams])), [table.shape[1]]
    )
    indices = np.searchsorted(table_keys, lookup_keys)
    is_found = np.append(table_keys, -1)[indices] == lookup_keys
    return is_found, indices[is_found]


def assign_shards(splitters: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Range-partition sorted n-grams on sorted ``splitters`` using binary search.

    An n-gram's shard is the number of splitters less than or equal to it.
    """
    if not ngrams.size:
        return np.zeros(0, np.int64)
    first, last = np.searchsorted(splitters[0], [ngrams[0, 0], ngrams[0, -1] + 1])
    candidates = splitters[:, first:last]
    offsets = np.zeros(last - first, np.int64)
    row_weights = 2 ** np.arange(len(ngrams))[::-1]
    for step in 2 ** np.arange(ngrams.shape[1].bit_length())[::-1]:
        is_below = (
            row_weights
            @ np.sign(ngrams.take(offsets + step - 1, axis=1, mode="clip") - candidates)
            < 0
        )
        offsets += step * (is_below & (offsets + step <= ngrams.shape[1]))
    return np.repeat(
        np.arange(first, last + 1), np.diff(offsets, prepend=0, append=ngrams.shape[1])
    )


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode n-grams as order-preserving int64 keys, using dense ranks to avoid overflow."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for row in ngrams if len(keys) else ():
        low = int(row.min())
        span = int(row.max()) - low + 1
        if keys.max() >= 2**62 // span:
            order = np.argsort(keys)
            keys[order] = offsets_to_segment_ids(run_offsets(keys[order]))
        keys *= span
        keys += row
        keys -= low
    return keys

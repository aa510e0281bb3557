"""Split texts into passages and extract vocabulary-free, language-agnostic numeric features."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quotelens.llm.arrays import (
    binary_column_to_numpy,
    find_words,
    hash_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

PASSAGE_BYTES = 512

# Explicit byte classes. Two additional classes cover the remaining ASCII bytes and all non-ASCII
# bytes.
_BYTE_CLASSES = (
    " \t",
    "\n\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_LAST_WHITESPACE_CLASS = 1

_N_WORD_LENGTHS = 12
_N_WORD_HASH_BUCKETS = 64
_N_SUMMARY_FEATURES = 4
N_FEATURES = (
    _N_BYTE_CLASSES**2 + _N_WORD_LENGTHS + _N_WORD_HASH_BUCKETS + _N_SUMMARY_FEATURES
)

_PASSAGES_PER_BATCH = 1024


def _classify_byte(byte: int) -> int:
    matches = (
        class_id for class_id, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars
    )
    return next(matches, len(_BYTE_CLASSES) + (byte > 127))


_BYTE_CLASS_LOOKUP = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def extract_passage_features(
    texts: pa.Array,
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return an iterator over size-limited feature batches, and each text's passage offsets.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``. An empty text produces
    one passage with all-zero features.
    """
    data, text_offsets = binary_column_to_numpy(texts)
    sizes = np.diff(text_offsets)
    n_passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    offsets = lengths_to_offsets(n_passages)
    text_idx = offsets_to_segment_ids(offsets)
    starts = (
        text_offsets[text_idx]
        + sizes[text_idx] * concat_ranges(0, n_passages) // n_passages[text_idx]
    )
    boundaries = np.append(starts, len(data))
    batch_starts = range(0, len(starts), _PASSAGES_PER_BATCH)
    batch_bounds = (
        boundaries[start : start + _PASSAGES_PER_BATCH + 1] for start in batch_starts
    )
    return (
        _compute_features(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        for bounds in batch_bounds
    ), offsets


def _compute_features(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute a square-root-transformed feature vector for each passage.

    The features are the relative frequencies of byte-class bigrams, word lengths, hashed words and
    repeated words, plus the normalized passage length.
    """
    n_passages = len(boundaries) - 1
    sizes = np.diff(boundaries)

    def histogram(
        passage_idx: np.ndarray, bin_idx: np.ndarray | int, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * n_bins + bin_idx, minlength=n_passages * n_bins
        )
        return counts.reshape(n_passages, n_bins)

    classes = _BYTE_CLASS_LOOKUP[data]
    byte_passage_idx = offsets_to_segment_ids(boundaries)
    prev_classes = np.concatenate([np.zeros(1, np.uint8), classes])
    prev_classes[boundaries] = 0
    bigram_counts = histogram(
        byte_passage_idx,
        prev_classes[:-1] * _N_BYTE_CLASSES + classes,
        _N_BYTE_CLASSES**2,
    )

    starts, lengths = find_words(classes > _LAST_WHITESPACE_CLASS, boundaries)
    passage_idx = byte_passage_idx[starts]
    word_keys = passage_idx << 40 | (hash_words(data, starts, lengths) >> 24).view(
        np.int64
    )
    sorted_keys = np.sort(word_keys)
    word_histograms = [
        histogram(
            passage_idx, np.minimum(lengths, _N_WORD_LENGTHS) - 1, _N_WORD_LENGTHS
        ),
        histogram(passage_idx, word_keys % _N_WORD_HASH_BUCKETS, _N_WORD_HASH_BUCKETS),
        histogram(passage_idx[1:][word_keys[1:] == word_keys[:-1]], 0, 1),
        histogram(passage_idx[2:][word_keys[2:] == word_keys[:-2]], 0, 1),
        histogram(passage_idx[1:][sorted_keys[1:] == sorted_keys[:-1]], 0, 1),
    ]
    features = [
        bigram_counts / np.maximum(sizes, 1)[:, None],
        np.hstack(word_histograms) / np.maximum(histogram(passage_idx, 0, 1), 1),
        sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32)

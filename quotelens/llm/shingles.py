"""Word shingle hashing and weighted MinHash sampling."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelens.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column_to_numpy,
    find_words,
    hash_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_uint64,
)

# Pictographs and scripts written without spaces. Each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{So}]"
)

# Non-ASCII word separators: everything except letters, marks, numbers and pictographs.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN\p{So}]+"

# Once both patterns have been normalised with ASCII spaces, every non-ASCII byte is part of a word.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_TABLE_BITS = 13
_SHINGLES_PER_BATCH = 1024


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, their counts and per-text offsets.

    A shingle is the signed 64-bit hash of ``width`` consecutive lowercased words. A shorter text
    produces one shingle, and a text with no words produces none. A word is a run of letters, marks
    and numbers in any script, or a single character in a script written without spaces.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, text_offsets = binary_column_to_numpy(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    starts, lengths = find_words(_IS_WORD_BYTE[data], text_offsets)
    n_words = np.diff(np.searchsorted(starts, text_offsets))
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(
        data, starts, lengths
    )

    rolling_hashes = word_hashes[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[step : step - width]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width, 0) + 1, 0)
    shingles = hash_uint64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ).view(np.int64)

    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    runs = run_offsets(shingles, offsets_to_segment_ids(offsets))
    return shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010) with LSH banding.

    The probability that two weighted sets produce the same sample equals their weighted Jaccard
    similarity. Each shingle's three random variables are looked up in seeded tables, indexed by
    different bits of its hash, which is much cheaper than generating them per shingle.
    """

    def __init__(self, n_bands: int, band_size: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, n_bands * band_size)
        self.n_bands = n_bands
        self.steps = rng.standard_gamma(2, shape, np.float32)
        self.log_costs = np.log(rng.standard_gamma(2, shape, np.float32))
        self.phases = rng.random(shape, np.float32)

    def band_keys(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        signature = self.samples(shingles, weights)
        positional_hashes = hash_uint64(
            signature + np.arange(len(signature), dtype=np.uint64)
        )
        return positional_hashes.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sample's selected shingle and quantised weight."""
        columns = np.arange(self.steps.shape[1])
        min_log_cost = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            step, log_cost, phase = (
                table[(shingles[batch] >> i * _TABLE_BITS) % len(table)]
                for i, table in enumerate([self.steps, self.log_costs, self.phases])
            )
            level = np.floor(
                np.log(weights[batch, None]).astype(np.float32) / step + phase
            )
            log_cost -= step * (level - phase + 1)
            min_rows = log_cost.argmin(axis=0)
            levels = level[min_rows, columns].astype(np.int64).view(np.uint64)
            candidates = (
                shingles[batch][min_rows].view(np.uint64) + levels * GOLDEN_GAMMA
            )
            signature = np.where(
                log_cost[min_rows, columns] < min_log_cost, candidates, signature
            )
            min_log_cost = np.minimum(min_log_cost, log_cost[min_rows, columns])
        return signature

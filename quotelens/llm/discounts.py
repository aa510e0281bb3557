"""Good-Turing discounts and backoff weights for the Katz backoff model (Katz, 1987)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from quotelens.llm.arrays import lengths_to_offsets
from quotelens.llm.ngrams import FIRST_WORD_ID

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the discount to subtract, indexed by count. The last entry, 0, covers higher counts.

    A count is not discounted if its discount ratio falls outside (0, 1], which happens in tiny or
    very repetitive corpora.
    """
    min_reliable_count = MAX_DISCOUNTED_COUNT + 1
    counts = np.arange(min_reliable_count + 1)
    mass = counts * np.array(
        [counts_of_counts.get(count, 0) for count in range(min_reliable_count + 1)],
        float,
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[min_reliable_count] / mass[1]
        discount_ratios = (np.append(mass[1:] / mass[:-1], 1) - correction) / (
            1 - correction
        )
    return counts * np.where(
        (discount_ratios > 0) & (discount_ratios < 1), 1 - discount_ratios, 0
    )


class ContextSums(NamedTuple):
    """Sums over the words observed after each context. Partial sums can be merged by addition.

    The fields sum the words' counts, the discounts subtracted from those counts, and the words'
    probabilities under the next lower order.
    """

    counts: np.ndarray
    discounted: np.ndarray
    lower_mass: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the denominator that normalises each context's counts.

        Adds 1 for contexts with no discounted mass, so that no word has zero probability.
        """
        return (self.counts + (self.discounted == 0)).astype(np.int64)

    def backoff_weights(self) -> np.ndarray:
        """Return the weight on unseen words' lower-order probabilities so each context sums to 1."""
        reserved_counts = np.where(self.discounted == 0, 1, self.discounted)
        return reserved_counts / self.totals() / (1 - self.lower_mass)


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded word counts: ``n_words[i]`` consecutive ids (ranks) have ``counts[i]``.

    N tokens have fewer than sqrt(2 N) distinct counts, so this stays small enough for any task.
    """

    counts: np.ndarray
    n_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """Total number of tokens counted."""
        return int(self.counts @ self.n_words)

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each word id, or 0 for the unknown word."""
        return np.append(0, self.counts)[self._steps(word_ids)]

    def probability(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each id's discounted probability. The unknown word gets the remaining mass."""
        return self._probabilities[self._steps(word_ids)]

    def _steps(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            FIRST_WORD_ID + lengths_to_offsets(self.n_words)[:-1], word_ids, "right"
        )

    @cached_property
    def _probabilities(self) -> np.ndarray:
        counts_of_counts = dict(
            zip(self.counts.tolist(), self.n_words.tolist(), strict=True)
        )
        discounts = good_turing_discounts(counts_of_counts).take(
            self.counts, mode="clip"
        )
        sums = ContextSums(
            *np.array([[self.n_tokens], [discounts @ self.n_words], [0]])
        )
        return np.append(
            sums.backoff_weights(), (self.counts - discounts) / sums.totals()
        )

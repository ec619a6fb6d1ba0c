"""Katz backoff (Katz, 1987) computations for tokens whose n-gram counts have already been looked up.

The probability of a seen n-gram is its discounted count divided by the count of its context. The mass
freed by discounting is redistributed to unseen words in proportion to their lower-order probability; the
*backoff weight* normalizes it so that each context's distribution sums to exactly 1. Below the unigram
level, all out-of-vocabulary words form a single class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Good-Turing discounts apply up to this count. Higher counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Fixed discount for reliable counts. Without it, a context with only such counts could never back off.
RESERVED_MASS = 0.05


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Count the n-grams that occur 0, 1, 2 ... times. The last bin holds counts too high to affect any discount."""
    return np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )


def good_turing_discounts(histogram: Sequence[int]) -> list[float]:
    """Return the amount to subtract from each count, given a :func:`count_of_counts` histogram.

    If sparse or noisy data would increase a count or reduce it to zero, the discounting cutoff is lowered.
    """
    discounts = [0.0] + [RESERVED_MASS] * (len(histogram) - 1)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(histogram[1 : cutoff + 2])
            or histogram[1] <= (cutoff + 1) * histogram[cutoff + 1]
        ):
            continue
        scale = 1 - (cutoff + 1) * histogram[cutoff + 1] / histogram[1]
        counts = range(1, cutoff + 1)
        estimates = [
            (count - (count + 1) * histogram[count + 1] / histogram[count]) / scale
            for count in counts
        ]
        if all(
            0 < discount < count
            for count, discount in zip(counts, estimates, strict=True)
        ):
            discounts[1 : cutoff + 1] = estimates
            break
    return discounts


@dataclass(frozen=True)
class Discounts:
    """The small set of global model parameters that every task needs.

    In the methods, ``counts[n][i]`` is the training count of the n-gram that ends at token ``i`` of a block,
    ``backoffs[n][i]`` is its log10 backoff weight as a context, and ``positions`` holds token indices.

    Attributes:
        tokens: The number of training tokens.
        words: The vocabulary size.
        cuts: The :func:`good_turing_discounts` for each order, starting with unigrams.
        unknown: The log10 probability of the out-of-vocabulary class.
    """

    tokens: int
    words: int
    cuts: list[list[float]]
    unknown: float

    @classmethod
    def estimate(cls, n_tokens: int, histograms: Sequence[Sequence[int]]) -> Discounts:
        """Estimate the parameters from the :func:`count_of_counts` histogram of each order."""
        discounts = [good_turing_discounts(histogram) for histogram in histograms]
        leftover_count = float(np.dot(discounts[0], histograms[0]))
        return cls(
            n_tokens,
            sum(histograms[0]),
            discounts,
            math.log10(leftover_count / n_tokens) if n_tokens else 0.0,
        )

    def log_probabilities(
        self, order: int, positions: np.ndarray, counts: dict, backoffs: dict
    ) -> np.ndarray:
        """Return the log10 probability of each token given the preceding ``order - 1`` tokens."""
        is_seen = counts[order][positions] > 0
        log_probs = np.full(len(positions), self.unknown)
        log_probs[is_seen] = np.log10(
            self._discounted(order, positions[is_seen], counts)
        )
        if order > 1 and len(unseen_positions := positions[~is_seen]):
            lower_order_log_probs = self.log_probabilities(
                order - 1, unseen_positions, counts, backoffs
            )
            log_probs[~is_seen] = (
                backoffs[order - 1][unseen_positions - 1] + lower_order_log_probs
            )
        return log_probs

    def backoff_terms(
        self, order: int, positions: np.ndarray, counts: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each training token's share of its n-gram's discount and of its lower-order probability.

        Summed over a context's occurrences, these give the count left over by discounting and the
        lower-order probability mass of the words seen in that context.
        """
        count = counts[order][positions]
        return (
            self._cut(order, count) / count,
            self._discounted(order - 1, positions, counts) / count,
        )

    def baseline(self, word_counts: np.ndarray) -> np.ndarray:
        """Return log10 unigram probabilities with add-0.5 smoothing, including the out-of-vocabulary class."""
        return np.log10((word_counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))

    def _discounted(
        self, order: int, positions: np.ndarray, counts: dict
    ) -> np.ndarray:
        count = counts[order][positions]
        return (count - self._cut(order, count)) / (
            counts[order - 1][positions - 1] if order > 1 else self.tokens
        )

    def _cut(self, order: int, count: np.ndarray) -> np.ndarray:
        return np.take(self.cuts[order - 1], count, mode="clip")


def log_backoff(
    count: np.ndarray, leftover_count: np.ndarray, seen_mass: np.ndarray
) -> np.ndarray:
    """Compute each context's log10 backoff weight from its summed terms, or 0 if it has no continuations."""
    return np.log10(
        leftover_count / count / (1 - seen_mass),
        out=np.zeros(len(count)),
        where=leftover_count > 0,
    )

"""A next-token prior estimated from bigram counts, before any wider context is considered."""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pandas as pd

# Absolute discount, subtracted from every bigram count and redistributed in proportion to unigram counts.
_DISCOUNT = 0.75
_CLUSTERING_STEPS = 6
_COMMON_TOKENS = 1500
# Log likelihoods are quantized to multiples of this so that their sums don't depend on summation order.
_QUANTIZATION_STEP = 2.0**-16

# Aggregates a batch of bigrams (previous tokens, following tokens, counts) into a fixed-size array.
PairSum = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _counts_by_class(
    class_of: np.ndarray,
    classes: int,
    discount: float,
    previous: np.ndarray,
    following: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Count how often each class follows each token, subtracting ``discount`` from every bigram count."""
    return np.bincount(
        class_of[following] * len(class_of) + previous,
        counts - discount,
        classes * len(class_of),
    )


def _score_classes(
    likelihoods: np.ndarray,
    previous: np.ndarray,
    following: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Sum the log likelihoods of each token's predecessors under each class."""
    return np.concatenate(
        [
            np.bincount(following, counts * row[previous], len(row))
            for row in likelihoods
        ]
    )


class TokenPrior:
    """A bigram model with absolute discounting, with tokens clustered into classes by their predecessors.

    ``counts`` holds the unigram counts. ``pairs`` encodes the in-memory bigrams as
    ``previous * vocabulary size + next``, and ``sum_remaining_pairs`` sums a function over the rest. The remaining
    bigrams contribute equally to the classes and probabilities, but their ``chance`` must be corrected with their
    ``log10_lift``.
    """

    def __init__(
        self,
        counts: np.ndarray,
        pairs: np.ndarray,
        pair_counts: np.ndarray,
        classes: int,
        sum_remaining_pairs: Callable[[PairSum], np.ndarray] | None = None,
    ):
        vocab_size = len(counts)
        previous, following = np.divmod(pairs, vocab_size)

        def sum_all_pairs(func: PairSum) -> np.ndarray:
            remaining_sum = sum_remaining_pairs(func) if sum_remaining_pairs else 0
            return (func(previous, following, pair_counts) + remaining_sum).reshape(
                -1, vocab_size
            )

        self.by_frequency = np.argsort(-counts, kind="stable")
        self.class_of = self._cluster(sum_all_pairs, classes)
        self._pairs = pd.Index(pairs)
        self._counts = counts
        self._alone = (counts + 0.1) / (counts.sum() + 0.1 * vocab_size)
        self._seen = np.append((pair_counts - _DISCOUNT) / counts[previous], 0)

        probs = (
            sum_all_pairs(partial(_counts_by_class, self.class_of, classes, _DISCOUNT))
            / np.maximum(counts, 1)
        ).T
        self._left_over = 1 - probs.sum(axis=1)
        backoff_probs = np.outer(
            self._left_over, np.bincount(self.class_of, self._alone, classes)
        )
        self.class_chances = (probs + backoff_probs).astype(np.float32, order="C")

    def _cluster(
        self, sum_all_pairs: Callable[[PairSum], np.ndarray], classes: int
    ) -> np.ndarray:
        """Seed classes with the most frequent tokens; assign others to the class best predicting their predecessors."""
        vocab_size = len(self.by_frequency)
        seeds = self.by_frequency[:classes]
        class_of = np.full(vocab_size, classes)
        class_of[seeds] = np.arange(classes)
        for _ in range(_CLUSTERING_STEPS):
            counts = sum_all_pairs(partial(_counts_by_class, class_of, classes + 1, 0))
            marginal = (counts.sum(axis=0) + 1) / (counts.sum() + vocab_size)
            counts = counts[:classes]
            log_probs = np.log(
                0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                + 0.01 * marginal
            )
            class_of = sum_all_pairs(
                partial(
                    _score_classes,
                    np.round(log_probs / _QUANTIZATION_STEP).astype(np.int32),
                )
            ).argmax(axis=0)
            class_of[seeds] = np.arange(classes)
        return class_of

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(pairs) >= 0

    def log10_lift(self, pairs: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
        """Return the count-based correction to add to ``log10(chance)`` for bigrams that are not held in memory."""
        previous, following = np.divmod(pairs, len(self._alone))
        discounted_probs = (pair_counts - _DISCOUNT) / self._counts[previous]
        return np.log10(
            1 + discounted_probs / (self._left_over[previous] * self._alone[following])
        )

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's table index, and a dense bigram probability table of the most frequent tokens (others: NaN)."""
        common_tokens = self.by_frequency[:_COMMON_TOKENS]
        vocab_size = len(self._alone)
        table_indices = np.full(vocab_size, len(common_tokens))
        table_indices[common_tokens] = np.arange(len(common_tokens))
        factors = (
            np.append(arr[common_tokens], np.nan).astype(np.float32)
            for arr in (self._left_over, self._alone)
        )
        table = np.outer(*factors)
        previous, following = np.divmod(self._pairs.to_numpy(), vocab_size)
        table[table_indices[previous], table_indices[following]] += self._seen[:-1]
        return table_indices, table

    def chance(self, previous: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Return the conditional probability ``P(following | previous)`` of each bigram."""
        table_indices, table = self._common
        probs = table.take(
            table_indices.take(previous) * len(table) + table_indices.take(following)
        )
        rare_indices = np.flatnonzero(np.isnan(probs))
        previous = previous[rare_indices]
        following = following[rare_indices]
        discounted_probs = self._seen[
            self._pairs.get_indexer(previous * len(self._alone) + following)
        ]
        probs[rare_indices] = (
            discounted_probs + self._left_over[previous] * self._alone[following]
        )
        return probs

"""HyperMinHash sketches (Yu and Weber 2020), storing each bucket's minimum as a leading-zero count and mantissa."""

import math

import numpy as np

from tagloom.llm.arrays import offsets_to_row_indices, splitmix64

BUCKETS = 256
MANTISSA_BITS = 10

_EMPTY = np.uint64(2**64 - 1)
_ROUND_BITS = np.uint64(16)


def _compress_minima(minima: np.ndarray) -> np.ndarray:
    """Encode each minimum as a 6-bit leading-zero count followed by the bits after its highest set bit."""
    fraction, exponent = np.frexp((minima | np.uint64(1)).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return (64 - exponent).astype(np.uint16) << MANTISSA_BITS | mantissa


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit registers per set of hashes.

    Empty buckets would make all small sets look similar, so elements are rehashed in rounds, with larger values
    each round, until every bucket is filled. Two sets' minima then match with probability equal to their Jaccard
    similarity.
    """
    minima = np.full((len(offsets) - 1, BUCKETS), _EMPTY)
    set_ids = offsets_to_row_indices(offsets)
    n_rounds = 0
    while hashes.size:
        rounds = np.arange(n_rounds, n_rounds + 1 + n_rounds // 4, dtype=np.uint64)[
            :, None
        ]
        rehashed = splitmix64(hashes + rounds)
        flat_indices = set_ids * BUCKETS + (rehashed & np.uint64(BUCKETS - 1)).view(
            np.int64
        )
        values = rounds << (64 - _ROUND_BITS) | rehashed >> _ROUND_BITS
        np.minimum.at(minima.ravel(), flat_indices.ravel(), values.ravel())
        unfinished = (minima.max(axis=1) == _EMPTY)[set_ids]
        hashes = hashes[unfinished]
        set_ids = set_ids[unfinished]
        n_rounds = n_rounds + len(rounds)
    return _compress_minima(minima)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``similarity`` is within ``miss_rate``."""
    widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(widths, default=1)


def estimate_jaccard(
    query: np.ndarray, query_size: int, candidates: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for compression collisions.

    Collisions are most likely between sets of equal size, whose minima have the same order of magnitude.
    """
    match_rate = (candidates == query).sum(axis=1, dtype=np.uint16) / BUCKETS
    collision_prob = (
        query_size
        * sizes
        / (query_size + sizes) ** 2
        / (2 * math.log(2) * 2**MANTISSA_BITS)
    )
    return (match_rate - collision_prob) / (1 - collision_prob)


def jaccard_estimate_lower_bound(similarity: float, miss_rate: float) -> float:
    """Return a binomial bound that estimates of ``similarity`` fall below with probability at most ``miss_rate``."""
    pmf = [
        math.comb(BUCKETS, n) * similarity**n * (1 - similarity) ** (BUCKETS - n)
        for n in range(BUCKETS + 1)
    ]
    return (np.searchsorted(np.cumsum(pmf), miss_rate) - 0.5) / BUCKETS

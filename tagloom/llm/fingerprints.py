"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation MinHash (Li, Owen and Zhang 2012) with optimal densification (Shrivastava 2017), keeping
only the lowest bits of each bin (Li and König 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    shiftright,
    transform,
    when,
    zip_with,
)

from tagloom.llm.arrays import offsets_to_row_indices, splitmix64, to_binary
from tagloom.llm.texts import SHINGLE_WORDS, chunked_udf, shingle_sets, sanitize_text

_EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits. Fingerprints are comparable only if their settings match."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins times bits a multiple of 32"
            )

    def fingerprint(self, text_col: str | Column) -> Column:
        """Return the packed fingerprint of all of a text's word shingles. Null and wordless texts share one value."""
        return chunked_udf(self._fingerprints, "binary")(sanitize_text(text_col))

    def likeness(self, left_col: str | Column, right_col: str | Column) -> Column:
        """Estimate shingle-set Jaccard similarity from two fingerprints. Return null if either is null.

        Bins store only a few bits, so the estimate is corrected for random collisions and clamped to [0, 1].
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def unpack_words(fingerprint: str | Column) -> Column:
            hex_words = regexp_extract_all(F.hex(fingerprint), lit(".{8}"), 0)
            return transform(hex_words, lambda word: conv(word, 16, 10).cast("bigint"))

        def add_mismatched_bins(acc: Column, xor_word: Column) -> Column:
            folded = xor_word
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(xor_word, shift))
            return acc + bit_count(folded.bitwiseAND(low_bit_mask))

        xor_words = zip_with(
            unpack_words(left_col),
            unpack_words(right_col),
            lambda x, y: x.bitwiseXOR(y),
        )
        n_mismatches = aggregate(xor_words, lit(0), add_mismatched_bins)
        estimate = greatest(
            1 - n_mismatches / (self.bins * (1 - 0.5**self.bits)), lit(0.0)
        )
        return when(isnotnull(left_col) & isnotnull(right_col), estimate)

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).view(
            np.int64
        )

    def _densify(self, minima: np.ndarray) -> None:
        """Fill each empty bin from the first non-empty bin in a random probe sequence seeded only by its index.

        The copied value is rehashed with the destination bin index. Otherwise a short text would repeat the same
        few bits in every bin, and a single collision would make two such texts look identical.
        """
        occupied = minima != _EMPTY
        pending, n_attempts = np.flatnonzero(~occupied), 0
        while pending.size:
            attempts = np.arange(n_attempts, 2 * n_attempts + 1, dtype=np.uint64)
            probes = self._bin_of(
                splitmix64(
                    np.arange(self.bins, dtype=np.uint64)[:, None] << np.uint64(32)
                    | attempts
                )
            )
            bin_ids = pending % self.bins
            candidates = (pending - bin_ids)[:, None] + probes[bin_ids]
            sources = candidates[
                np.arange(len(candidates)), occupied[candidates].argmax(axis=1)
            ]
            found = occupied[sources]
            minima[pending[found]] = splitmix64(
                minima[sources[found]] + bin_ids[found].view(np.uint64)
            )
            pending = pending[~found]
            n_attempts = n_attempts + len(attempts)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        minima = np.full(len(texts) * self.bins, _EMPTY)
        np.minimum.at(
            minima,
            offsets_to_row_indices(offsets) * self.bins + self._bin_of(shingles),
            shingles,
        )
        minima[np.flatnonzero(np.diff(offsets) == 0) * self.bins] = 0
        self._densify(minima)
        low_bits = (minima.astype(np.uint8) & (2**self.bits - 1)).reshape(
            len(texts), -1, 8 // self.bits
        )
        return to_binary(
            sum(low_bits[:, :, i] << i * self.bits for i in range(low_bits.shape[2]))
        )


def fingerprint_texts(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite a binary ``fingerprint`` column computed from each full text, without truncation.

    Identical texts, including duplicate rows, get identical fingerprints. Null texts are treated as empty, and
    empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(text_col))

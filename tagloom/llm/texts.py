"""Vectorized text utilities that run inside a task: code points, words and shingles.

Tasks process texts in chunks, so memory usage depends on the longest text rather than the partition size.
"""

import os
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tagloom.llm.arrays import (
    from_binary,
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    chunk_row_ranges,
    splitmix64,
    sorted_distinct,
)

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

# Fixed overhead added to each text's size, which also bounds the number of texts in a chunk.
_BYTES_PER_ROW = 256
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = pa.Array | pa.RecordBatch


def sanitize_text(text_col: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the amount of text a Python worker processes at once, unless a limit is already set.

    Each batch is copied several times, into buffers that neither the JVM nor the worker releases.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * CHUNK_BYTES)


def chunks(batches: Iterable[Rows], chunk_size: int = CHUNK_BYTES) -> Iterator[Rows]:
    """Yield row slices of about ``chunk_size`` bytes or list items. Record batches are sized by their first column."""
    for batch in batches:
        values = batch.column(0) if isinstance(batch, pa.RecordBatch) else batch
        lengths = (
            values.value_lengths()
            if isinstance(values, pa.ListArray)
            else pc.binary_length(values)
        )
        for start, end in chunk_row_ranges(
            sizes_to_offsets(lengths.to_numpy() + _BYTES_PER_ROW), chunk_size
        ):
            yield batch.slice(start, end - start)
    # Release memory because the Python worker is reused for other operators' tasks.
    pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies ``func`` chunk by chunk. The input column must not contain nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, chunks(batches, chunk_size))

    return arrow_udf(apply, return_type)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = from_binary(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def padded(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that character runs cannot cross text boundaries."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def all_characters() -> pa.Array:
    """Return one string per code point, for building lookup tables. Surrogates are replaced with question marks."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = ord("?")
    offsets = sizes_to_offsets(
        np.searchsorted([0, 0x80, 0x800, 0x10000], points, "right")
    ).astype(np.int32)
    data = str(points, "utf-32-le").encode()
    return pa.StringArray.from_buffers(
        len(points), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, each word's dictionary index, and the text offsets."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.cast(pa.string()))
    )
    words = word_lists.flatten()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        offsets = sizes_to_offsets(is_nonempty)[offsets]
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing. ``words`` must be distinct.

    The hash table is built on ``words`` only, since it is much smaller than the vocabulary.
    """
    matches = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def hash_words(words: pa.Array) -> np.ndarray:
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and the text offsets.

    A-Z is lower-cased. A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    starts = offsets[:-1] + np.arange(len(texts)) * width
    word_hashes = np.zeros(len(codes) + len(texts) * width, np.uint64)
    word_hashes[concat_ranges(starts, lengths)] = hash_words(vocabulary)[codes]
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles = splitmix64(shingles ^ word_hashes[shift : shift + len(shingles)])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sets = [
        sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return np.concatenate(sets), sizes_to_offsets(
        [len(shingle_set) for shingle_set in sets]
    )


class TokenCache:
    """Caches the token ids of each distinct word. The cache is cleared once it exceeds ``capacity`` words."""

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], capacity: int = 1 << 20
    ):
        self._tokenize = tokenize
        self._capacity = capacity
        self._words = self._ids = None

    def ids(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the output of ``split_words`` to a flat array of token ids and each text's offset into it."""
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._ids = pa.array([], vocabulary.type), pa.array(
                [], pa.list_(pa.int32())
            )
        cache_indices = lookup_word_indices(vocabulary, self._words)
        if (misses := np.flatnonzero(cache_indices < 0)).size:
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(vocabulary.take(misses))]
            )
        ids, word_offsets = from_lists(self._ids.take(cache_indices).take(codes))
        return ids, word_offsets[offsets]

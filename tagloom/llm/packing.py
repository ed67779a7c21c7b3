"""Pack documents into training sequences using bounded-space online best-fit bin packing.

The ``tokens`` column stores token ids as little-endian uint32, the layout that a training loader memory-maps.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, xxhash64
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from tagloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from tagloom.llm.texts import (
    CHUNK_BYTES,
    TokenCache,
    chunks,
    split_words,
    sanitize_text,
)

SEQUENCE_TOKENS = 2048
_DOCUMENTS_PER_STREAM = 20_000
_TOKENIZER_BATCH_SIZE = 128
_WORD_CACHE_SIZE = 1_500_000


class OpenBins:
    """Track up to ``limit`` open bins (sequences). Bit ``n`` of the bitset is set if a bin has ``n`` tokens free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset, self._by_room = 0, defaultdict(list)
        self.open = self.started = 0

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Remove the fullest bin that fits ``length`` tokens, and return its id and free space."""
        fit_mask = self._bitset >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a piece to a bin, and return the bin id and the piece's offset in it."""
        if self._bitset >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self.started, self._capacity
            self.started += 1
        if free_space > length:
            self._by_room[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self.open += 1
        if self.open > self._limit:
            self._take_tightest(0)
        return bin_id, self._capacity - free_space


def _word_cache(tokenizer_json: str) -> TokenCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # Per-call overhead exceeds the cost of a word, so batch words into one text with a separator no word contains.
    tokenizer.add_tokens([AddedToken(" ", normalized=False)])
    separator_id = tokenizer.token_to_id(" ")

    def encode(words: np.ndarray) -> list[int]:
        return tokenizer.encode_batch_fast(
            [" ".join(words) + " "], add_special_tokens=False
        )[0].ids

    def tokenize(words: pa.Array) -> pa.ListArray:
        batches = np.split(
            words.to_numpy(zero_copy_only=False),
            range(_TOKENIZER_BATCH_SIZE, len(words), _TOKENIZER_BATCH_SIZE),
        )
        ids = np.fromiter(chain.from_iterable(map(encode, batches)), np.int32)
        ends = np.flatnonzero(ids == separator_id)
        return to_lists(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    return TokenCache(tokenize, _WORD_CACHE_SIZE)


def _cut(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # A worker reuses its copy of a broadcast across tasks, so the token cache stored in it is reused too.
    if "cache" not in shared.value:
        shared.value["cache"] = _word_cache(shared.value["definition"])
    for docs in chunks(batches, 8 * CHUNK_BYTES):
        ids, offsets = shared.value["cache"].ids(*split_words(docs["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // capacity)
        doc_idx = offsets_to_row_indices(sizes_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "tokens": to_binary(ids, sizes_to_offsets(lengths)),
            }
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split texts over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``tokens``;
    other columns are ignored. A null or empty text yields only ``end_id``. Rows with null or duplicate ids are
    processed normally. Each distinct word is tokenized once, so the tokenizer must discard whitespace.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    word_ids, pair_ids = (
        tokenizer.encode(probe, add_special_tokens=False).ids
        for probe in ("word", " word \n word")
    )
    if word_ids + word_ids != pair_ids:
        raise ValueError(
            f"{tokenizer_path} keeps white space, so words can't be tokenized on their own"
        )
    rows = docs.select(
        sanitize_text(text_col).alias("text"),
        col(id_col).cast("bigint").alias("doc_id"),
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    return rows.mapInArrow(
        partial(_cut, shared=tokenizer_broadcast, capacity=capacity, end_id=end_id),
        "doc_id bigint, piece int, start bigint, length bigint, tokens binary",
    )


def _pack_stream(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, open_bins)
    base_sequence_id = TaskContext.get().partitionId() << 36
    for batch in batches:
        lengths = batch["length"].fill_null(0).to_numpy()
        if ((lengths < 0) | (lengths > capacity)).any():
            raise ValueError(f"pieces must have 0 to {capacity} tokens")
        run_ids = np.linspace(
            0, -(-len(lengths) // open_bins), len(lengths), endpoint=False, dtype=int
        )
        order = np.lexsort((-lengths, run_ids))
        bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for row, length in zip(order.tolist(), lengths[order].tolist()):
            bin_ids[row], offsets[row] = bins.place(length)
        packed = batch.append_column(
            "sequence_id", pa.array(base_sequence_id + bin_ids)
        )
        yield packed.append_column("offset", pa.array(offsets))


def choose_stream_count(docs: DataFrame) -> int:
    """Return the number of streams (partitions) to pack in. Each one leaves a few partially filled sequences."""
    return docs.count() // _DOCUMENTS_PER_STREAM + 1


def pack_pieces(
    pieces: DataFrame,
    streams: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 4096,
) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    The pieces are shuffled into ``streams`` evenly sized partitions. Each partition keeps up to ``open_bins``
    sequences open, assigns each piece by best fit, and closes the fullest sequence when over the limit.
    Each run of up to ``open_bins`` pieces is sorted longest first, so that short pieces fill the gaps.
    A hash of the whole row orders the partition and breaks ties, which makes task retries deterministic.

    Duplicate rows are packed separately, a null length counts as zero, and empty input gives an empty result.
    Other columns are passed through; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    keyed = pieces.select(struct("*").alias("row")).withColumn(
        "arrival", xxhash64(*hashable_cols)
    )
    shuffled = (
        keyed.repartition(streams, "arrival")
        .sortWithinPartitions("arrival")
        .select("row.*")
    )
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return shuffled.mapInArrow(
        partial(_pack_stream, capacity=capacity, open_bins=open_bins), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.tokens, X'', (joined, tokens) -> concat(joined, tokens)) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from tagloom.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    to_binary,
    to_lists,
    to_struct,
)
from tagloom.llm.pretokenize import Pretokenizer
from tagloom.llm.texts import CHUNK_BYTES, TokenCache, chunked_udf, sanitize_text

# Vectorized merging takes quadratic time in a slice's byte length, so longer slices use a heap.
_LOCKSTEP_BYTES = 64


class ByteVocabulary:
    """BPE vocabulary indexed by rank. Adjacent pairs forming the lowest-ranked token merge first, left to right."""

    def __init__(self, rank_file: str):
        lines = map(bytes.split, Path(rank_file).read_bytes().strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.size)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), self.size])

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode 32-bit token ids into bytes and per-token byte offsets. Unknown ids decode to U+FFFD."""
        with_unknown = pa.concat_arrays(
            [self.tokens, pa.array(["\N{REPLACEMENT CHARACTER}".encode()])]
        )
        return from_binary(
            with_unknown.take(np.minimum(ids.view(np.uint32), self.size))
        )

    def merge(self, slices: pa.Array) -> pa.ListArray:
        """Return the token ids for each byte string. All strings must be non-empty."""
        token_ids = pc.index_in(slices, self.tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(slices).to_numpy() > _LOCKSTEP_BYTES
        known, short, long = map(
            np.flatnonzero,
            (token_ids >= 0, (token_ids < 0) & ~is_long, (token_ids < 0) & is_long),
        )
        parts = [(known, to_lists(token_ids[known], np.arange(len(known) + 1)))]
        parts += self._merge_in_lockstep(short, slices.take(short))
        if long.size:
            merges = dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))
            merged = [
                self._merge_by_heap(piece, merges)
                for piece in slices.take(long).to_pylist()
            ]
            parts.append((long, pa.array(merged, pa.list_(pa.int32()))))
        rows, ids = zip(*parts)
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(rows)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``size`` if the pair cannot be merged."""
        return self._pair_ranks[self._pairs.get_indexer(left * self.size + right)]

    def _merge_in_lockstep(
        self, rows: np.ndarray, slices: pa.Array
    ) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Apply one merge per slice in each vectorized step. Return each step's finished rows and their token ids."""
        data, offsets = from_binary(slices)
        ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        finished = []
        ranks = self._rank(ids, np.roll(ids, -1))
        while rows.size:
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = self.size
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            active = best_merges >> 32 < self.size
            keep = np.repeat(active, sizes)
            finished.append(
                (
                    rows[~active],
                    to_lists(
                        ids[~keep].astype(np.int32), sizes_to_offsets(sizes[~active])
                    ),
                )
            )

            positions = best_merges[active] & 0xFFFFFFFF
            ids[positions], keep[positions + 1] = ranks[positions], False
            ids = ids[keep]
            ranks = ranks[keep]
            rows = rows[active]
            sizes = sizes[active] - 1
            positions += sizes_to_offsets(sizes)[:-1] - offsets[:-1][active]
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank(
                ids[changed], ids.take(changed + 1, mode="clip")
            )
        return finished

    def _merge_by_heap(self, piece: bytes, merges: dict[int, int]) -> list[int]:
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))

        def get_rank(pos: int) -> int | None:
            if ids[pos] is None or ids[next_pos[pos]] is None:
                return None
            return merges.get(ids[pos] * self.size + ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(piece))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed in (prev_pos[pos], pos):
                if (rank := get_rank(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return [token for token in ids if token is not None]


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text, adding token ``ids`` and ``offsets`` (each token's starting byte within the text).

    The offsets map any span of the text to its token ids. If ``decode`` is set, the same task also decodes the
    ids into a binary ``decoded`` column. There are no special tokens. Null and empty texts produce empty lists,
    and texts are never truncated. Duplicate rows get identical results, empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    pretokenizer = Pretokenizer()
    cache = TokenCache(vocabulary.merge)
    fields = {"ids": "array<int>", "offsets": "array<int>"} | (
        {"decoded": "binary"} if decode else {}
    )

    def encode(texts: pa.Array) -> pa.Array:
        slices, slice_offsets = pretokenizer.slices(texts)
        distinct = slices.dictionary_encode()
        ids, offsets = cache.ids(
            distinct.dictionary, distinct.indices.to_numpy(), slice_offsets
        )
        data, chunk_offsets = vocabulary.spell(ids)
        token_starts = (
            chunk_offsets[:-1]
            - np.repeat(chunk_offsets[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        columns = (
            to_lists(ids, offsets),
            to_lists(token_starts, offsets),
            to_binary(data, chunk_offsets[offsets]),
        )
        return to_struct(**dict(zip(fields, columns)))

    encoded = chunked_udf(
        encode, ", ".join(map(" ".join, fields.items())), 2 * CHUNK_BYTES
    )(sanitize_text(text_col))
    return docs.withColumns({name: encoded[name] for name in fields})


def decoded(ids_col: str | Column, vocabulary: ByteVocabulary) -> Column:
    """Decode token id lists to bytes. A null list is treated as empty; null and unknown ids decode to U+FFFD."""

    def decode(id_lists: pa.Array) -> pa.Array:
        data, token_offsets = vocabulary.spell(
            id_lists.flatten().fill_null(-1).to_numpy()
        )
        return to_binary(
            data, token_offsets[sizes_to_offsets(id_lists.value_lengths().to_numpy())]
        )

    return chunked_udf(decode, "binary")(
        coalesce(ids_col, array()).try_cast("array<int>")
    )

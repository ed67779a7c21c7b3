"""Tests for document splitting and sequence packing against the tokenizers library and a naive best-fit reference."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import queries
from tagloom.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tagloom.llm.texts import tokenizer_file
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import tuples


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(queries.WORD_TOKENIZER)


def expected_pieces(
    tokenizer_path: str, docs: list[tuple], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    return pieces


def sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.selectExpr("sequence_id", "offset", "nvl(length, 0)").collect()
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, free_spaces, bin_sizes = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        free_space = min(
            (space for space in free_spaces if space >= length), default=None
        )
        if free_space is not None:
            free_spaces.remove(free_space)
        free_space = free_space or 20
        free_spaces = sorted(filter(None, [*free_spaces, free_space - length]))[
            -max_open_bins:
        ]

        bin_id, offset = bins.place(length)
        assert offset == bin_sizes[bin_id] == 20 - free_space and bins.open == len(
            free_spaces
        )
        bin_sizes[bin_id] += length


def test_fullest_bin_closes_first():
    bins = OpenBins(10, limit=2)
    assert [bins.place(length) for length in (6, 9, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


def test_packing_round_trips_edge_case_long_and_duplicate_documents(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        LONG_TEXT[:300_000],
        *(random_text(n, n) for n in range(30)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a")]
    docs_df = with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, path, capacity=64),
        streams=3,
        capacity=64,
        open_bins=4,
    ).cache()
    expected = expected_pieces(path, rows, 64)
    assert tuples(packed_df, "doc_id", "piece", "start", "length", "tokens") == sorted(
        expected, key=lambda p: str([*p])
    )
    assert max(sequence_lengths(packed_df)) == 64

    unpacked = [
        (doc_id, piece_tokens.tobytes())
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, piece_tokens in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.tokens, "<u4"), sequence.offsets[1:]),
        )
    ]
    assert sorted(unpacked, key=str) == sorted(
        ((piece[0], piece[-1]) for piece in expected), key=str
    )
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), path), streams=1
    ).isEmpty()


def test_packing_is_independent_of_row_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([None, 700, 700, *range(1, 2049, 97)]))
        for doc_id in range(3000)
    ]
    pieces_df = with_conflicting_columns(
        table(spark, "doc_id bigint, length bigint", rows)
    ).selectExpr("*", "'clash' AS offset")
    packed_df, shuffled_packed_df = (
        pack_pieces(df, streams=2, open_bins=16)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert tuples(packed_df) == tuples(shuffled_packed_df)
    assert max(sequence_lengths(packed_df)) <= 2048


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_split(documents(spark, []), tokenizer_file("byte_bpe_50k.json"))


def test_sample_data_packing_is_near_optimal(spark, sample_data, path):
    data_dir = sample_data / "sf0.01"
    packed_df = queries.packed_pieces(spark, data_dir).cache()
    docs = (
        queries.read_input_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in expected_pieces(path, docs, 2048)
    ]
    assert sorted(packed_df.drop("sequence_id", "offset").collect()) == sorted(expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )

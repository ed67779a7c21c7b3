"""Tests for byte-level BPE against the pretokenization regex and tiktoken."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.byte_bpe import ByteVocabulary, decoded, encode_texts
from tagloom.llm.pretokenize import Pretokenizer
from tagloom.llm.texts import tokenizer_file
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_arrow_strings,
    documents,
    collect_ordered_by_doc_id,
    table,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(tokenizer_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.text("''  \nstrevmldS7½é漢!😀 ́", max_size=14), min_size=1, max_size=5)
)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    slices, offsets = pretokenizer.slices(to_arrow_strings(texts))
    actual = [
        [piece.decode() for piece in slices[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text("aeinrst", min_size=1, max_size=90)
        | st.text("-=.", min_size=1, max_size=200),
        min_size=1,
    )
)
def test_merge_matches_tiktoken_for_short_and_long_pieces(vocabulary, library, pieces):
    assert vocabulary.merge(pa.array(pieces, pa.binary())).to_pylist() == list(
        map(library.encode_ordinary, pieces)
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    characters = (
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a" * 20_000,
        " " * 3000 + "x",
        "'s" * 500,
        "'s ".join(characters),
    ]
    encoded = encode_texts(documents(spark, texts), vocabulary).withColumn(
        "back", decoded("ids", vocabulary)
    )
    rows = (
        encoded.select("doc_id", "ids", "offsets", "back")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == library.encode_ordinary(text or "")
        assert row["back"] == (text or "").encode()
        assert (
            row["offsets"]
            == np.cumsum([0, *map(len, library.decode_tokens_bytes(row["ids"]))])[
                :-1
            ].tolist()
        )
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_null_and_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    ids_df = table(
        spark,
        "doc_id bigint, ids array<bigint>",
        enumerate([None, [], [64, None, -1, 50256, 2**40, 65]]),
    )
    assert collect_ordered_by_doc_id(
        ids_df.withColumn("back", decoded("ids", vocabulary)), "back"
    ) == [b"", b"", "a����b".encode()]


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, sample_data, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    data_dir = sample_data / "sf0.001"
    docs = (
        queries.read_input_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(queries.byte_bpe_round_trip(spark, data_dir).collect()) == sorted(
        build_expected_row(*doc) for doc in docs
    )

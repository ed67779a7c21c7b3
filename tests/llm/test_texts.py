"""Tests that batched text splitting matches splitting each text individually."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tagloom.llm.arrays import preaggregate_counts
from tagloom.llm.fingerprints import Fingerprinter
from tagloom.llm.texts import (
    TokenCache,
    chunks,
    shingle_sets,
    split_words,
    sanitize_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, to_arrow_strings, shingles, words

TEXTS = st.lists(st.text("ab \n\té \x1c😀", max_size=30), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_batched_words_and_shingles_match_reference(texts):
    batch = to_arrow_strings(["before", *texts])[1:]
    vocabulary, codes, offsets = split_words(batch)
    assert [
        vocabulary.take(doc_codes).to_pylist()
        for doc_codes in np.split(codes, offsets[1:-1])
    ] == list(map(words, texts))

    hashes, offsets = shingle_sets(batch)
    hash_sets = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    assert [len(hash_set) for hash_set in hash_sets] == [
        len(shingles(text)) for text in texts
    ]
    assert [len(hash_set & hash_sets[0]) for hash_set in hash_sets] == [
        len(shingles(text) & shingles(texts[0])) for text in texts
    ]


def test_chunks_preserve_text_boundaries_and_order():
    texts = to_arrow_strings([*EDGE_CASE_TEXTS, "x" * 5000, *[""] * 100])
    text_chunks = list(chunks([texts], 1000))
    assert pa.concat_arrays(text_chunks).equals(texts)
    assert max(map(len, text_chunks)) <= 4
    assert not list(chunks([texts[:0]]))


def test_cache_tokenizes_each_word_once_until_eviction():
    cache_misses = []

    def tokenize(new_words: pa.Array) -> pa.Array:
        cache_misses.extend(new_words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in new_words.to_pylist()],
            pa.list_(pa.int32()),
        )

    cache = TokenCache(tokenize, capacity=2)
    for text in ("a b a", "b cc", "", "a"):
        ids, _ = cache.ids(*split_words(to_arrow_strings([text])))
        assert bytes(ids.tolist()).decode() == text.replace(" ", "")
    assert cache_misses == ["a", "b", "cc", "a"]


def test_preaggregation_preserves_total_count_across_flushes():
    tables = [
        pa.table({"key": np.arange(400_000) % 3, "count": np.ones(400_000, np.int64)})
    ] * 4
    partial_counts = pa.Table.from_batches(preaggregate_counts(tables))
    assert (len(partial_counts), sum(partial_counts["count"].to_pylist())) == (
        6,
        1_600_000,
    )


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(sanitize_text("text")).first()[0] == "a�b"


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(Fingerprinter()._fingerprints)
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))"
    isolated_script = f"import sys; sys.modules['tagloom'] = None; {script}"
    subprocess.run(
        [sys.executable, "-c", isolated_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )

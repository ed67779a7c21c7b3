"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tagloom.llm import queries
from tagloom.llm.arrays import sizes_to_offsets
from tagloom.llm.hyperminhash import (
    BUCKETS,
    MANTISSA_BITS,
    choose_band_width,
    estimate_jaccard,
    jaccard_estimate_lower_bound,
    compute_sketches,
)
from tagloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import tuples


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Generate edited variants, a chain of overlapping texts, exact duplicates, and texts that only share a passage."""
    rng = random.Random(1)
    passage = random_text(1, 70)
    chain_words = random_text(2, 700).split()
    variants = [
        apply_random_edits(random_text(3, 120), rng, rng.randrange(6))
        for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    partial_matches = [
        f"{passage} {random_text(100 + i, rng.randrange(5, 50))}" for i in range(120)
    ]
    texts = [
        *variants,
        *chain,
        *[random_text(4, 30)] * 200,
        *partial_matches,
        *(f"{text} {random_text(5, 22)}" for text in partial_matches[:40]),
    ]
    return rng.sample(texts, len(texts))


def classes(rows) -> list[tuple]:
    return sorted(map(tuple, rows.collect()))


def test_edge_case_texts_and_threshold_pairs_match_brute_force(spark):
    threshold_texts = [
        " ".join(random_text(seed, 84).split()[:num_words])
        for seed in range(10, 60)
        for num_words in (84, 64 - seed % 2)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *short_texts,
        LONG_TEXT,
        f"another start {LONG_TEXT}",
    ]
    assert classes(
        near_duplicate_classes(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_clusters_spanning_multiple_blocks_stay_connected(spark):
    texts = make_near_duplicate_texts()
    assert classes(
        near_duplicate_classes(documents(spark, texts), SimilarityConfig(block_nodes=3))
    ) == brute_force_near_duplicates(texts)


def test_large_table_strategies_match_brute_force(spark, as_on_a_cluster):
    texts = make_near_duplicate_texts()[:200]
    assert classes(
        near_duplicate_classes(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_handles_null_and_duplicate_ids(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (-3, text_b),
        (5, text_b),
        (None, "alone"),
        (7, None),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    expected = [(5, 5)] * 2 + [
        (None, 5),
        (-3, -3),
        (5, -3),
        (None, None),
        (7, 7),
        (7, 7),
        (8, 8),
    ]
    assert tuples(near_duplicate_classes(docs_df), "doc_id", "component_id") == sorted(
        expected, key=str
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df, "doc_id", "text") == [
        (-3, text_b),
        (5, text_a),
        (7, None),
        (8, None),
        (None, "alone"),
    ]


def test_sample_data_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    texts = [
        row.text
        for row in queries.read_input_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert classes(
        queries.near_duplicates(spark, data_dir)
    ) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("size", [4, 200, 6000])
@pytest.mark.parametrize("share", [0, 0.75])
def test_corrected_jaccard_estimate_is_unbiased(size, share):
    rng = np.random.default_rng(size)
    num_pairs = 600
    intersection_size = int(size * share)
    left_hashes, right_hashes = rng.integers(
        2**64, size=(2, num_pairs, size), dtype=np.uint64
    )
    right_hashes[:, :intersection_size] = left_hashes[:, :intersection_size]
    left_sketches, right_sketches = (
        compute_sketches(hashes.ravel(), sizes_to_offsets([size] * num_pairs))
        for hashes in (left_hashes, right_hashes)
    )
    estimates = estimate_jaccard(
        left_sketches, size, right_sketches, np.full(num_pairs, size)
    )
    assert estimates.mean() == pytest.approx(
        share / (2 - share), abs=0.005 if share else 0.00012
    )


def test_leading_zeros_grow_logarithmically_with_cardinality():
    hashes = np.random.default_rng(0).integers(
        2**64, size=2**12 + 2**18, dtype=np.uint64
    )
    small, large = (
        compute_sketches(hashes, sizes_to_offsets([2**12, 2**18])) >> MANTISSA_BITS
    ).mean(axis=1)
    assert large - small == pytest.approx(6, abs=0.5)


def test_band_width_and_estimate_bound_meet_target_false_negative_rate():
    band_width = choose_band_width(0.75, 2e-6)
    assert band_width == 5 and (1 - 0.75**band_width) ** (BUCKETS // band_width) < 2e-6
    assert 0.6 < jaccard_estimate_lower_bound(0.75, 2e-6) < 0.63

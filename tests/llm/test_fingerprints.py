"""Tests for fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tagloom.llm.fingerprints import Fingerprinter, fingerprint_texts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_doc_id,
    jaccard,
    random_text,
    table,
)


def compute_similarities(
    spark, pairs: list[tuple], fingerprinter: Fingerprinter = Fingerprinter()
) -> np.ndarray:
    pairs_df = table(
        spark,
        "doc_id bigint, a string, b string",
        ((doc_id, *pair) for doc_id, pair in enumerate(pairs)),
    )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    return np.array(
        collect_ordered_by_doc_id(
            pairs_df.withColumn("likeness", similarity), "likeness"
        )
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits):
    sizes = [
        (num_shared, num_unique)
        for num_shared in (0, 8, 60, 900)
        for num_unique in (2, 40, 500)
    ]
    pairs = [
        tuple(
            f"{random_text(seed, num_shared)} {random_text(seed + offset, num_unique)}"
            for offset in (1000, 2000)
        )
        for num_shared, num_unique in sizes
        for seed in range(30)
    ]
    errors = compute_similarities(spark, pairs, Fingerprinter(1024 // bits, bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert np.abs(errors.reshape(len(sizes), -1).mean(axis=1)).max() < 0.03
    assert np.quantile(np.abs(errors), 0.98) < 0.12


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        compute_similarities(
            spark, [(f"word{n}", f"other{n}") for n in range(300)]
        ).max()
        < 0.1
    )


def test_long_text_is_not_truncated(spark):
    [similarity] = compute_similarities(
        spark, [(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2])]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_equal_texts_have_equal_fingerprints_regardless_of_row_order(spark):
    actual = collect_ordered_by_doc_id(
        fingerprint_texts(
            documents(spark, [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)])
        ),
        "fingerprint",
    )
    assert actual == actual[::-1] and {len(fingerprint) for fingerprint in actual} == {
        128
    }
    assert (
        actual[0] == actual[1] == actual[2]
        and len(set(map(bytes, actual))) == len(EDGE_CASE_TEXTS) - 2
    )
    assert list(
        compute_similarities(spark, list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)))
    ) == [1] * len(EDGE_CASE_TEXTS)
    assert fingerprint_texts(documents(spark, [])).isEmpty()


def test_similarity_resolves_input_columns_over_lateral_aliases(spark):
    fingerprinter = Fingerprinter()
    pair_df = spark.range(1).select(
        *(fingerprinter.fingerprint(lit(name)).alias(name) for name in "ab")
    )
    null_similarity = fingerprinter.likeness("a", lit(None).cast("binary"))
    row = pair_df.select(
        F.hex("a").alias("a"),
        F.hex("b").alias("b"),
        fingerprinter.likeness("a", "b"),
        null_similarity,
    ).first()
    assert row[2] < 0.1 and row[3] is None


def test_rejects_settings_that_are_not_word_aligned():
    with pytest.raises(ValueError):
        Fingerprinter(bins=10, bits=3)

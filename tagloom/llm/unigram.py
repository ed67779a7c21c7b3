"""A word-level unigram model with add-one smoothing, used as the baseline for language model scores."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, log10, octet_length

from tagloom.llm.arrays import preaggregate_counts
from tagloom.llm.texts import CHUNK_BYTES, chunks, split_words, sanitize_text
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# Sentinel token appended to every text. Words are never empty, so it can't collide with one.
END_OF_TEXT = ""


def word_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with ``split_words``, lowercasing A-Z and appending ``END_OF_TEXT`` to each text."""
    words, codes, offsets = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.array([END_OF_TEXT])])
    return (
        tokens,
        np.insert(codes, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def min_count_for_budget(counts: DataFrame, size: Column, budget: int) -> int:
    """Return the smallest power of 2 such that the total size of rows with at least that ``count`` fits the budget."""
    cumulative_size, min_count = 0, 2**62
    for bits, bucket_size in sorted(
        counts.groupBy(length(F.bin("count"))).agg(F.sum(size)).collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bucket_size) <= budget:
            min_count = 2 ** (bits - 1)
    return min_count


@dataclass(frozen=True)
class WordCounts:
    """The ``count`` of every ``word``. The ``frequent`` table is size-bounded so that it fits in task memory."""

    frequent: DataFrame
    rare: DataFrame
    tokens: int
    distinct: int


def _count_word_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoded = (word_tokens(docs["text"]) for docs in chunks(batches, 8 * CHUNK_BYTES))
    return preaggregate_counts(
        pa.table({"word": tokens, "count": np.bincount(codes)})
        for tokens, codes, _ in encoded
    )


def count_words(
    docs: DataFrame, text: str = "text", frequent_bytes: int = 24 << 20
) -> WordCounts:
    """Count ``word_tokens`` over all untruncated texts. ``frequent_bytes`` only affects the frequent/rare split."""
    partials = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        _count_word_tokens, "word string, count bigint"
    )
    counts = materialize(partials.groupBy("word").agg(F.sum("count").alias("count")))
    is_frequent = col("count") >= min_count_for_budget(
        counts, octet_length("word") + 12, frequent_bytes
    )
    num_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return WordCounts(
        counts.filter(is_frequent),
        counts.filter(~is_frequent),
        num_tokens or 0,
        vocab_size,
    )


def unigram_scores(encoded: DataFrame, counts: WordCounts) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each ``row`` of ``encode_corpus``.

    The score is the sum of ``log10((c + 1) / (N + V + 1))`` over a text's words and end-of-text token, where c is
    the token's count, N the total token count and V the vocabulary size. Frequent words were already summed during
    encoding. Only rare words are joined here, so the join has no hot keys.
    """
    rare_scores = (
        lookup_join(
            encoded.select("row", explode("rare_words").alias("word")),
            counts.rare,
            "word",
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_sum"),
        )
    )
    log_denominator = f"log10({counts.tokens + counts.distinct + 1}L)"
    return encoded.join(rare_scores, "row", "left").selectExpr(
        "row",
        "n_tokens",
        "n_tokens - size(rare_words) + coalesce(rare_known, 0) AS n_known",
        f"{counts.tokens}L AS train_tokens",
        f"frequent_sum + coalesce(rare_sum, 0) - n_tokens * {log_denominator} AS base_score",
    )

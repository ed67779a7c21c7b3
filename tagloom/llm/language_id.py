"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen 2016).

A word is a lowercased run of letters. If it is in any language's vocabulary, each language scores it by its log
frequency, or by a penalty if absent. An out-of-vocabulary word is padded with a space on each side and scored
by the mean over its longest n-grams found in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from tagloom.llm.arrays import (
    preaggregate_counts,
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    release_memory,
    row_sums,
    runs,
    splitmix64,
    to_binary,
    to_struct,
)
from tagloom.llm.texts import (
    CHUNK_BYTES,
    all_characters,
    chunked_udf,
    chunks,
    code_points,
    hash_words,
    padded,
    sanitize_text,
)
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

UNDETERMINED = "und"

# Backoff level for whole words. An n-gram's level is its length.
_WORD_LEVEL = 0


def _split_letter_words(
    texts: pa.Array, is_letter: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the word dictionary, the dictionary index of each word occurrence, and per-text offsets."""
    texts = padded(texts)
    data, offsets = from_binary(texts)
    in_word = (data | 0x20) - np.uint8(ord("a")) < 26
    non_ascii = np.flatnonzero(data >= 0x80)
    points = np.frombuffer(str(data[non_ascii], "utf-8").encode("utf-32-le"), "<u4")
    in_word[non_ascii] = is_letter[points][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    starts, ends = runs(in_word)
    words = (
        to_binary(data[in_word], sizes_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return (
        pc.utf8_lower(words.dictionary),
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def _features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes for one backoff level and the word index of each feature."""
    if level == _WORD_LEVEL:
        return hash_words(words).view(np.int64), np.arange(len(words))
    points, offsets = code_points(padded(words) if level > 1 else words)
    counts = np.maximum(np.diff(offsets) - level + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(level):
        hashes = splitmix64(hashes ^ points[starts + i])
    return hashes.view(np.int64), offsets_to_row_indices(sizes_to_offsets(counts))


class _BackoffLevel:
    """Inverted index for one backoff level, mapping features to languages and their score gains over the penalty."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by([("feature", "ascending"), ("language", "ascending")])
        features, counts = np.unique(entries["feature"].to_numpy(), return_counts=True)
        self._features = pd.Index(features)
        self._offsets = sizes_to_offsets(counts).astype(np.int32)
        self._languages = entries["language"].to_numpy()
        self._gains = entries["gain"].to_numpy()

    def mean_gains(
        self, features: np.ndarray, word_ids: np.ndarray, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of words with known features and their per-language mean gain over those features."""
        feature_ids = self._features.get_indexer(features)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        scored_ids, counts = np.unique(word_ids, return_counts=True)
        sizes = self._offsets[feature_ids + 1] - self._offsets[feature_ids]
        entries = concat_ranges(self._offsets[feature_ids], sizes)
        flat_indices = (
            np.repeat(offsets_to_row_indices(sizes_to_offsets(counts)), sizes)
            * n_languages
            + self._languages[entries]
        )
        sums = np.bincount(
            flat_indices, self._gains[entries], len(scored_ids) * n_languages
        )
        return scored_ids, sums.reshape(-1, n_languages).T / counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained model holding ``languages`` in code point order and feature ``levels`` in backoff order."""

    languages: list[str]
    levels: dict[int, _BackoffLevel]
    is_letter: np.ndarray

    def identify(self, text_col: str | Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its probability among ``languages`` (``score``)."""
        return chunked_udf(
            self._identify, "lang_pred string, score double", 2 * CHUNK_BYTES
        )(sanitize_text(text_col))

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for level, feature_index in self.levels.items():
            scored, means = feature_index.mean_gains(
                *_features(words.take(unscored), level), len(self.languages)
            )
            gains[:, unscored[scored]] = means
            unscored = np.delete(unscored, scored)
        return gains

    def _identify(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return to_struct(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words, codes, offsets = _split_letter_words(texts, self.is_letter)
        totals = np.array(
            [row_sums(gains.take(codes), offsets) for gains in self._word_gains(words)]
        )
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        has_words = np.diff(offsets) > 0
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            (totals.argmax(axis=0) + 1) * has_words
        )
        return to_struct(lang_pred=predictions, score=probability * has_words)


def _count_words(
    batches: Iterator[pa.RecordBatch], is_letter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def count_batch(language: pa.Scalar, texts: pa.Array) -> pa.Table:
        words, codes, _ = _split_letter_words(texts, is_letter)
        return pa.table(
            {
                "lang": pa.repeat(language, len(words)),
                "word": words,
                "count": np.bincount(codes),
            }
        )

    return preaggregate_counts(
        count_batch(language, docs["text"].filter(pc.equal(docs["lang"], language)))
        for docs in chunks(batches, 4 * CHUNK_BYTES)
        for language in docs["lang"].unique()
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], levels: list[int]
) -> Iterator[pa.RecordBatch]:
    def count_batch(words: pa.RecordBatch, level: int) -> pa.Table:
        features, word_ids = _features(words["word"], level)
        codes, features = pd.factorize(features)
        return pa.table(
            {
                "lang": pa.repeat(words["lang"][0], len(features)),
                "level": np.full(len(features), level, np.int32),
                "feature": features,
                "count": np.bincount(codes, words["count"].to_numpy()[word_ids]).astype(
                    np.int64
                ),
            }
        )

    return preaggregate_counts(
        count_batch(batch.filter(pc.equal(batch["lang"], language)), level)
        for batch in batches
        for language in batch["lang"].unique()
        for level in levels
    )


def train_language_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_ngram: int = 5,
    least_frequency: float = 1e-6,
) -> LanguageIdentifier:
    """Train on word and n-gram counts from the full text of every labelled row, including duplicates.

    Each language keeps the features whose relative frequency within their level is at least ``least_frequency``.
    This caps the model at ``1 / least_frequency`` entries per language and level regardless of corpus size;
    rarer words back off to n-grams. The penalty for a missing feature is ``log(least_frequency / 10)``.
    """
    is_letter = pc.utf8_is_alpha(all_characters()).to_numpy(zero_copy_only=False)
    levels = [_WORD_LEVEL, *range(max_ngram, 0, -1)]
    counts = materialize(
        docs.select(
            sanitize_text(text_col).alias("text"),
            col(lang_col).cast("string").alias("lang"),
        )
        .where("lang IS NOT NULL")
        .mapInArrow(
            partial(_count_words, is_letter=is_letter),
            "lang string, word string, count bigint",
        )
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_count_features, levels=levels),
            "lang string, level int, feature bigint, count bigint",
        )
        .groupBy("lang", "level", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals = materialize(
        counts.groupBy("lang", "level").agg(F.sum("count").alias("total"))
    )
    frequency = col("count") / col("total")
    features = (
        lookup_join(counts, totals, ["lang", "level"])
        .where(frequency >= least_frequency)
        .select(
            "lang",
            "level",
            "feature",
            log(frequency * 10 / least_frequency).cast("float").alias("gain"),
        )
        .toArrow()
    )
    languages = features["lang"].unique().sort()
    features = features.append_column(
        "language", pc.index_in(features["lang"], languages)
    ).drop_columns("lang")
    by_level = {
        level: _BackoffLevel(features.filter(pc.equal(features["level"], level)))
        for level in levels
    }
    release_memory()
    return LanguageIdentifier(languages.to_pylist(), by_level, is_letter)


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Predict each text's language, adding or overwriting the ``lang_pred`` and ``score`` columns.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    (e.g. for an unseen script) resolve to the first language. Texts are never truncated. Duplicate rows get
    identical results, and empty input produces empty output.
    """
    prediction = model.identify(text_col)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )

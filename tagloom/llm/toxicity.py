"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning 2012) makes the regularized regression favor n-grams that are far more
common in one class. Feature values are normalized by text length, so a long clean text isn't classified
as toxic because of accumulated chance matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    sha2,
    size,
    xxhash64,
)

from tagloom.llm.arrays import (
    from_binary,
    from_lists,
    sizes_to_offsets,
    offsets_to_row_indices,
    release_memory,
    sorted_distinct,
    to_binary,
    to_lists,
    to_struct,
)
from tagloom.llm.logistic import fit_matrix_free, fit_logistic, sigmoid
from tagloom.llm.near_duplicates import near_duplicate_classes
from tagloom.llm.sums import sum_over_blocks
from tagloom.llm.texts import (
    CHUNK_BYTES,
    chunked_udf,
    chunks,
    code_points,
    padded,
    sanitize_text,
)
from tagloom.sources.scratch import materialize

NGRAM_LENGTHS = range(4, 9)

_HASH_BITS = 22
_HASHES = 1 << _HASH_BITS
_HASHES_PER_ROW = 1 << 16
_CHUNK_BYTES = CHUNK_BYTES // 8
_EXAMPLES_PER_TASK = 4000

# Smoothing term added to the text length, so a single match in a short text doesn't produce an extreme rate.
_LENGTH_PRIOR = 200
# Critical value of the G-test for independence between an n-gram and the label, at p = 0.0001.
_G_STATISTIC_THRESHOLD = 15.1


def _ngram_hashes(codepoints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hashes of the n-grams starting at every position."""
    state = np.zeros(len(codepoints) + 1, np.uint32)
    for length in range(1, NGRAM_LENGTHS.stop):
        state = (
            state[:-1] ^ (state[:-1] >> 15) ^ codepoints[length - 1 :]
        ) * np.uint32(0x9E3779B1)
        if length in NGRAM_LENGTHS:
            yield length, state >> (32 - _HASH_BITS)


def _extract_ngrams(
    texts: pa.Array, hash_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (text index, n-gram hash) keys, optionally filtered by ``hash_mask``, and the text lengths."""
    codepoints, offsets = code_points(padded(pc.utf8_lower(texts)))
    text_idx = offsets_to_row_indices(offsets)
    ngram_keys = []
    for length, hashes in _ngram_hashes(codepoints):
        start_rows = text_idx[: len(hashes)]
        end_rows = text_idx[length - 1 :]
        if hash_mask is not None:
            selected = np.flatnonzero(hash_mask.take(hashes))
            start_rows = start_rows[selected]
            end_rows = end_rows[selected]
            hashes = hashes[selected]
        ngram_keys.append((start_rows << _HASH_BITS | hashes)[start_rows == end_rows])
    return np.concatenate(ngram_keys), np.diff(offsets)


class NgramFeatures:
    """The selected n-gram hashes in ascending order, with their log-count ``ratios``."""

    def __init__(self, hashes: np.ndarray, ratios: np.ndarray):
        self.hashes, self.ratios = hashes, ratios
        self._wanted = np.zeros(_HASHES, bool)
        self._wanted[hashes] = True

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text-by-feature COO matrix. Each value is the ratio times the matches per 1,000 characters."""
        ngrams, lengths = _extract_ngrams(texts, self._wanted)
        ngrams, counts = np.unique(ngrams, return_counts=True)
        text_idx = ngrams >> _HASH_BITS
        feature_idx = np.searchsorted(self.hashes, ngrams % _HASHES)
        return (
            text_idx,
            feature_idx,
            self.ratios[feature_idx]
            * counts
            * 1000
            / (lengths[text_idx] + _LENGTH_PRIOR),
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is toxic, assuming equal class priors."""
        return chunked_udf(self._scores, "double", _CHUNK_BYTES)(sanitize_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_idx, col_idx, values = self.features.of(texts)
        return pa.array(
            sigmoid(
                self.intercept
                + np.bincount(row_idx, values * self.weights[col_idx], len(texts))
            )
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 16_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Sample up to ``examples_per_class`` ids per class and return each distinct full ``text`` with ``toxic``.

    Ids are sampled by hash. Null ids and labels other than 0 and 1 are ignored, and a text with both
    labels counts as toxic. Near-duplicates aren't independent samples, so each near-duplicate group is
    reduced to one text per label.
    """
    id_labels = labels.select(
        col(doc_id).alias("id"), col(label).try_cast("int").alias("toxic")
    )
    id_labels = id_labels.filter("id IS NOT NULL AND toxic IN (0, 1)").distinct()
    clean, toxic = (
        id_labels.filter(col("toxic") == value)
        .orderBy(xxhash64("id"), "id")
        .limit(examples_per_class)
        for value in (0, 1)
    )
    texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    sampled = texts.join(broadcast(clean.union(toxic)), "id").select(
        sanitize_text("text").alias("text"), "toxic"
    )
    deduped = sampled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    deduped = materialize(deduped.withColumn("doc_id", sha2("text", 256)))
    duplicate_groups = near_duplicate_classes(deduped).join(
        deduped.drop("text"), "doc_id"
    )
    representatives = duplicate_groups.groupBy("component_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    examples = materialize(
        deduped.join(broadcast(representatives), "doc_id", "left_semi").select(
            "text", "toxic"
        )
    )
    return examples.coalesce(math.ceil(2 * examples_per_class / _EXAMPLES_PER_TASK))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each hash's per-class document frequency within a partition, emitting one row per hash range."""
    counts = np.zeros((_HASHES, 2), np.int32)
    for examples in chunks(batches, _CHUNK_BYTES):
        ngrams = sorted_distinct(_extract_ngrams(examples["text"])[0])
        flat_idx = (ngrams & _HASHES - 1) * 2 + examples["toxic"].to_numpy()[
            ngrams >> _HASH_BITS
        ]
        np.add.at(counts.ravel(), flat_idx, np.int32(1))
    rows = to_binary(counts.reshape(-1, 2 * _HASHES_PER_ROW))
    yield pa.record_batch(
        {"first": np.arange(0, _HASHES, _HASHES_PER_ROW), "counts": rows}
    )


def _select_significant(g_stats: np.ndarray) -> np.ndarray:
    """Return the indices of significant n-grams, or the strongest ones if the sample is too small for significance."""
    return np.flatnonzero(
        g_stats > min(_G_STATISTIC_THRESHOLD, g_stats.max(initial=0) / 2)
    )


def _score_ngrams(rows: pa.Table, class_sizes: np.ndarray) -> pa.Table:
    """Select the informative hashes in one range by G statistic and compute their log-count ratios."""

    def log_lik(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / trials)
            for count in (successes, trials - successes)
        )

    counts = (
        from_binary(rows["counts"].combine_chunks(), np.int32)[0]
        .reshape(len(rows), -1, 2)
        .sum(axis=0)
    )
    g_stats = 2 * (
        log_lik(counts, class_sizes).sum(axis=1)
        - log_lik(counts.sum(axis=1), class_sizes.sum())
    )
    selected = _select_significant(g_stats)
    clean_rate, toxic_rate = (counts[selected] / class_sizes + 1 / class_sizes.sum()).T
    hashes = rows["first"][0].as_py() + selected
    return pa.table(
        {
            "hash": hashes,
            "ratio": np.log(toxic_rate / clean_rate),
            "evidence": g_stats[selected],
        }
    )


def _select_features(examples: DataFrame, class_sizes: np.ndarray) -> NgramFeatures:
    if not class_sizes.all():
        return NgramFeatures(np.empty(0, np.int64), np.empty(0))
    candidates = (
        examples.mapInArrow(_count_ngrams, "first bigint, counts binary")
        .groupBy("first")
        .applyInArrow(
            lambda rows: _score_ngrams(rows, class_sizes),
            "hash bigint, ratio double, evidence double",
        )
        .toArrow()
        .sort_by("hash")
    )
    hashes, ratios, g_stats = (column.to_numpy() for column in candidates.columns)
    selected = _select_significant(g_stats)
    return NgramFeatures(hashes[selected], ratios[selected])


def _to_sparse_rows(features: NgramFeatures, texts: pa.Array) -> pa.Array:
    text_idx, feature_idx, values = features.of(texts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return to_struct(
        features=to_lists(feature_idx.astype(np.int32), offsets),
        values=to_lists(values.astype(np.float32), offsets),
    )


def _to_coo_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (feature_idx, offsets), (values, _) = (
        from_lists(rows[name].combine_chunks()) for name in ("features", "values")
    )
    return offsets_to_row_indices(offsets), feature_idx, values


def _fit_in_memory(
    rows: DataFrame, width: int, importance: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit on the driver, streaming materialized partitions into preallocated arrays to hold only one matrix copy."""
    index = (
        rows.select("id", "toxic", size("values"), "order").toArrow().sort_by("order")
    )
    ids, labels, row_sizes, _ = (column.to_numpy() for column in index.columns)
    offsets = sizes_to_offsets(row_sizes)
    offset_by_id = dict(zip(ids.tolist(), offsets.tolist()))
    feature_idx = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    for row in rows.select("id", "features", "values").toLocalIterator():
        row_slice = slice(offset_by_id[row.id], offset_by_id[row.id] + len(row.values))
        feature_idx[row_slice], values[row_slice] = row.features, row.values
    row_idx = np.repeat(
        np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), row_sizes
    )
    return fit_logistic(
        (row_idx, feature_idx, values), width, labels, importance[labels], penalty
    )


def _fit_in_spark(
    rows: DataFrame, width: int, importance: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit on a materialized matrix in Spark, collecting only one value per example or feature at a time."""
    ids, labels = (
        column.to_numpy()
        for column in rows.select("id", "toxic").toArrow().sort_by("id").columns
    )

    def matvec(weights: np.ndarray, block: pa.Table) -> np.ndarray:
        row_idx, feature_idx, values = _to_coo_matrix(block)
        return np.bincount(
            np.searchsorted(ids, block["id"])[row_idx],
            values * weights[feature_idx],
            len(ids),
        )

    def rmatvec(errors: np.ndarray, block: pa.Table) -> np.ndarray:
        row_idx, feature_idx, values = _to_coo_matrix(block)
        return np.bincount(
            feature_idx,
            values * errors[np.searchsorted(ids, block["id"])][row_idx],
            width,
        )

    return fit_matrix_free(
        lambda weights: sum_over_blocks(rows, partial(matvec, weights)),
        lambda errors: sum_over_blocks(rows, partial(rmatvec, errors)),
        width,
        labels,
        importance[labels],
        penalty,
    )


def train_toxicity(
    examples: DataFrame, *, penalty: float = 30.0, gathered_values: int = 1 << 23
) -> ToxicityModel:
    """Fit a model on the output of ``sample_labelled_texts``, using balanced class weights.

    Every significant n-gram gets a weight; the hash space bounds the model size. Spark counts the n-grams
    and materializes the features. A matrix with up to ``gathered_values`` entries is fitted on the driver; a larger
    one runs the same steps with Spark aggregations. If no n-gram separates the classes, or a class is empty, all
    texts get a constant score, which is above 0.5 only if most examples are toxic.
    """
    label_counts = dict(examples.groupBy("toxic").count().collect())
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    features = _select_features(examples, class_sizes)
    if not features.hashes.size:
        return ToxicityModel(
            features,
            np.empty(0),
            math.log((class_sizes[1] + 0.5) / (class_sizes[0] + 1)),
        )

    encode = chunked_udf(
        partial(_to_sparse_rows, features),
        "features array<int>, values array<float>",
        _CHUNK_BYTES,
    )
    rows = examples.select(
        encode("text").alias("row"), "toxic", xxhash64("text").alias("order")
    )
    rows = materialize(
        rows.select(
            "row.*", "toxic", "order", monotonically_increasing_id().alias("id")
        )
    )
    num_features = len(features.hashes)
    class_weights = class_sizes.mean() / class_sizes
    fit = (
        _fit_in_spark
        if rows.agg(F.sum(size("values"))).first()[0] > gathered_values
        else _fit_in_memory
    )
    model = ToxicityModel(features, *fit(rows, num_features, class_weights, penalty))
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add the toxicity ``score`` and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    Null and empty texts have no n-grams and are scored from the intercept alone; long texts aren't truncated.
    Identical texts and duplicate rows get the same score, empty input gives empty output, and existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.score(text))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

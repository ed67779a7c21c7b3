"""Score texts with a causal self-attention model trained on the corpus itself.

A full softmax over 50,000 subwords would cost 100 times as much as the rest of the network, so the output layer
is factorized: a token's logit is the network's logit for its class plus a bigram bias. The bias is computed in
closed form from bigram counts, without gradient steps, and the softmax still sums to 1 over the whole
vocabulary. This is cheap enough to train on every token in the corpus.

Training is data-parallel. Texts are split into a few shards of increasing size. For each shard, every task
trains a local copy of the parameters on its partition, and Spark averages the copies weighted by token count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from tagloom.llm.arrays import (
    preaggregate_counts,
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tagloom.llm.attention import ForwardLayers, TrainableLayers, Network
from tagloom.llm.subwords import END_ID, ID_TYPE, EMPTY_TEXT_IDS, SHARE_BOUNDARIES
from tagloom.llm.sums import sum_over_blocks
from tagloom.llm.texts import CHUNK_BYTES, chunked_udf, chunks
from tagloom.llm.token_prior import PairSum, TokenPrior
from tagloom.llm.unigram import min_count_for_budget
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# Start with small batches so that small corpora still get many updates, then ramp up to 3x the base batch size.
_WINDOWS_PER_STEP = 96
_STEPS_PER_GROWTH = 100
_MOST_GROWTH = 3
_SCORING_BATCH_SIZE = 960


def context_windows(
    offsets: np.ndarray, window_size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into windows, returning their token positions and a mask of prediction targets.

    Every position is a target in exactly one window. Windows after a text's first start with ``overlap``
    context-only positions. Positions past the end of a text are not targets and are hidden by causal masking.
    """
    stride = window_size - overlap
    counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    text_idx = offsets_to_row_indices(sizes_to_offsets(counts))
    window_idx = concat_ranges(0, counts)
    positions = (offsets[text_idx] + window_idx * stride)[:, None] + np.arange(
        window_size
    )
    target_mask = positions < offsets[text_idx + 1, None]
    target_mask[window_idx > 0, :overlap] = False
    return np.minimum(positions, offsets[-1] - 1, out=positions), target_mask


def _batch_windows(windows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )


def _sliding_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view of the zero-padded window starting at each position."""
    return sliding_window_view(
        np.concatenate([values, np.zeros(window_size, values.dtype)]), window_size
    )


def _token_pairs(ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return previous tokens, tokens and text offsets. Rolling is safe because all texts share an end token."""
    tokens, offsets = from_binary(ids, ID_TYPE)
    return np.roll(tokens, 1), tokens, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Causal language model. ``rare_pairs``, if set, holds the ``lift`` of each observed ``pair`` not in the prior."""

    prior: TokenPrior
    network: Network
    parameters: np.ndarray
    steps: float = 0
    rare_pairs: DataFrame | None = None

    @cached_property
    def _input_of(self) -> np.ndarray:
        """Embedding index per token. The most frequent tokens get their own; the rest use their class embedding."""
        embedding_ids = self.prior.class_of.copy()
        dedicated_ids = np.arange(self.network.classes, self.network.inputs)
        embedding_ids[self.prior.by_frequency[: len(dedicated_ids)]] = dedicated_ids
        return embedding_ids

    def score_without_lifts(self, ids_col: str | Column, overlap: int = 8) -> Column:
        """Return each text's log10 probability, excluding rare-pair lifts.

        Each token is conditioned on at least ``overlap`` preceding tokens, where available.
        """
        if not 0 <= overlap < self.network.window:
            raise ValueError("the overlap must be shorter than the network's window")
        serializable_model = replace(self, rare_pairs=None)
        score_udf = chunked_udf(
            partial(serializable_model.score, overlap=overlap),
            "double",
            CHUNK_BYTES // 4,
        )
        return score_udf(coalesce(ids_col, lit(EMPTY_TEXT_IDS)))

    def _for_layers(
        self, prev_tokens: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding indices, previous tokens and target classes for a batch of windows."""
        prev_tokens = prev_tokens.astype(np.intp)
        return (
            self._input_of.take(prev_tokens),
            prev_tokens,
            self.prior.class_of.take(tokens),
        )

    def score(self, ids: pa.Array, overlap: int) -> pa.Array:
        prev_tokens, tokens, offsets = _token_pairs(ids)
        positions, target_mask = context_windows(offsets, self.network.window, overlap)
        inputs, targets = (
            _sliding_windows(values, self.network.window)
            for values in (prev_tokens, tokens)
        )
        lifts = np.empty(positions.shape, np.float32)
        for first_target, window_mask in (
            (0, target_mask[:, 0]),
            (overlap, ~target_mask[:, 0]),
        ):
            layers = ForwardLayers(
                self.network,
                self.prior.class_chances,
                self.parameters.dtype,
                first_target,
            )
            layers.load(self.parameters)
            for batch in _batch_windows(
                np.flatnonzero(window_mask), _SCORING_BATCH_SIZE
            ):
                starts = positions[batch, 0]
                lifts[batch, first_target:] = layers.lifts(
                    *self._for_layers(inputs[starts], targets[starts])
                )
        prior_probs = self.prior.chance(
            prev_tokens.astype(np.int64), tokens.astype(np.int64)
        )
        return pa.array(
            row_sums(np.log10(prior_probs) + np.log10(lifts[target_mask]), offsets)
        )

    def loss_gradient(
        self,
        parameters: np.ndarray,
        prev_tokens: np.ndarray,
        tokens: np.ndarray,
        target_mask: np.ndarray,
        layers: TrainableLayers | None = None,
    ) -> np.ndarray:
        """Return the gradient of the target tokens' cross-entropy in bits. ``layers`` can be reused across calls."""
        layers = layers or TrainableLayers(
            self.network, self.prior.class_chances, parameters.dtype
        )
        layers.load(parameters)
        return layers.gradient(*self._for_layers(prev_tokens, tokens), target_mask)

    def improved_copy(
        self, batches: Iterator[pa.RecordBatch], learning_rate: float
    ) -> Iterator[pa.RecordBatch]:
        """Train a copy of the parameters for one RMSProp epoch over a partition, using shuffled windows."""
        parameters = self.parameters.copy()
        mean_square = np.zeros_like(self.parameters)
        shuffle = np.random.default_rng(0).permutation
        steps = 0
        n_tokens = 0
        layers = TrainableLayers(
            self.network, self.prior.class_chances, parameters.dtype
        )
        for ids in chunks(batch["ids"] for batch in batches):
            prev_tokens, tokens, offsets = _token_pairs(ids)
            positions, target_mask = context_windows(offsets, self.network.window, 0)
            inputs, targets = (
                _sliding_windows(values, self.network.window)
                for values in (prev_tokens, tokens)
            )
            n_tokens += len(tokens)
            batch_scale = min(
                1 + int(self.steps + steps) // _STEPS_PER_GROWTH, _MOST_GROWTH
            )
            for minibatch in _batch_windows(
                shuffle(len(positions)), batch_scale * _WINDOWS_PER_STEP
            ):
                starts = positions[minibatch, 0]
                steps = steps + batch_scale
                gradient = self.loss_gradient(
                    parameters,
                    inputs[starts],
                    targets[starts],
                    target_mask[minibatch],
                    layers,
                )
                mean_square += (
                    batch_scale
                    * max(1 / steps, 0.02)
                    * (np.square(gradient) / batch_scale + 1e-2 - mean_square)
                )
                gradient *= learning_rate / math.sqrt(1 + (self.steps + steps) / 50)
                parameters -= gradient / np.sqrt(mean_square)
        if steps:
            yield pa.record_batch(
                {
                    "parameters": [np.append(parameters, np.float32(steps))],
                    "tokens": [n_tokens],
                }
            )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(ids: pa.Array) -> pa.Table:
        tokens = from_binary(ids, ID_TYPE)[0].astype(np.uint32)
        pairs, counts = np.unique(np.roll(tokens, 1) << 16 | tokens, return_counts=True)
        return pa.table({"pair": pairs.astype(np.int64), "count": counts})

    return preaggregate_counts(
        map(count_batch, chunks((batch["ids"] for batch in batches), 8 * CHUNK_BYTES))
    )


def _build_prior(
    texts: DataFrame, n_classes: int, max_pairs: int
) -> tuple[TokenPrior, DataFrame | None]:
    """Return a prior built from all token pairs, and the lifts of any rare pairs that don't fit in ``max_pairs``."""
    pairs = texts.mapInArrow(_count_pairs, "pair bigint, count bigint")
    pairs = materialize(pairs.groupBy("pair").agg(F.sum("count").alias("count")))
    tokens = pairs.groupBy(col("pair") % (END_ID + 1)).sum("count").toArrow()
    counts = np.bincount(
        tokens.column(0).to_numpy(), tokens.column(1).to_numpy(), END_ID + 1
    )
    is_frequent = col("count") >= (
        min_count := min_count_for_budget(pairs, lit(1), max_pairs)
    )
    frequent_pairs = [
        column.to_numpy()
        for column in pairs.filter(is_frequent).toArrow().sort_by("pair").columns
    ]
    rare_pairs = pairs.filter(~is_frequent)
    if min_count == 1 or rare_pairs.isEmpty():
        return TokenPrior(counts, *frequent_pairs, n_classes), None

    def sum_over_rare_pairs(func: PairSum) -> np.ndarray:
        return sum_over_blocks(
            rare_pairs,
            lambda block: func(
                *np.divmod(block["pair"], END_ID + 1), block["count"].to_numpy()
            ),
        )

    prior = TokenPrior(counts, *frequent_pairs, n_classes, sum_over_rare_pairs)

    def compute_lift(pair: pa.Array, count: pa.Array) -> pa.Array:
        return pa.array(prior.log10_lift(pair.to_numpy(), count.to_numpy()))

    return prior, materialize(
        rare_pairs.select(
            "pair", arrow_udf(compute_lift, "double")("pair", "count").alias("lift")
        )
    )


def train_language_model(
    encoded: DataFrame,
    network: Network = Network(),
    learning_rate: float = 0.02,
    max_pairs: int = 1 << 21,
) -> LanguageModel:
    """Train for one epoch on every token in the given ``encode_corpus`` rows.

    Every token pair is counted and gets its own bias. Tasks keep at most ``max_pairs`` frequent pairs in memory
    and the rest are looked up with a join, so this limit only affects how the work is split. Duplicate rows are
    counted each time, and empty input gives a uniform distribution over tokens.
    """
    texts = encoded.select(coalesce("ids", lit(EMPTY_TEXT_IDS)).alias("ids"), "share")
    prior, rare_pairs = _build_prior(texts, network.classes, max_pairs)
    model = LanguageModel(prior, network, network.initial_parameters())
    for shard_id in range(len(SHARE_BOUNDARIES)):
        shard = texts.filter(col("share") == shard_id)
        train_partition = partial(model.improved_copy, learning_rate=learning_rate)
        means = (
            shard.mapInArrow(train_partition, "parameters array<float>, tokens bigint")
            .selectExpr("tokens", "posexplode(parameters) AS (place, value)")
            .groupBy("place")
            .agg(expr("float(sum(double(value) * tokens) / sum(tokens)) AS mean"))
            .toArrow()
        )
        if len(means):
            mean = means.sort_by("place")["mean"].to_numpy()
            model = replace(
                model, parameters=mean[:-1], steps=model.steps + float(mean[-1])
            )
    return replace(model, rare_pairs=rare_pairs)


def _find_rare_pairs(
    batches: Iterator[pa.RecordBatch], prior: TokenPrior
) -> Iterator[pa.RecordBatch]:
    for texts in chunks(batches):
        prev_tokens, tokens, offsets = _token_pairs(texts["ids"])
        pairs = prev_tokens.astype(np.int64) << 16 | tokens
        rare_idx = np.flatnonzero(~prior.holds(pairs))
        yield pa.record_batch(
            {
                "row": texts["row"].take(offsets_to_row_indices(offsets)[rare_idx]),
                "pair": pairs[rare_idx],
            }
        )


def score_texts(
    docs: DataFrame, model: LanguageModel, ids_col: str = "ids"
) -> DataFrame:
    """Add or overwrite ``score``, the log10 probability of each text, on rows from ``encode_corpus``.

    Every token is scored exactly once, regardless of text length. A null or empty text has only the end token.
    Identical texts, including duplicate rows, get identical scores, and empty input produces empty output.
    """
    scored = docs.withColumn("score", model.score_without_lifts(ids_col))
    if model.rare_pairs is None:
        return scored
    texts = docs.select(coalesce(ids_col, lit(EMPTY_TEXT_IDS)).alias("ids"), "row")
    pairs = texts.mapInArrow(
        partial(_find_rare_pairs, prior=model.prior), "row bigint, pair bigint"
    )
    # Decimal sums are order-independent, so identical texts get identical scores.
    total_lift = (
        F.sum(col("lift").cast("decimal(18, 14)")).cast("double").alias("_lift")
    )
    lifts = lookup_join(pairs, model.rare_pairs, "pair").groupBy("row").agg(total_lift)
    adjusted = scored.join(lifts, "row", "left").withColumn(
        "score", expr("score + coalesce(_lift, 0)")
    )
    return adjusted.select(scored.columns)

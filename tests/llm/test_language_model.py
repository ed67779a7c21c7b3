"""Tests for the attention language model and the unigram baseline."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tagloom.llm import queries
from tagloom.llm.arrays import sizes_to_offsets
from tagloom.llm.attention import Network
from tagloom.llm.byte_bpe import ByteVocabulary
from tagloom.llm.language_model import (
    LanguageModel,
    context_windows,
    score_texts,
    train_language_model,
)
from tagloom.llm.subwords import END_ID, ID_TYPE, encode_corpus, training_share
from tagloom.llm.texts import tokenizer_file
from tagloom.llm.token_prior import TokenPrior
from tagloom.llm.unigram import count_words, unigram_scores
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_doc_id,
    random_text,
    table,
    words,
)


def serialize_token_ids(*sequences: list[int]) -> pa.Array:
    return pa.array([np.array([*ids, END_ID], ID_TYPE).tobytes() for ids in sequences])


@pytest.fixture(scope="module")
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary(tokenizer_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def random_model() -> LanguageModel:
    """Build a small model with random float64 parameters and a prior from counts of 20 distinct tokens."""
    rng = np.random.default_rng(0)
    network = Network(inputs=16, classes=4, window=6, width=3, hidden=5)
    tokens = np.append(rng.integers(20, size=500), END_ID)
    bigrams, counts = np.unique(np.roll(tokens, 1) << 16 | tokens, return_counts=True)
    prior = TokenPrior(
        np.bincount(tokens), bigrams[counts > 1], counts[counts > 1], network.classes
    )
    return LanguageModel(
        prior, network, rng.normal(size=len(network.initial_parameters()))
    )


def next_token_probabilities(model: LanguageModel, context: list[int]) -> np.ndarray:
    """Compute the next-token softmax over the full vocabulary as an unbatched reference."""
    weights = model.network.weights(model.parameters)
    all_ids = np.arange(END_ID + 1)
    embedded = np.tanh(weights.embeddings[model._input_of[context]])
    attention = np.exp2(
        embedded @ np.tanh(embedded[-1] @ weights.query)
        + weights.distance[: len(context)][::-1]
    )
    hidden = np.tanh(
        embedded[-1] @ weights.own
        + attention @ embedded / attention.sum() @ weights.value
    )
    bias = np.log2(model.prior.chance(np.full_like(all_ids, context[-1]), all_ids))
    exp_logits = np.exp2(bias + (hidden @ weights.output)[model.prior.class_of])
    return exp_logits / exp_logits.sum()


@pytest.mark.parametrize("overlap", [0, 3, 7])
def test_windows_predict_each_token_once_with_enough_context(overlap):
    offsets = sizes_to_offsets([1, 7, 8, 9, 13, 14, 100])
    positions, target_mask = context_windows(offsets, 8, overlap)
    assert positions[target_mask].tolist() == list(range(offsets[-1]))
    assert not target_mask[~np.isin(positions[:, 0], offsets), :overlap].any()


def test_batched_scores_match_causal_softmax_reference(random_model):
    sequences = [
        [],
        [3],
        [1, 2, 3, 4, 5],
        [(7 * position) % 23 for position in range(17)],
    ]

    def reference_score(ids: list[int]) -> float:
        history, total = [END_ID, *ids], 0.0
        for position, token in enumerate([*ids, END_ID]):
            window_start = max(position - 2, 0) // 4 * 4
            total += math.log10(
                next_token_probabilities(
                    random_model, history[window_start : position + 1]
                )[token]
            )
        return total

    assert random_model.score(
        serialize_token_ids(*sequences), overlap=2
    ).to_pylist() == pytest.approx(list(map(reference_score, sequences)))


def test_gradient_matches_finite_differences(random_model):
    ids = [4, 9, 4, 17]
    inputs = np.array([[END_ID, *ids, 0]])
    targets = np.array([[*ids, END_ID, 0]])
    gradient = random_model.loss_gradient(
        random_model.parameters, inputs, targets, np.arange(6)[None] < 5
    )

    def loss(parameters: np.ndarray) -> float:
        model = replace(random_model, parameters=parameters)
        return -sum(
            math.log2(
                next_token_probabilities(model, inputs[0, : n + 1])[targets[0, n]]
            )
            for n in range(5)
        )

    for direction in np.random.default_rng(1).normal(size=(5, len(gradient))) * 1e-5:
        central_diff = (
            loss(random_model.parameters + direction)
            - loss(random_model.parameters - direction)
        ) / 2
        assert gradient @ direction == pytest.approx(central_diff, rel=1e-4)


def test_gradient_does_not_materialize_full_batch_activations():
    rng, network = np.random.default_rng(0), Network()
    inputs, targets = rng.integers(100, size=(2, 2000, network.window))
    counts = np.bincount(inputs.ravel(), minlength=END_ID + 1)
    prior = TokenPrior(
        counts, *np.unique(inputs << 16 | targets, return_counts=True), network.classes
    )
    model = LanguageModel(
        prior,
        network,
        rng.normal(0, 0.3, len(network.initial_parameters())).astype(np.float32),
    )
    batch = inputs, targets, rng.random(targets.shape) < 0.9
    tracemalloc.start()
    try:
        gradient, (_, peak_bytes) = (
            model.loss_gradient(model.parameters, *batch),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    micro_batches = zip(*(np.split(column, 100) for column in batch))
    accumulated = sum(
        model.loss_gradient(model.parameters, *micro_batch)
        for micro_batch in micro_batches
    )
    assert np.linalg.norm(gradient - accumulated) < 1e-5 * np.linalg.norm(accumulated)
    assert peak_bytes < targets.size * network.hidden * gradient.itemsize


@pytest.mark.parametrize("scale", [1, 30])
def test_exp_and_exp2_give_same_scores_and_gradients(random_model, scale):
    model = replace(random_model, parameters=random_model.parameters.copy())
    model.network.weights(model.parameters).output[:] *= scale
    inputs, targets = np.random.default_rng(2).integers(
        20, size=(2, 50, model.network.window)
    )

    def evaluate(exp_func: np.ufunc, factor: float) -> list[float]:
        with patch(
            "tagloom.llm.attention._fastest_power", return_value=(exp_func, factor)
        ):
            scores = model.score(
                serialize_token_ids(*targets.tolist()), overlap=2
            ).to_pylist()
            return [
                *scores,
                *model.loss_gradient(model.parameters, inputs, targets, targets > 1),
            ]

    assert evaluate(np.exp, math.log(2)) == pytest.approx(evaluate(np.exp2, 1.0))


def test_training_learns_dependency_beyond_bigram_context(spark):
    def make_sequence(key: int, target: int) -> list[int]:
        return [key, *rng.choices(range(10, 13), k=rng.randint(2, 5)), 20, 30 + target]

    rng = random.Random(0)
    train_ids = serialize_token_ids(
        *(make_sequence(i % 4, i % 4) for i in range(30_000))
    )
    encoded_df = spark.createDataFrame(pa.table({"ids": train_ids})).select(
        "ids", training_share("ids")
    )
    model = train_language_model(encoded_df.repartition(2))
    for key in range(4):
        prefix = make_sequence(key, 0)[:-1]
        scores = model.score(
            serialize_token_ids(*([*prefix, 30 + target] for target in range(4))),
            overlap=8,
        ).to_numpy()
        assert 10 ** scores[key] / (10**scores).sum() > 0.8


def test_encodes_and_scores_edge_case_long_and_duplicate_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "A", LONG_TEXT]
    docs_df = encode_corpus(
        documents(spark, texts),
        count_words(documents(spark, EDGE_CASE_TEXTS[:7])),
        vocabulary,
    )
    for text, ids in zip(texts, collect_ordered_by_doc_id(docs_df, "ids")):
        *subword_ids, last_id = np.frombuffer(ids, ID_TYPE).tolist()
        decoded = b"".join(
            vocabulary.tokens.take(pa.array(subword_ids, pa.int32())).to_pylist()
        ).decode()
        assert (decoded, last_id) == (
            "".join(f" {word}" for word in words(text)),
            END_ID,
        )

    scores = collect_ordered_by_doc_id(
        score_texts(
            docs_df,
            train_language_model(docs_df.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}")),
        ),
        "score",
    )
    assert all(-math.inf < score < 0 for score in scores) and scores[-1] < -400_000
    assert [scores[1], scores[2], scores[3]] == pytest.approx(
        [scores[0], scores[0], scores[-2]]
    )

    untrained_model = train_language_model(docs_df.filter("false"))
    assert collect_ordered_by_doc_id(
        score_texts(docs_df.filter("doc_id = 0"), untrained_model), "score"
    ) == [pytest.approx(-math.log10(2**16))]


@pytest.mark.parametrize("max_pairs", [0, 200])
def test_joined_and_in_memory_bigrams_give_same_scores(spark, vocabulary, max_pairs):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(random_text(seed % 25, 60, "abc") for seed in range(30)),
            random_text(99, 60, "abcd"),
        ],
    )
    encoded_df = encode_corpus(docs_df, count_words(docs_df), vocabulary)
    network = Network(inputs=16, classes=4)
    train_df = encoded_df.filter("doc_id < 35")
    in_memory_model, join_model = (
        train_language_model(train_df, network, max_pairs=limit)
        for limit in (1 << 21, max_pairs)
    )
    expected = collect_ordered_by_doc_id(
        score_texts(encoded_df, in_memory_model), "score"
    )
    assert collect_ordered_by_doc_id(
        score_texts(encoded_df, join_model), "score"
    ) == pytest.approx(expected, rel=1e-6)
    assert in_memory_model.rare_pairs is None and not join_model.rare_pairs.isEmpty()


@pytest.mark.parametrize("frequent_bytes", [0, 300, 1 << 20])
def test_unigram_scores_match_formula_for_any_frequent_word_budget(
    spark, vocabulary, frequent_bytes
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 60, "abc") for seed in range(20)),
    ]
    eval_rows = [(None, "ab ab unseen"), (1, None), (2, "AB"), (2, "AB")]
    eval_rows += enumerate([*train_texts, random_text(77, 900, "abc")], 3)
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    docs_df = table(spark, "doc_id bigint, text string", eval_rows).withColumn(
        "row", lit("clash")
    )
    word_counts = count_words(
        documents(spark, train_texts), frequent_bytes=frequent_bytes
    )
    encoded_df = encode_corpus(docs_df, word_counts, vocabulary)
    actual = (
        encoded_df.select("row", "doc_id")
        .join(unigram_scores(encoded_df, word_counts), "row")
        .drop("row")
        .collect()
    )

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(score),
        )

    assert sorted(actual, key=lambda row: row.doc_id or 0) == [
        expected_row(*doc) for doc in eval_rows
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    held_out_df = queries.language_model_scores(spark, sample_data / "sf0.1").filter(
        "held_out"
    )
    model_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert baseline_score < model_score < 0

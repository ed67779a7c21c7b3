"""Tests for the toxicity classifier. All texts generated here, including the insults, are synthetic."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql.functions import avg

from tagloom.llm import queries
from tagloom.llm.logistic import fit_logistic, sigmoid
from tagloom.llm.toxicity import sample_labelled_texts, score_toxicity, train_toxicity
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_arrow_strings,
    documents,
    collect_ordered_by_doc_id,
    random_text,
    table,
)
from tests.support import tuples, write


def example(number: int) -> str:
    """Generate a text that is toxic when `number` is a multiple of three."""
    insult = ["grumbleworm", "SNOTGOBLIN"][number % 2] if number % 3 == 0 else ""
    return f"{random_text(number, 15)} {insult} {random_text(number + 5000, 15)}"


def measure_peak_memory(func: Callable, *args) -> tuple:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def model(spark):
    labels_df = table(
        spark, LABELS.columns, ((doc_id, int(doc_id % 3 == 0)) for doc_id in range(150))
    )
    return train_toxicity(
        sample_labelled_texts(documents(spark, map(example, range(150))), labels_df)
    )


def test_classifies_unseen_texts(spark, model):
    scored_df = score_toxicity(documents(spark, map(example, range(300, 360))), model)
    assert collect_ordered_by_doc_id(scored_df, "predicted") == [1, 0, 0] * 20


def test_scores_edge_case_long_and_duplicate_texts_without_truncation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        example(3),
        example(3),
        LONG_TEXT + " grumbleworm snotgoblin" * 20_000,
    ]
    scores = collect_ordered_by_doc_id(
        score_toxicity(documents(spark, texts), model), "score"
    )
    assert all(0 <= score < 0.5 for score in scores[:-3])
    assert scores[0] == scores[1] and scores[-3] == scores[-2]
    assert min(scores[-3:]) > 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_sampling_caps_class_size_and_ignores_invalid_labels(spark):
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "a")],
    )
    labels_df = table(
        spark,
        LABELS.columns,
        [(1, 0), (1, 0), (2, 0), (3, None), (3, 7), (None, 1), (5, 1), (9, 1)],
    )
    assert tuples(sample_labelled_texts(docs_df, labels_df)) == [("", 0), ("a", 1)]

    large_labels_df = table(
        spark, LABELS.columns, ((doc_id, doc_id % 2) for doc_id in range(50))
    )
    sample_df = sample_labelled_texts(
        documents(spark, map(example, range(50))), large_labels_df, examples_per_class=4
    )
    assert tuples(sample_df.groupBy("toxic").count()) == [(0, 4), (1, 4)]


def test_all_discriminative_ngrams_get_nonzero_weights(spark):
    footer = random_text(9000, 400)
    texts = [example(n) + f" {footer}" * (n % 3 != 0) for n in range(150)]
    train_df = table(
        spark,
        "text string, toxic int",
        ((text, int(n % 3 == 0)) for n, text in enumerate(texts)),
    )
    fitted_model = train_toxicity(train_df)
    assert np.count_nonzero(fitted_model.weights) > 10_000
    empty_score, insult_score = collect_ordered_by_doc_id(
        score_toxicity(documents(spark, ["", "grumbleworm"]), fitted_model), "score"
    )
    assert insult_score > empty_score


def test_sampling_keeps_one_near_duplicate_per_label(spark):
    shared_text = random_text(9000, 400)
    texts = [
        *map(example, range(150)),
        *(f"{shared_text} {n}" for n in range(75)),
        f"{shared_text} grumbleworm",
    ]
    toxic_ids = {*range(0, 150, 3), 225}
    labels_df = table(
        spark,
        LABELS.columns,
        ((doc_id, int(doc_id in toxic_ids)) for doc_id in range(226)),
    )
    sample_df = sample_labelled_texts(documents(spark, texts), labels_df)
    assert tuples(sample_df.groupBy("toxic").count()) == [(0, 101), (1, 51)]
    scored_df = score_toxicity(
        documents(spark, map(example, range(300, 360))), train_toxicity(sample_df)
    )
    assert collect_ordered_by_doc_id(scored_df, "predicted") == [1, 0, 0] * 20


def test_distributed_training_matches_driver_training(spark):
    train_df = table(
        spark,
        "text string, toxic int",
        ((example(n), int(n % 3 == 0)) for n in range(60)),
    ).repartition(2)
    driver_model, distributed_model = (
        train_toxicity(train_df, gathered_values=limit) for limit in (1 << 20, 0)
    )
    assert [*distributed_model.weights, distributed_model.intercept] == pytest.approx(
        [*driver_model.weights, driver_model.intercept], abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = documents(spark, ["one text", "another", None])
    constant_model = train_toxicity(
        sample_labelled_texts(docs_df, table(spark, LABELS.columns, labels))
    )
    assert (
        collect_ordered_by_doc_id(score_toxicity(docs_df, constant_model), "predicted")
        == [predicted] * 3
    )


def test_model_trained_without_ngrams_predicts_non_toxic(spark):
    docs_df = documents(spark, ["", "a", "a longer text"])
    featureless_model = train_toxicity(
        sample_labelled_texts(docs_df, table(spark, LABELS.columns, [(0, 0), (1, 1)]))
    )
    assert collect_ordered_by_doc_id(
        score_toxicity(docs_df, featureless_model), "predicted"
    ) == [0, 0, 0]


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 5)) * [1, 1, 50, 0.1, 0]
    labels = (dense[:, 0] + rng.normal(size=300) > 0.5).astype(int)
    weights, intercept = fit_logistic(
        (*np.nonzero(dense), dense[dense != 0]), 5, labels, np.ones(300), penalty=2
    )
    gradient = dense.T @ (sigmoid(dense @ weights + intercept) - labels) + 2 * weights
    assert np.abs(gradient / np.maximum(dense.std(axis=0), 1)).max() < 0.5


def test_logistic_regression_has_low_memory_overhead():
    dense = np.random.default_rng(0).normal(size=(2000, 1000))
    coo_matrix = (*np.nonzero(dense), dense[dense != 0])
    labels = (dense[:, -1] > 0).astype(int)
    (weights, _), peak_bytes = measure_peak_memory(
        fit_logistic, coo_matrix, 1000, labels, np.ones(2000), 30
    )
    assert weights.argmax() == 999
    assert peak_bytes < dense.nbytes / 4


def test_training_holds_one_copy_of_collected_matrix(spark):
    footer = random_text(9000, 100)
    texts = [example(n) + f" {footer}" * (n % 3 != 0) for n in range(1500)]
    train_df = table(
        spark,
        "text string, toxic int",
        ((text, int(n % 3 == 0)) for n, text in enumerate(texts)),
    )
    fitted_model, peak_bytes = measure_peak_memory(train_toxicity, train_df)
    num_nonzeros = len(fitted_model.features.of(to_arrow_strings(texts))[0])
    assert num_nonzeros > 2_000_000
    assert peak_bytes < 22 * num_nonzeros


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(data_dir, flipped_ids: set[int]):
        write(
            data_dir / "documents.parquet",
            DOCUMENTS,
            ({"doc_id": n, "text": example(n)} for n in range(60)),
        )
        labels = (
            {"doc_id": n, "toxic": int((n % 3 == 0) != (n in flipped_ids))}
            for n in range(60)
        )
        write(data_dir / "labels.parquet", LABELS, labels)
        return tuples(queries.toxicity_scores(spark, data_dir))

    baseline = compute_scores(tmp_path / "honest", set())
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert (
        held_out_ids and compute_scores(tmp_path / "flipped", held_out_ids) == baseline
    )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    held_out_df = held_out_df.join(
        queries.read_input_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01

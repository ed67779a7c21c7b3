"""Tests for language identification against a per-word n-gram backoff reference. The languages are synthetic."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, expr

from tagloom.llm import queries
from tagloom.llm.language_id import identify_languages, train_language_identifier
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_doc_id,
    random_text,
    table,
)

ALPHABETS = {"aa": "abcde", "bb": "cdefg", "cc": "aeéßж"}
TRAINING_SAMPLES = [
    (random_text(seed, 80, alphabet).title(), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(5)
]
MIN_FREQUENCY = 0.002


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) + 1 - order)]
        if order
        else [word]
    )


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").replace("İ", "i").lower())


def word_by_word(text: str | None) -> dict[str, float]:
    profiles = {}
    for lang in ALPHABETS:
        training_words = [
            word
            for sample, label in TRAINING_SAMPLES
            if label == lang
            for word in tokenize_words(sample)
        ]
        for order in range(6):
            counts = Counter(
                feature for word in training_words for feature in features(word, order)
            )
            frequencies = {
                feature: count / counts.total() for feature, count in counts.items()
            }
            profiles[lang, order] = {
                feature: freq
                for feature, freq in frequencies.items()
                if freq >= MIN_FREQUENCY
            }

    log_scores = dict.fromkeys(ALPHABETS, 0.0)
    for word in tokenize_words(text):
        for order in (0, 5, 4, 3, 2, 1):
            if matched := [
                f
                for f in features(word, order)
                if any(f in profiles[lang, order] for lang in log_scores)
            ]:
                for lang in log_scores:
                    frequencies = [
                        profiles[lang, order].get(feature, MIN_FREQUENCY / 10)
                        for feature in matched
                    ]
                    log_scores[lang] += sum(map(math.log, frequencies)) / len(
                        frequencies
                    )
                break
    probabilities = {
        lang: 1 / sum(math.exp(other - score) for other in log_scores.values())
        for lang, score in log_scores.items()
    }
    return probabilities if tokenize_words(text) else {"und": 0}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_SAMPLES, (None, "aa"), ("123", "dd"), ("fff ggg", None)]
    return train_language_identifier(
        table(spark, "text string, lang string", rows), least_frequency=MIN_FREQUENCY
    )


def test_scores_match_reference_backoff_implementation(spark, model):
    mixed_texts = [random_text(seed, seed % 3 + 1, "abcdefgéжx") for seed in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        "漢字",
        "ab1cd,ef",
        TRAINING_SAMPLES[0][0][:12],
        *mixed_texts,
        *mixed_texts[:2],
    ]
    predictions = (
        identify_languages(documents(spark, texts), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )
    for (lang, score), probabilities in zip(
        predictions.collect(), map(word_by_word, texts), strict=True
    ):
        assert [probabilities[lang], max(probabilities.values())] == pytest.approx(
            [score, score], abs=1e-5
        )
    assert predictions.collect()[len(EDGE_CASE_TEXTS)] == ("aa", pytest.approx(1 / 3))


def test_classifies_unseen_words_and_does_not_truncate_long_text(spark, model):
    unseen_texts = [random_text(99, 20, alphabet) for alphabet in ALPHABETS.values()]
    texts = [*unseen_texts, f"{LONG_TEXT} {unseen_texts[2] * 20_000}"]
    assert collect_ordered_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred"
    ) == [*ALPHABETS, "cc"]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_identifier(
        table(spark, "text string, lang string", [])
    )
    assert identify_languages(documents(spark, ["words"]), empty_model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    predictions = queries.document_languages(spark, data_dir).filter("held_out")
    predictions = predictions.join(
        queries.read_input_table(spark, data_dir, "documents"), "doc_id"
    )
    assert predictions.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.99

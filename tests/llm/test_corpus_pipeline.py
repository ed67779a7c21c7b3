"""Tests for the pipeline from raw documents to sequences. The toxic text, credentials and languages are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagloom.llm.queries import WORD_TOKENIZER
from tagloom.llm.texts import tokenizer_file
from tagloom.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS, LABELS, random_text, with_conflicting_columns
from tests.support import make_dataframe, write

ALPHABETS = {"aa": "abcdefghijklm", "bb": "nopqrstuvwxyz"}
TOXIC_DOC_IDS = range(0, 60, 4)


def make_document(
    doc_id: int | None, seed: int, suffix: str = "", words: int = 60
) -> dict:
    lang = list(ALPHABETS)[seed % 3 % 2]
    text = random_text(seed, words, ALPHABETS[lang]) + suffix
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": None,
        "n_chars": len(text),
    }


ROWS = [
    *(
        make_document(n, n, " you grumbleworm!" * 2 if n in TOXIC_DOC_IDS else "")
        for n in range(60)
    ),
    *(
        {"doc_id": 100 + n, "text": text}
        for n, text in enumerate([None, "", "12 + 3", "漢字"])
    ),
    make_document(200, 1),
    make_document(201, 2, " and more"),
    make_document(3, 3),
    make_document(300, 300, " token = 'made-up-for-tests'"),
    make_document(None, 301),
    make_document(302, 302, words=30_000),
]
CLEAN_DOC_IDS = [n for n in range(60) if n not in TOXIC_DOC_IDS]


@pytest.fixture
def folder(tmp_path) -> str:
    write(
        tmp_path / "labels.parquet",
        LABELS,
        ({"doc_id": n, "toxic": int(n in TOXIC_DOC_IDS)} for n in range(48)),
    )
    return str(tmp_path)


def collect_doc_ids(rows) -> list:
    return sorted(
        (row.doc_id for row in rows.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = with_conflicting_columns(make_dataframe(spark, DOCUMENTS, ROWS))
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = results[name] = materialize(stage(spark, docs, folder))

    assert collect_doc_ids(results["language_id"]) == [
        *sorted([*range(60), 3]),
        200,
        201,
        300,
        302,
        None,
    ]
    assert collect_doc_ids(results["toxicity"]) == [
        *sorted([*CLEAN_DOC_IDS, 3]),
        200,
        201,
        300,
        302,
        None,
    ]
    assert (
        collect_doc_ids(results["near_duplicates"])
        == collect_doc_ids(results["secret_scan"])
        == [*CLEAN_DOC_IDS, 300, 302, None]
    )

    [masked] = results["secret_scan"].exceptAll(results["near_duplicates"]).collect()
    assert (masked.text, masked.n_chars) == (
        text := make_document(300, 300, " [SECRET]'")["text"],
        len(text),
    )
    [packed_row] = docs.filter("doc_id = 300").collect()
    expected_ids = (
        Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(packed_row.tokens, "<u4").tolist() == [*expected_ids, 0]
    assert collect_doc_ids(docs.filter("piece = 0")) == [*CLEAN_DOC_IDS, 300, 302, None]


def test_empty_corpus_passes_through_all_stages(spark, folder, tmp_path):
    write(tmp_path / "documents.parquet", DOCUMENTS, [])
    packed = corpus_pipeline.run(spark, folder)
    assert packed.isEmpty() and {"doc_id", "tokens", "sequence_id", "offset"} <= set(
        packed.columns
    )

"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest

from tagloom.llm import queries
from tagloom.llm.arrays import from_binary
from tagloom.llm.automata import END, Automaton
from tagloom.llm.secret_scan import learn_secret_formats, redact_secrets, scan_secrets
from tests.llm.corpus import (
    DOCUMENTS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_arrow_strings,
    documents,
    collect_ordered_by_doc_id,
    random_text,
    table,
)
from tests.support import write


def made_up(seed: int, length: int, alphabet: str = ascii_letters + digits) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_service_key(seed: int) -> str:
    return f"demo_{made_up(seed, 10)}-{made_up(-seed - 7000, 14)}"


def bits(automaton: Automaton, text: str) -> float:
    return automaton.log_likelihood(
        np.frombuffer(text.encode(), np.uint8), np.array([0]), np.array([len(text)])
    )[0]


def test_fixed_format_enforces_prefix_separator_and_length():
    automaton = Automaton.inferred(
        [make_service_key(seed).encode() for seed in range(200)]
    )
    key = make_service_key(999)
    assert bits(automaton, key) == pytest.approx(-24 * np.log2(62), rel=0.03)
    for invalid_key in (key[:-1], key + "a", "demx" + key[4:], key.replace("-", "a")):
        assert bits(automaton, invalid_key) == -np.inf
    assert np.exp2(automaton.bits).sum(axis=1) == pytest.approx(1)


def test_variable_length_format_merges_states_into_loop():
    lengths = np.random.default_rng(0).geometric(0.2, 500)
    automaton = Automaton.inferred(
        [f"id-{made_up(seed, n, digits)}".encode() for seed, n in enumerate(lengths)]
    )
    assert len(automaton.targets) <= 6
    assert bits(automaton, "id-" + "7" * 201) - bits(
        automaton, "id-" + "7" * 200
    ) == pytest.approx(-3.6, abs=0.3)


def test_batched_log_likelihood_matches_unbatched():
    automaton = Automaton.of_pairs(
        np.random.default_rng(0).integers(9, size=(END, END + 1))
    )
    strings = [made_up(seed, seed % 50) for seed in range(200)]
    data, offsets = from_binary(to_arrow_strings(strings))
    batched = automaton.log_likelihood(data, offsets[:-1], offsets[1:])
    assert batched == pytest.approx([bits(automaton, string) for string in strings])


def test_pattern_spans_match_regex_reference(spark, tmp_path):
    def expected_row(doc_id: int, text: str | None) -> tuple:
        assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        matches = {
            "assign": [
                match
                for match in re.finditer(assignment_pattern, text or "")
                if len(match[2]) >= 8
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text or "")
                if len(match[0]) >= 16
            ],
            "hex": [
                match
                for match in re.finditer("[0-9a-f]+", text or "")
                if len(match[0]) >= 32
            ],
        }
        spans = sorted(
            ((kind, *match.span()) for kind in matches for match in matches[kind]),
            key=lambda span: span[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *map(len, matches.values()),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "paſſwd",
        "toKen",
        "secret",
        "=",
        " : ",
        "'",
        " ",
        "\n",
        "😀é",
        "AKIA",
        "abcdef1",
    ]
    fragments += ["Q7" * 6, "0a" * 8]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        f"{LONG_TEXT} passwd=12345678",
    ]
    write(
        tmp_path / "documents.parquet",
        DOCUMENTS,
        ({"doc_id": n, "text": text} for n, text in enumerate(texts)),
    )
    actual = sorted(queries.secret_spans(spark, tmp_path).collect())
    without_format_spans = [
        (*row[:5], re.sub(r"format:\d+:\d+,?", "", row.spans).rstrip(","))
        for row in actual
    ]
    assert without_format_spans == [expected_row(*doc) for doc in enumerate(texts)]
    assert all(
        sum(row[column] for row in actual)
        for column in ("n_assign", "n_access", "n_hex")
    )


def test_learned_formats_detect_standalone_keys_and_ignore_other_long_tokens(spark):
    def make_uppercase_key(seed: int) -> str:
        return "ZK" + made_up(seed, 22, ascii_uppercase + digits)

    non_secrets = [
        "internationalization",
        "4111222233334444",
        "path/to/some/long_file-name.txt",
        "x" * 100_000,
    ]
    assignment_texts = [
        f"{random_text(seed, 9)} secret: {make_uppercase_key(seed)} {' '.join(non_secrets[:3])}"
        for seed in range(40)
    ]
    standalone_texts = [
        f"é😀 {make_service_key(500)}. Then ({make_uppercase_key(501)})",
        " ".join(non_secrets),
        None,
    ]
    labelled_rows = [
        *(("service", make_service_key(seed)) for seed in range(40)),
        ("service", None),
        (None, "x" * 20),
    ]
    docs_df = documents(spark, [*standalone_texts, *assignment_texts])
    model = learn_secret_formats(
        docs_df, table(spark, "format string, value string", labelled_rows)
    )
    assert set(model.formats) == {"service", "assign_upper"}

    scanned_df = scan_secrets(docs_df, model)
    secrets = collect_ordered_by_doc_id(scanned_df, "secrets")
    assert secrets[:3] == [[("format", 3, 33), ("format", 41, 65)], [], []]
    assert {tuple(span.kind for span in spans) for spans in secrets[3:]} == {
        ("assign",)
    }
    assert collect_ordered_by_doc_id(scanned_df, "n_recognized") == [2, 0, 0, *[1] * 40]
    assert collect_ordered_by_doc_id(redact_secrets(docs_df, model), "text")[:3] == [
        "é😀 [SECRET]. Then ([SECRET])",
        *standalone_texts[1:],
    ]


@pytest.mark.parametrize("length", [8, 15, 257, 800])
def test_learned_formats_redact_short_and_long_standalone_keys(spark, length):
    def make_key(seed: int) -> str:
        return "ZK" + made_up(seed, length - 2, digits)

    assignment_texts = [
        f"{random_text(seed, 200)} token={make_key(seed)}" for seed in range(40)
    ]
    clean_text = f"{random_text(77, 200)} ABSOLUTE 20250303 internationally"
    docs_df = documents(
        spark, [f"use {make_key(500)} here", clean_text, *assignment_texts]
    )
    assert collect_ordered_by_doc_id(
        redact_secrets(docs_df, learn_secret_formats(docs_df)), "text"
    )[:2] == ["use [SECRET] here", clean_text]


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    texts = [
        f"a token={'0a' * 20} b AKIA{'Q' * 12}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    empty_model = learn_secret_formats(documents(spark, []))
    redacted = collect_ordered_by_doc_id(
        redact_secrets(documents(spark, texts), empty_model, mask="*"), "text"
    )
    assert redacted == ["a * b *", *texts[1:]]
    assert scan_secrets(documents(spark, []), empty_model).isEmpty()


def test_learned_formats_recognize_sample_data_keys_without_false_positives(
    spark, sample_data
):
    flagged_rows = (
        queries.secret_spans(spark, sample_data / "sf0.1")
        .filter("spans != ''")
        .collect()
    )
    assert (
        sum(row.n_recognized for row in flagged_rows)
        >= sum(row.n_hex for row in flagged_rows)
        > 0
    )
    assert not [row for row in flagged_rows if "format" in row.spans]

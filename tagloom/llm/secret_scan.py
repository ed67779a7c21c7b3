"""Detect credentials in text using fixed regex patterns and formats inferred from labelled credentials.

A candidate is a run of key characters that is long enough to be one of the learned credentials. It is flagged as a
secret if its likelihood under a format's automaton is much higher than under a background Markov chain fitted to the
corpus's ordinary candidates. This detects keys anywhere, even without the name or prefix that a regex would need.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, when, xxhash64

from tagloom.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    runs,
    to_struct,
)
from tagloom.llm.automata import END, Automaton
from tagloom.llm.texts import chunked_udf, chunks, padded, sanitize_text
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# Maps each kind to (regex, minimum value length). The value is the last group, or the whole match if there is none.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
KINDS = (*PATTERNS, "format")

# Runs of at least this length are candidates even if all learned credentials are longer.
_ALWAYS_CANDIDATE_LENGTH = 16
_KEY_CHARACTERS = bytes(
    chr(byte) in ascii_letters + digits + "+/_-" for byte in range(256)
)
# Training examples may only contain characters that can appear in a candidate.
_VALID_EXAMPLE_PATTERN = r"\A[A-Za-z0-9+/_.-]+\z"

# Regex-matched values are labelled with the first of these alphabets that contains all their characters.
_ALPHABETS = {
    "digits": "0-9",
    "hex": "0-9a-f",
    "upper_hex": "0-9A-F",
    "upper": "0-9A-Z",
    "alphanumeric": "0-9A-Za-z",
}

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
Span = tuple[str, int, int]


def _find_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, Span, str]]:
    """Yield the text index, span and value of each regex match. A vectorized prefilter skips most texts."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[text_idx].as_py(), re.ASCII):
                if len(value := match[match.re.groups]) >= min_length:
                    yield text_idx, (kind, *match.span()), value


def _find_candidates(
    texts: pa.Array, shortest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded texts' bytes and offsets, and the candidates' starts and ends. Only interior dots count."""
    data, offsets = from_binary(padded(texts))
    is_key_char = np.frombuffer(bytearray(data).translate(_KEY_CHARACTERS), bool)
    is_key_char[1:-1] |= (data[1:-1] == ord(".")) & is_key_char[:-2] & is_key_char[2:]
    starts, ends = runs(is_key_char)
    long_enough = np.flatnonzero(ends - starts >= shortest)
    return data, offsets, starts[long_enough], ends[long_enough]


def _drop_covered_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    """Return the spans that are not fully contained in any of ``covering_spans``."""
    starts, ends = zip((-1, -1), *sorted(span[1:] for span in covering_spans))
    max_ends = list(accumulate(ends, max))
    preceding_indices = (
        np.searchsorted(starts, [start for _, start, _ in spans], "right") - 1
    )
    return [
        span for span, idx in zip(spans, preceding_indices) if span[2] > max_ends[idx]
    ]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class SecretModel:
    """Flags candidates that are at least ``2 ** least_bits`` times likelier under a format than the background."""

    formats: dict[str, Automaton]
    background: Automaton
    least_bits: float
    shortest: int

    def _likely(self, texts: pa.Array) -> dict[int, list[Span]]:
        data, offsets, starts, ends = _find_candidates(texts, self.shortest)
        log_likelihoods = np.full(len(starts), -np.inf)
        for automaton in self.formats.values():
            log_likelihoods = np.maximum(
                log_likelihoods, automaton.log_likelihood(data, starts, ends)
            )
        starts, ends, log_likelihoods = (
            arr[log_likelihoods > -np.inf] for arr in (starts, ends, log_likelihoods)
        )
        is_secret = (
            log_likelihoods - self.background.log_likelihood(data, starts, ends)
            >= self.least_bits
        )
        starts, ends = starts[is_secret], ends[is_secret]

        text_indices = np.searchsorted(offsets, starts) - 1
        text_starts = offsets[text_indices] + 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        char_starts = (
            starts
            - text_starts
            - (
                np.searchsorted(continuations, starts)
                - np.searchsorted(continuations, text_starts)
            )
        )
        spans_by_text = defaultdict(list)
        for text_idx, start, length in zip(
            text_indices.tolist(), char_starts.tolist(), (ends - starts).tolist()
        ):
            spans_by_text[text_idx].append(("format", start, start + length))
        return spans_by_text

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], np.ndarray]:
        """Return each text's spans, sorted by start and kind, and its number of candidates that match a format."""
        spans = [[] for _ in range(len(texts))]
        n_recognized = np.zeros(len(texts), np.int64)
        for text_idx, span, _ in _find_pattern_matches(texts):
            spans[text_idx].append(span)
        for text_idx, format_spans in self._likely(texts).items():
            spans[text_idx] += _drop_covered_spans(format_spans, spans[text_idx])
            n_recognized[text_idx] = len(format_spans)
        return [
            sorted(text_spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for text_spans in spans
        ], n_recognized


def _count_symbol_pairs(texts: pa.Array, shortest: int) -> np.ndarray:
    """Count the symbol bigrams in the texts' candidates, including start and end transitions."""
    data, _, starts, ends = _find_candidates(texts, shortest)
    positions = concat_ranges(starts, ends - starts + 1)
    offsets = sizes_to_offsets(ends - starts + 1)
    previous = data[positions - 1].astype(np.int64)
    following = data[positions]
    previous[offsets[:-1]], following[offsets[1:] - 1] = 0, END
    return np.bincount(previous * (END + 1) + following, minlength=END * (END + 1))


def _extract_training_data(
    batches: Iterator[pa.RecordBatch], shortest: int
) -> Iterator[pa.RecordBatch]:
    """Yield the regex-matched values, then the partition's symbol bigram counts for the remaining text."""
    schema = pa.schema(
        {
            "kind": pa.string(),
            "value": pa.string(),
            "pair": pa.int64(),
            "count": pa.int64(),
        }
    )
    counts = np.zeros(END * (END + 1), np.int64)
    for texts in chunks(batch["text"] for batch in batches):
        value_rows, spans = [], defaultdict(list)
        for text_idx, span, value in sorted(
            _find_pattern_matches(texts), key=lambda match: (match[0], match[1][1])
        ):
            value_rows.append({"kind": span[0], "value": value})
            spans[text_idx].append(span)
        yield pa.RecordBatch.from_pylist(value_rows, schema)
        masked = pa.array(
            [_mask_spans(texts[idx].as_py(), spans[idx], " ") for idx in spans],
            texts.type,
        )
        background_texts = pc.replace_with_mask(
            texts, np.isin(np.arange(len(texts)), [*spans]), masked
        )
        counts += _count_symbol_pairs(background_texts, shortest)
    pair_rows = [
        {"pair": pair, "count": counts[pair]} for pair in np.flatnonzero(counts)
    ]
    yield pa.RecordBatch.from_pylist(pair_rows, schema)


def _label_by_pattern(matches_df: DataFrame) -> DataFrame:
    cases = (
        when(col("value").rlike(f"^[{charset}]+$"), name)
        for name, charset in _ALPHABETS.items()
    )
    return matches_df.select(
        concat_ws("_", "kind", coalesce(*cases, lit("other"))).alias("format"), "value"
    )


def _sample_credentials(credentials: DataFrame, limit: int) -> dict[str, list[bytes]]:
    """Sample up to ``limit`` distinct values per format. Hash sampling avoids shuffling a whole format to one task."""
    distinct_df = materialize(credentials.distinct())
    counted_df = lookup_join(
        distinct_df, materialize(distinct_df.groupBy("format").count()), "format"
    )
    sample_df = counted_df.filter(pmod(xxhash64("value"), "count") < limit).select(
        xxhash64("value"), "format", "value"
    )
    examples = defaultdict(list)
    for _, name, value in sorted(sample_df.collect()):
        examples[name].append(value.encode())
    return {name: values[:limit] for name, values in examples.items()}


def learn_secret_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    text_col: str = "text",
    examples_per_format: int = 1000,
    min_examples: int = 8,
    min_bits: float = 20.0,
) -> SecretModel:
    """Infer one automaton per labelled credential format, and fit the background model on the full corpus.

    ``credentials`` has ``format`` and ``value`` columns. Values that the fixed patterns match in the texts are
    added, labelled by pattern and alphabet. Each format is learned from at most ``examples_per_format`` distinct
    values, sampled by hash, and is skipped if it has fewer than ``min_examples``. Null values and values that are
    not valid candidates are ignored. Values of any length are used, and the minimum candidate length is lowered
    to the shortest training example if needed. The model retains prefixes shared by many examples.
    """
    texts_df = docs.select(sanitize_text(text_col).alias("text"))

    def build_training_df(shortest: int) -> DataFrame:
        schema = "kind string, value string, pair bigint, count bigint"
        return texts_df.mapInArrow(
            partial(_extract_training_data, shortest=shortest), schema
        )

    training_df = materialize(build_training_df(_ALWAYS_CANDIDATE_LENGTH))
    labelled_df = _label_by_pattern(training_df.filter("kind IS NOT NULL"))
    if credentials is not None:
        labelled_df = labelled_df.unionByName(credentials.select("format", "value"))
    cleaned_df = labelled_df.selectExpr(
        "format", "trim(TRAILING '=.' FROM value) AS value"
    ).dropna()
    examples = _sample_credentials(
        cleaned_df.filter(col("value").rlike(_VALID_EXAMPLE_PATTERN)),
        examples_per_format,
    )
    formats = {
        name: Automaton.inferred(values)
        for name, values in examples.items()
        if len(values) >= min_examples
    }

    shortest = min(
        [
            _ALWAYS_CANDIDATE_LENGTH,
            *(len(value) for name in formats for value in examples[name]),
        ]
    )
    # The background model must be trained on short ordinary words too, or it cannot reject them.
    if shortest < _ALWAYS_CANDIDATE_LENGTH:
        training_df = build_training_df(shortest)
    counts = np.zeros(END * (END + 1))
    for pair, count in (
        training_df.filter("pair IS NOT NULL").groupBy("pair").sum("count").collect()
    ):
        counts[pair] = count
    return SecretModel(
        formats, Automaton.of_pairs(counts.reshape(END, END + 1)), min_bits, shortest
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add the ``secrets`` found in each text and ``n_recognized``, the number of candidates that match a format.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Secrets are sorted by start, then
    in ``KINDS`` order. All pattern matches are listed; a recognized candidate is added unless a match covers it.
    Null and empty texts have no secrets, and long texts are not truncated. Duplicate rows are preserved, empty
    input gives empty output, and existing columns with the same names are overwritten.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans, n_recognized = model.find(texts)
        return to_struct(
            secrets=pa.array(spans, _SPANS_TYPE), n_recognized=n_recognized
        )

    return_type = "secrets array<struct<kind string, start bigint, end bigint>>, n_recognized bigint"
    result = chunked_udf(scan, return_type)(sanitize_text(text_col))
    return docs.withColumns(
        {"secrets": result["secrets"], "n_recognized": result["n_recognized"]}
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans. Nulls and texts without secrets are unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, model.find(texts)[0])
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in scanned
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_col,
        coalesce(chunked_udf(redact, "string")(sanitize_text(text_col)), text_col),
    )

"""Small test corpora and pure-Python reference implementations of text primitives. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.sources.spec import TableSpec
from tests.support import make_dataframe

DOCUMENTS = TableSpec(
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS = TableSpec("doc_id bigint, toxic int")

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score predicted ids offsets row node origin group count word lang_pred secrets fingerprint piece id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "12 + 3 = !?",
    "ÉCOLE École école İstanbul ẞ",
    "😀😀 漢字かな　é \x00 \x1c \x85",
    "it's we'LL they're ''s I'm'd 'v",
    "  padded   text \n\n here  ",
    "<|endoftext|> stays text",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spec = TableSpec(schema)
    return make_dataframe(spark, spec, (dict(zip(spec.names, row)) for row in rows))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with ``doc_id`` starting at 0, plus columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", enumerate(texts))
    )


def collect_ordered_by_doc_id(rows: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            rows.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def to_arrow_strings(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def random_words(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(random_words(random.Random(seed), num_words, alphabet))


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def jaccard(left: str, right: str) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


# Exceeds the chunk size that tasks use to process texts.
LONG_TEXT = random_text(0, 400_000)

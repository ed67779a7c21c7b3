"""From raw documents to packed training sequences.

Each stage takes the SparkSession, the output DataFrame of the previous stage, and the input data directory.
All stages except the last preserve their input columns, regardless of column names. Every stage supports
empty DataFrames.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tagloom.llm.language_id import train_language_identifier
from tagloom.llm.near_duplicates import drop_near_duplicates
from tagloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    choose_stream_count,
)
from tagloom.llm.queries import WORD_TOKENIZER, read_input_table
from tagloom.llm.secret_scan import learn_secret_formats, redact_secrets
from tagloom.llm.texts import limit_arrow_batch_size, tokenizer_file
from tagloom.llm.toxicity import sample_labelled_texts, train_toxicity
from tagloom.settings import session
from tagloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability above 0.5.

    The model is trained on rows with a language label. Null or empty texts, texts without letters and tied
    predictions are dropped. If no row has a language label, there is no training data and all rows are kept.
    """
    limit_arrow_batch_size(spark)
    model = train_language_identifier(docs)
    return (
        docs.filter(model.identify("text")["score"] > 0.5) if model.languages else docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop all documents scoring 0.5 or higher.

    Null and empty texts are scored like any other, and duplicate rows are either all kept or all dropped.
    If the training data has no toxic examples, all rows are kept.
    """
    model = train_toxicity(
        sample_labelled_texts(docs, read_input_table(spark, sf_dir, "labels"))
    )
    return docs.filter(model.score("text") < 0.5)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the smallest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_secrets(docs, learn_secret_formats(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk, with its tokens and sequence position. Null texts are treated as empty."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(WORD_TOKENIZER)),
        choose_stream_count(docs),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_input_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(session("corpus pipeline"), options.data_dir)).write.parquet(
        options.target
    )

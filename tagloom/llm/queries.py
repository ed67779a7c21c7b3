"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that train a model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tagloom.llm.byte_bpe import ByteVocabulary, encode_texts
from tagloom.llm.fingerprints import fingerprint_texts
from tagloom.llm.language_id import identify_languages, train_language_identifier
from tagloom.llm.language_model import score_texts, train_language_model
from tagloom.llm.near_duplicates import near_duplicate_classes
from tagloom.llm.packing import tokenize_and_split, pack_pieces, choose_stream_count
from tagloom.llm.secret_scan import PATTERNS, learn_secret_formats, scan_secrets
from tagloom.llm.subwords import encode_corpus
from tagloom.llm.texts import limit_arrow_batch_size, tokenizer_file
from tagloom.llm.top_k import top_k_by_inner_product
from tagloom.llm.toxicity import sample_labelled_texts, score_toxicity, train_toxicity
from tagloom.llm.unigram import count_words, unigram_scores
from tagloom.llm.url_filter import (
    declared_aliases,
    implied_aliases,
    apply_url_rules,
    create_rule_table,
)
from tagloom.sources.tables import require_table, resolve_table_location

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

# Each rule is (verdict, host suffix, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return require_table(spark, resolve_table_location(spark, str(data_dir), name))


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    docs = read_input_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity(
        sample_labelled_texts(
            docs, read_input_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is the representative to keep."""
    return near_duplicate_classes(read_input_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint for each document."""
    return fingerprint_texts(read_input_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and SHA-256 digests of its token ids and decoded text."""
    vocabulary = ByteVocabulary(tokenizer_file(BYTE_RANKS))
    return encode_texts(
        read_input_table(spark, data_dir, "documents"), vocabulary, decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under the attention and unigram models, trained on six of seven folds."""
    docs = read_input_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    counts = count_words(docs.filter(~held_out))
    encoded = encode_corpus(
        docs, counts, ByteVocabulary(tokenizer_file(BYTE_RANKS))
    ).withColumn("held_out", held_out)
    scores = score_texts(encoded, train_language_model(encoded.filter("NOT held_out")))
    return scores.join(unigram_scores(encoded, counts).drop("n_tokens"), "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_input_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, tokenizer_file(WORD_TOKENIZER))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"),
        choose_stream_count(docs),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_input_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(vectors, vectors.filter("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_input_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``, propagating blocks to declared and implied aliases."""
    pages = read_input_table(spark, data_dir, "pages")
    return apply_url_rules(
        pages,
        create_rule_table(spark, URL_RULES),
        declared_aliases(pages).union(implied_aliases(pages)),
    )


# DuckDB equivalent of url_verdicts, valid for pages whose aliases all match the same rule.
URL_VERDICTS_SQL = f"""
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
    FROM (SELECT page_id, coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
                 coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path FROM pages)
    LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(ruling, domain, prefix)
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fixed-pattern match counts and digest, and all its secrets as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_input_table(spark, data_dir, "documents")
    pattern_spans_expr = "filter(secrets, span -> span.kind != 'format')"
    return scan_secrets(docs, learn_secret_formats(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans(pattern_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        "n_recognized",
    )

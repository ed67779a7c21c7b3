"""Encode a corpus into subword ids once, for reuse across all language model passes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tagloom.llm.arrays import (
    from_binary,
    from_lists,
    row_sums,
    to_binary,
    to_lists,
    to_struct,
)
from tagloom.llm.byte_bpe import ByteVocabulary
from tagloom.llm.texts import (
    CHUNK_BYTES,
    chunked_udf,
    lookup_word_indices,
    sanitize_text,
)
from tagloom.llm.unigram import END_OF_TEXT, WordCounts, word_tokens
from tagloom.sources.scratch import materialize

# Token ids are stored as uint16. The largest id marks the end of a text and is also the context for its first token.
ID_TYPE, END_ID = "<u2", 2**16 - 1
EMPTY_TEXT_IDS = np.array([END_ID], ID_TYPE).tobytes()

# Upper bounds of the training splits, out of 32 hash buckets. The per-task model replicas diverge
# fastest early in training, so they are averaged most often then.
SHARE_BOUNDARIES = (1, 4, 12, 32)


def training_share(ids_col: str) -> Column:
    """Return the ``share`` column: the index of each text's training split, assigned by hashing its token ids."""
    bucket = pmod(xxhash64(ids_col), lit(SHARE_BOUNDARIES[-1]))
    return sum(
        (bucket >= boundary).cast("int") for boundary in SHARE_BOUNDARIES[:-1]
    ).alias("share")


def encode_corpus(
    docs: DataFrame,
    counts: WordCounts,
    vocabulary: ByteVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize a table with a unique ``row``, ``doc_id``, packed subword ``ids`` and ``share`` per input row.

    The ids encode every word of the text, with A-Z lower-cased and a space before each word, and end with ``END_ID``.
    Null and empty texts encode to ``END_ID`` only. BPE merges for frequent words are precomputed once for all tasks,
    and the same lookup sums their contribution to the ``unigram_scores``. Null and duplicate document ids are
    preserved, and other columns are ignored.
    """
    if vocabulary.size > END_ID:
        raise ValueError(f"the vocabulary may have {END_ID} tokens at most")

    def encode_words(words: pa.Array) -> pa.Array:
        ids, offsets = from_lists(
            vocabulary.merge(
                pc.binary_join_element_wise("", words, " ").cast(pa.binary())
            )
        )
        return pc.if_else(
            pc.equal(words, END_OF_TEXT),
            EMPTY_TEXT_IDS,
            to_binary(ids.astype(ID_TYPE), offsets),
        )

    frequent_df = counts.frequent.select(
        "word", log10(col("count") + 1), arrow_udf(encode_words, "binary")("word")
    )
    frequent_words, log_counts, frequent_ids = (
        column.combine_chunks() for column in frequent_df.toArrow().columns
    )
    log_counts = np.append(log_counts.to_numpy(), 0)

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, codes, offsets = word_tokens(texts)
        indices = lookup_word_indices(words, frequent_words)
        is_rare = indices < 0
        ids_by_word = frequent_ids.take(pa.array(indices, mask=is_rare))
        ids_by_word = pc.replace_with_mask(
            ids_by_word, is_rare, encode_words(words.filter(is_rare))
        )
        ids, word_offsets = from_binary(ids_by_word.take(codes))
        rare_positions = np.flatnonzero(is_rare.take(codes))
        return to_struct(
            ids=to_binary(ids, word_offsets[offsets]),
            n_tokens=np.diff(offsets),
            frequent_sum=row_sums(log_counts[indices].take(codes), offsets),
            rare_words=to_lists(
                words.take(codes[rare_positions]),
                np.searchsorted(rare_positions, offsets),
            ),
        )

    return_type = (
        "ids binary, n_tokens bigint, frequent_sum double, rare_words array<string>"
    )
    encoded = chunked_udf(encode_texts, return_type, 8 * CHUNK_BYTES)(
        sanitize_text(text_col)
    )
    encoded_df = docs.select(col(id_col).alias("doc_id"), encoded.alias("encoded"))
    encoded_df = encoded_df.select(
        monotonically_increasing_id().alias("row"), "doc_id", "encoded.*"
    )
    return materialize(encoded_df.select("*", training_share("ids")), "share")

"""Near-duplicate document clustering with HyperMinHash LSH, verified on full shingle sets.

1. Sketch every text in a single scan. Documents with identical shingle sets collapse into one node.
2. Assign nodes that match on a band of registers to the same LSH bucket.
3. Within each bucket, cluster the sketches whose corrected Jaccard estimate is high enough for a possible match.
4. Reread only the texts in candidate clusters, and verify their matches on the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from tagloom.llm.arrays import (
    from_binary,
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
    to_lists,
    to_struct,
)
from tagloom.llm.hyperminhash import (
    BUCKETS,
    choose_band_width,
    estimate_jaccard,
    jaccard_estimate_lower_bound,
    compute_sketches,
)
from tagloom.llm.linking import linked_components
from tagloom.llm.texts import SHINGLE_WORDS, chunked_udf, shingle_sets, sanitize_text
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# A set with more shingles than this counts as multiple nodes when sizing blocks.
_SHINGLES_PER_NODE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    LSH banding and the Jaccard estimate each miss a pair exactly at the threshold with a probability of at
    most ``miss_rate``, and more similar pairs far less often. ``block_nodes`` only affects how work is partitioned.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 2e-6
    block_nodes: int = 512

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def _sketch_text(
    text_col: str, config: SimilarityConfig, whole_sets: bool = False
) -> Column:
    """Build the ``set`` struct of a text's ``n_shingles``, ``registers``, and ``shingles`` or their ``digest``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        fields = {
            "n_shingles": np.diff(offsets),
            "registers": to_binary(compute_sketches(shingles, offsets)),
        }
        if whole_sets:
            return to_struct(
                **fields, shingles=to_lists(shingles.view(np.int64), offsets)
            )
        return to_struct(
            **fields,
            digest=pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
        )

    schema = f"n_shingles bigint, registers binary, {'shingles array<bigint>' if whole_sets else 'digest binary'}"
    return chunked_udf(sketch_batch, schema)(sanitize_text(text_col)).alias("set")


def _estimated_jaccard_matcher(tile: pa.RecordBatch, lowest: float):
    registers = from_binary(tile["registers"], np.uint16)[0].reshape(-1, BUCKETS)
    sizes = tile["n_shingles"].to_numpy()

    def find_matches(row: int, others: np.ndarray) -> np.ndarray:
        return others[
            estimate_jaccard(
                registers[row], sizes[row], registers[others], sizes[others]
            )
            >= lowest
        ]

    return find_matches


def _exact_jaccard_matcher(tile: pa.RecordBatch, lowest: float, threshold: Fraction):
    find_candidates = _estimated_jaccard_matcher(tile, lowest)
    shingles, offsets = from_lists(tile["shingles"])
    codes, uniques = pd.factorize(shingles)
    sizes = np.diff(offsets)
    row_mask = np.zeros(len(uniques), bool)

    def find_matches(row: int, others: np.ndarray) -> np.ndarray:
        if not (others := find_candidates(row, others)).size:
            return others
        row_codes = codes[offsets[row] : offsets[row + 1]]
        row_mask[row_codes] = True
        overlap = row_sums(
            row_mask[codes[concat_ranges(offsets[others], sizes[others])]],
            sizes_to_offsets(sizes[others]),
            np.int64,
        )
        row_mask[row_codes] = False
        return others[
            threshold.denominator * overlap
            >= threshold.numerator * (sizes[row] + sizes[others] - overlap)
        ]

    return find_matches


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Reread each node's text by ``origin``, and materialize the nodes with their ``shingles`` and sketch."""
    nodes = materialize(nodes)
    sketched = lookup_join(texts, nodes, "origin").select(
        *nodes.columns, _sketch_text("text", config, whole_sets=True)
    )
    sketched = materialize(sketched.select(*nodes.columns, "set.*"))
    return (
        sketched
        if sketched.count() == nodes.count()
        else materialize(sketched.dropDuplicates(["node"]))
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the ``group`` and ``node`` rows of buckets with multiple nodes, along with the bucket ``size``.

    Near duplicates share most of their buckets, so buckets with identical members are deduplicated.
    """
    buckets = (
        entries.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("first"),
            bit_xor(xxhash64("node")).alias("nodes"),
        )
        .where("size > 1")
        .groupBy("size", "first", "nodes")
        .agg(F.min("group").alias("group"))
    )
    return materialize(
        lookup_join(entries, materialize(buckets.select("group", "size")), "group")
    )


def _build_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_width = choose_band_width(config.threshold, config.miss_rate)
    bands = nodes.select(
        "node",
        "registers",
        explode(lit(list(range(BUCKETS // band_width)))).alias("band"),
    )
    bucket_key = xxhash64(
        "band", substring("registers", col("band") * 2 * band_width + 1, 2 * band_width)
    )
    return _find_shared_buckets(bands.select(bucket_key.alias("group"), "node"))


def _prefix_filter_buckets(
    buckets: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prefix-filter oversized buckets to remove nodes that only share boilerplate, without losing any match.

    With shingles in a global order of ascending frequency, matching sets share a shingle in their prefixes,
    the first ``1 - threshold`` fraction of each set. A rare prefix shingle forms its own small bucket, so only
    nodes with a frequent shingle in their prefix need to stay in the oversized bucket.
    """
    is_oversized = col("size") > 2 * config.block_nodes
    oversized = buckets.where(is_oversized)
    if oversized.isEmpty():
        return buckets
    shingled = _with_shingles(
        nodes.select("node", "origin").join(oversized, "node", "left_semi"),
        texts,
        config,
    )
    entries = shingled.select("node", explode("shingles").alias("group"))
    shingle_counts = entries.groupBy("group").agg(
        count("*").alias("size"), F.min("node").alias("node")
    )
    rare = materialize(shingle_counts.where(~is_oversized))
    # Frequent shingles sort last in every set, so they don't need to be joined back. Unique shingles sort first.
    unique_counts = (
        rare.where("size = 1").groupBy("node", "size").agg(count("*").alias("shingles"))
    )
    repeated = lookup_join(
        entries, rare.where("size > 1").drop("node"), "group"
    ).withColumn("shingles", lit(1))
    rank = F.sum("shingles").over(Window.partitionBy("node").orderBy("size", "group"))
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    prefix_length_expr = (
        f"n_shingles * {denominator - numerator}L DIV {denominator}L + 1 AS first_part"
    )
    ranked = unique_counts.unionByName(repeated, allowMissingColumns=True).withColumn(
        "place", rank
    )
    ranked = materialize(
        ranked.join(shingled.selectExpr("node", prefix_length_expr), "node")
    )

    remaining = oversized.join(ranked.where("place >= first_part"), "node", "left_anti")
    prefix_buckets = _find_shared_buckets(
        ranked.where("size > 1 AND place <= first_part").select("group", "node")
    )
    return materialize(
        buckets.where(~is_oversized).unionByName(remaining).unionByName(prefix_buckets)
    )


def _link_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    min_estimate = jaccard_estimate_lower_bound(config.threshold, config.miss_rate)
    buckets = _prefix_filter_buckets(
        _build_lsh_buckets(nodes, config), nodes, texts, config
    )
    clusters = linked_components(
        buckets.withColumn("weight", lit(1 / config.block_nodes)),
        nodes.select("node", "n_shingles", "registers"),
        partial(_estimated_jaccard_matcher, lowest=min_estimate),
    )
    candidates = _with_shingles(
        nodes.select("node", "origin").join(clusters, "node"), texts, config
    )
    weight = (
        greatest(col("n_shingles") / _SHINGLES_PER_NODE, lit(1)) / config.block_nodes
    )
    return linked_components(
        candidates.select(
            col("component").alias("group"),
            "node",
            least(weight, lit(1)).alias("weight"),
        ),
        candidates.select("node", "n_shingles", "registers", "shingles"),
        partial(
            _exact_jaccard_matcher,
            lowest=min_estimate,
            threshold=config.exact_threshold,
        ),
        subgroups=buckets,
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies a row by id and text hash, and sorts by id with nulls last."""
    fields = (
        isnull(id_col).alias("no_id"),
        col(id_col).alias("doc_id"),
        xxhash64(text_col).alias("text_hash"),
    )
    return struct(*fields).alias("origin")


def _assign_representatives(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``origin`` key, ``n_shingles`` and ``leader``, the smallest key in its cluster."""
    texts = docs.select(_row_key(id_col, text_col), col(text_col).alias("text"))
    sketches = materialize(
        texts.select("origin", _sketch_text("text", config)).select("origin", "set.*")
    )
    sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "registers"))
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("origin").alias("origin"), count("*").alias("copies"), *sketch_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    duplicate_nodes = materialize(
        nodes.join(_link_nodes(nodes, texts, config), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("digest", "origin", coalesce("component", "node").alias("component"))
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("origin").alias("leader")
    )
    representative_by_digest = lookup_join(
        duplicate_nodes, representatives, "component"
    ).select("digest", "leader")
    assignments = lookup_join(sketches, representative_by_digest, "digest", "left")
    return assignments.select(
        "origin", "n_shingles", coalesce("leader", "origin").alias("leader")
    )


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the
    row's own id. Texts are never truncated. Null texts and texts without words have no shingles and match
    nothing. Duplicate rows get the same result, and ``component_id`` is null only if the cluster has no
    non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_representatives(docs, config, id_col, text_col).selectExpr(
        "origin.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "origin.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``near_duplicate_classes`` cluster, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicate_keys = materialize(
        _assign_representatives(docs, config, id_col, text_col)
        .groupBy("origin", expr("origin = leader AS leads"))
        .count()
        .where("NOT leads OR count > 1")
    )
    rows = docs.select(_row_key(id_col, text_col), struct("*").alias("row"))
    unique = lookup_join(rows, duplicate_keys.select("origin"), "origin", "left_anti")
    tied_keys = duplicate_keys.where("leads").select("origin")
    if tied_keys.isEmpty():
        return unique.select("row.*")
    return unique.union(
        lookup_join(rows, tied_keys, "origin", "left_semi").dropDuplicates(["origin"])
    ).select("row.*")

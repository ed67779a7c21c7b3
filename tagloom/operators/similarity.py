"""Find identities with similar frequent tags using MinHash LSH, then verify with the exact Jaccard index."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer, expr

from tagloom.operators.array_tasks import min_hash_bands
from tagloom.operators.skew import lookup_join, find_pairs_sharing_key
from tagloom.sources.scratch import materialize

# MinHash values per band. Unrelated profiles reach a Jaccard index of about 0.15 through tags such as sex and
# region, so each extra value cuts false positives per band sevenfold but requires two thirds more bands.
BAND_WIDTH = 6
_BANDS_PER_BATCH = 40
_GROUP_SIZE = 100
_PARITY_WORDS = 2


def with_row_counts(identities: DataFrame, identity_stats: DataFrame) -> DataFrame:
    """Add the identity-level ``row_count`` to each id in ``identities`` and materialize the result."""
    row_counts = materialize(identity_stats.select("identity_id", "row_count"))
    return materialize(lookup_join(identities, row_counts, "identity_id"))


def get_frequent_tags(
    weights: DataFrame, min_share: float = 0.25, min_tags: int = 8
) -> DataFrame:
    """Collect the ``tags`` that appear in at least ``min_share`` of each identity's rows.

    Identities with fewer than ``min_tags`` such tags are dropped. The array length is at most 1 / ``min_share``
    times the identity's average tags per row, regardless of traffic volume. ``weights`` must include the
    identity's ``row_count``, so infrequent tags are filtered out right after aggregation.
    """
    return (
        weights.filter(f"weight >= row_count * {min_share}D")
        .groupBy("identity_id")
        .agg(expr("sort_array(collect_list(kind || ':' || tag)) AS tags"))
        .filter(f"size(tags) >= {min_tags}")
    )


def compute_band_count(band_width: int, min_jaccard: float, miss_chance: float) -> int:
    """Return the number of bands needed for a false negative rate of at most ``miss_chance`` at the threshold."""
    return (
        1
        if min_jaccard == 1
        else math.ceil(math.log(miss_chance) / math.log1p(-(min_jaccard**band_width)))
    )


def _group_identical_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Group identities with identical tag sets, splitting large groups and assigning each group an id."""
    tag_sets = materialize(tag_sets)
    split_counts = tag_sets.groupBy("tags").agg(
        expr(f"ceil(count(*) / {_GROUP_SIZE}) AS parts")
    )
    return materialize(
        lookup_join(
            tag_sets, materialize(split_counts.filter("parts > 1")), "tags", "left"
        )
        .groupBy("tags", expr("pmod(xxhash64(identity_id), coalesce(parts, 1))"))
        .agg(expr("collect_list(identity_id) AS identities"))
        .selectExpr("monotonically_increasing_id() AS group", "tags", "identities")
    )


def _compute_signatures(groups: DataFrame) -> DataFrame:
    """Materialize each group's tag ``hashes``, set ``size`` and ``parity`` bitmaps, in which each tag flips one bit."""
    flip_bit_template = "if(pmod(shiftright(it, 6), {words}) = {word}, bits ^ shiftleft(1L, int(it & 63)), bits)"
    parity_exprs = (
        f"aggregate(hashes, 0L, (bits, it) -> {flip_bit_template.format(words=_PARITY_WORDS, word=word)}) AS parity{word}"
        for word in range(_PARITY_WORDS)
    )
    hashed = groups.selectExpr(
        "group", "transform(tags, tag -> xxhash64(tag)) AS hashes"
    )
    return materialize(
        hashed.selectExpr(*parity_exprs, "group", "size(hashes) AS size", "hashes")
    )


def _find_candidate_pairs(
    signatures: DataFrame, bands: range, band_width: int, min_jaccard: float
) -> DataFrame:
    """Find group pairs that share an LSH bucket in any of ``bands``, pruning those that can't reach ``min_jaccard``.

    The Hamming distance between parity bitmaps is a lower bound on the number of differing tags, which gives an
    upper bound on the Jaccard index. Random collisions grow quadratically with the number of sets, and this
    bound prunes nearly all of them within the join task.
    """

    @arrow_udf("array<bigint>")
    def compute_buckets(hashes: pa.Array) -> pa.Array:
        return min_hash_bands(hashes, bands, band_width)

    hamming_sql = " + ".join(
        f"bit_count(parity{word}_a ^ parity{word}_b)" for word in range(_PARITY_WORDS)
    )
    min_diff_sql = f"greatest({hamming_sql}, abs(size_a - size_b))"
    bound_condition = f"(size_a + size_b - {min_diff_sql}) / (size_a + size_b + {min_diff_sql}) >= {min_jaccard}D"
    bucketed = signatures.select(
        explode_outer(compute_buckets("hashes")).alias("bucket"),
        *signatures.drop("hashes").columns,
    )
    return find_pairs_sharing_key(bucketed, "bucket", "group", bound_condition)


def find_similar_pairs(
    tag_sets: DataFrame,
    min_jaccard: float = 0.6,
    miss_chance: float = 0.005,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find identity pairs whose sorted, non-empty ``tags`` reach ``min_jaccard``, with their exact Jaccard index.

    Identities with identical sets are searched as a group and are always found. Any other pair is missed
    with probability at most ``miss_chance``, and far less often above the threshold. Whether a pair is missed
    depends only on its two sets. A good ``band_width`` is the base-7 logarithm of the number of sets.
    """
    groups = _group_identical_tag_sets(tag_sets)
    self_pairs = groups.filter("size(identities) > 1").selectExpr(
        "group AS group_a", "group AS group_b"
    )
    signatures = _compute_signatures(groups)
    bands = range(compute_band_count(band_width, min_jaccard, miss_chance))
    band_batches = (
        bands[start : start + _BANDS_PER_BATCH] for start in bands[::_BANDS_PER_BATCH]
    )
    batch_candidates = (
        materialize(_find_candidate_pairs(signatures, batch, band_width, min_jaccard))
        for batch in band_batches
    )
    enriched_pairs = candidates = materialize(
        reduce(DataFrame.unionByName, batch_candidates, self_pairs).distinct()
    )
    for side in "ab":
        side_groups = groups.toDF(*(f"{name}_{side}" for name in groups.columns))
        enriched_pairs = lookup_join(
            enriched_pairs, side_groups, f"group_{side}", keys_like=candidates
        )
    return (
        enriched_pairs.withColumn(
            "shared", expr("size(array_intersect(tags_a, tags_b))")
        )
        .withColumn("jaccard", expr("shared / (size(tags_a) + size(tags_b) - shared)"))
        .filter(f"jaccard >= {min_jaccard}D")
        .selectExpr("*", "explode(identities_a) AS a")
        .selectExpr("*", "explode(identities_b) AS b")
        .filter("group_a != group_b OR a < b")
        .selectExpr(
            "least(a, b) AS identity_a", "greatest(a, b) AS identity_b", "jaccard"
        )
    )

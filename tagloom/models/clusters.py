"""Interest segmentation using k-means on keyword vectors, with one dimension per distinct tag.

Vectors and centroids are both DataFrames keyed by tag, so neither an identity's keywords nor the vocabulary has
to fit on one machine. Coordinates are fixed-point (millionths) and initialization is deterministic, so unlike
in MLlib, the clusters don't depend on row order or partitioning.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    element_at,
    expr,
    lit,
    posexplode,
)

from tagloom.operators.ordering import top_n_per_group
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# K-means converges once an iteration reduces the sum of squared distances by no more than this fraction.
TOLERANCE = 0.002

_FIXED_POINT_SCALE = 1_000_000


def build_unit_vectors(weights: DataFrame, min_keywords: int = 3) -> DataFrame:
    """Materialize each ``tag`` and its L2-normalized weight ``x`` for identities with at least ``min_keywords``."""
    weights = materialize(weights.select("identity_id", "tag", "weight"))
    sum_of_squares = expr(
        "double(sum(CAST(weight AS DECIMAL(18)) * CAST(weight AS DECIMAL(18)))) AS squares"
    )
    sq_norms = weights.groupBy("identity_id").agg(
        expr("count(*) AS keyword_count"), sum_of_squares
    )
    with_norms = lookup_join(
        weights,
        materialize(sq_norms.filter(f"keyword_count >= {min_keywords}")),
        "identity_id",
    )
    normalized_weight = (
        f"floor(sqrt(pow(weight, 2) / squares) * {_FIXED_POINT_SCALE}) AS x"
    )
    return materialize(
        with_norms.selectExpr("identity_id", "keyword_count", "tag", normalized_weight)
    )


def _assign_clusters(
    vectors: DataFrame, centroids: DataFrame, cluster_ids: list[int]
) -> DataFrame:
    """Assign each identity its nearest ``cluster_id``, with the squared ``distance`` 1 + c.c - 2 x.c."""
    sq_norms = centroids.selectExpr(*(f"sum(c{n} * c{n})" for n in cluster_ids)).first()
    dot_products = (
        expr(f"coalesce(sum(x * c{n}), 0) AS product{n}") for n in cluster_ids
    )
    candidates = ", ".join(
        f"struct({_FIXED_POINT_SCALE**2 + sq_norm}L - 2 * product{n} AS distance, {n} AS cluster_id)"
        for n, sq_norm in zip(cluster_ids, sq_norms)
    )
    return materialize(
        lookup_join(vectors, centroids, "tag", "left")
        .groupBy("identity_id", "keyword_count")
        .agg(*dot_products)
        .selectExpr(
            "identity_id",
            "keyword_count",
            f"inline(array(array_min(array({candidates}))))",
        )
    )


def with_cluster(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    return lookup_join(
        vectors, assignments.select("identity_id", "cluster_id"), "identity_id"
    )


def _update_centroids(
    vectors: DataFrame, assignments: DataFrame, sizes: dict[int, int], count: int
) -> tuple[DataFrame, list[int]]:
    """Return the updated centroids and their ids. Empty clusters are reseeded with the farthest vectors."""
    members = assignments.select("identity_id", "cluster_id")
    if empty := [n for n in range(count) if n not in sizes]:
        farthest = [
            row.identity_id
            for row in assignments.orderBy(desc("distance"), "identity_id").take(
                len(empty)
            )
        ]
        cluster_id = element_at(
            lit(empty), array_position(lit(farthest), col("identity_id")).cast("int")
        )
        members = members.union(
            members.filter(col("identity_id").isin(farthest)).select(
                "identity_id", cluster_id
            )
        )
        sizes = sizes | dict.fromkeys(empty[: len(farthest)], 1)
    means = (
        expr(f"sum(if(cluster_id = {n}, x, 0)) DIV {size} AS c{n}")
        for n, size in sorted(sizes.items())
    )
    return with_cluster(vectors, members).groupBy("tag").agg(*means), sorted(sizes)


def cluster_vectors(
    vectors: DataFrame, count: int = 12, tolerance: float = TOLERANCE
) -> DataFrame:
    """Run k-means and materialize each identity's ``keyword_count`` and ``cluster_id`` (0 to ``count`` - 1).

    Centroids are initialized to the basis vectors of the keywords with the highest total weight.
    """
    totals = vectors.groupBy("tag").agg(expr("sum(x) AS total"))
    top_tags = [
        row.tag for row in totals.orderBy(desc("total"), "tag").take(count)
    ] or [""]
    axes = vectors.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(top_tags)).alias("axis", "tag")
    )
    cluster_ids, cost = list(range(len(top_tags))), math.inf
    centroids = axes.selectExpr(
        "tag",
        *(f"if(axis = {n}, {_FIXED_POINT_SCALE}L, 0) AS c{n}" for n in cluster_ids),
    )
    while True:
        assignments = _assign_clusters(vectors, materialize(centroids), cluster_ids)
        stats = (
            assignments.groupBy("cluster_id")
            .agg(F.count("*"), expr(f"sum(distance DIV {_FIXED_POINT_SCALE})"))
            .collect()
        )
        previous_cost = cost
        cost = sum(cluster_cost for *_, cluster_cost in stats)
        if previous_cost - cost <= tolerance * cost or not stats:
            return assignments.drop("distance")
        centroids, cluster_ids = _update_centroids(
            vectors, assignments, {n: size for n, size, _ in stats}, count
        )


def describe_clusters(
    vectors: DataFrame, assignments: DataFrame, num_keywords: int = 10
) -> DataFrame:
    """Return each cluster's ``size`` and its ``leading_keywords``, ordered by descending total weight."""
    totals = (
        with_cluster(vectors, assignments)
        .groupBy("cluster_id", "tag")
        .agg(expr("sum(x) AS total"))
    )
    top_keywords = (
        top_n_per_group(
            totals, ["cluster_id"], [desc("total"), "tag"], num_keywords, "place"
        )
        .groupBy("cluster_id")
        .agg(
            expr("sort_array(collect_list(struct(place, tag))).tag AS leading_keywords")
        )
    )
    return (
        assignments.groupBy("cluster_id")
        .agg(expr("count(*) AS size"))
        .join(top_keywords, "cluster_id")
    )

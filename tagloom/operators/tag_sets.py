"""Frequent itemset mining over identity tags (Apriori, up to three tags)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, explode_outer, expr

from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize


def frequent_tag_sets(
    weights: DataFrame, total_identities: int, min_holders: int
) -> DataFrame:
    """Return tag pairs and triples shared by at least ``min_holders`` identities, with ``identity_count`` and ``lift``.

    An itemset cannot be more frequent than its subsets, so infrequent tags are pruned from each identity's
    basket, and a triple is counted only if all three of its pairs are frequent.
    """

    def count_frequent_itemsets(df: DataFrame, *tag_columns: str) -> DataFrame:
        counts = df.groupBy(*tag_columns).agg(expr("count(*) AS identity_count"))
        return counts.filter(f"identity_count >= {min_holders}")

    identity_tags = materialize(weights.select("identity_id", "tag"))
    frequent_tags = materialize(count_frequent_itemsets(identity_tags, "tag"))
    baskets = materialize(
        lookup_join(identity_tags, frequent_tags, "tag", "left_semi")
        .groupBy("identity_id")
        .agg(expr("sort_array(collect_list(tag)) AS tags"))
        .filter("size(tags) > 1")
        .select("tags")
    )
    prefixes = baskets.selectExpr("posexplode(tags) AS (at, tag_1)", "tags").selectExpr(
        "tag_1", "slice(tags, at + 2, size(tags)) AS rest"
    )
    pairs = materialize(
        count_frequent_itemsets(
            prefixes.selectExpr("tag_1", "explode(rest) AS tag_2"), "tag_1", "tag_2"
        )
    )

    extensions = pairs.groupBy("tag_1").agg(expr("collect_list(tag_2) AS partners"))
    candidates = prefixes
    for join_key, next_column in (("tag_1", "tag_2"), ("tag_2", "tag_3")):
        candidates = (
            lookup_join(candidates, extensions.toDF(join_key, "partners"), join_key)
            .withColumn("rest", array_intersect("partners", "rest"))
            .withColumn(next_column, explode_outer("rest"))
            .drop("partners")
        )
    triples = count_frequent_itemsets(
        candidates.filter("tag_3 IS NOT NULL"), "tag_1", "tag_2", "tag_3"
    )

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    for i in (1, 2, 3):
        support = frequent_tags.selectExpr(
            f"tag AS tag_{i}",
            f"try_divide(identity_count, {total_identities}) AS share_{i}",
        )
        itemsets = itemsets.join(support, f"tag_{i}", "left")
    lift_expr = f"try_divide(identity_count, {total_identities}) / (share_1 * share_2 * coalesce(share_3, 1)) AS lift"
    return itemsets.selectExpr("tag_1", "tag_2", "tag_3", "identity_count", lift_expr)

"""Recommend keywords an identity is likely to have next, based on popularity within its preferred topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count_if, desc, expr

from tagloom.models.clusters import cluster_vectors, build_unit_vectors, with_cluster
from tagloom.operators.ordering import top_n_per_group, with_global_row_number
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# Pseudo-count of tags added to every identity, split across topics by the global topic distribution.
_PRIOR_TAGS = 1.5


def _rank_tags_by_topic(profiles: DataFrame, num_topics: int) -> DataFrame:
    """Materialize each tag's ``topic``, identity count (``holders``) and global ``position`` ordered by both.

    Identities are clustered on all their tags with IDF weighting. A tag's topic is the cluster containing
    the most identities with that tag.
    """
    num_identities = profiles.select("identity_id").distinct().count()
    tag_counts = materialize(profiles.groupBy("tag").agg(expr("count(*) AS holders")))
    tf_idf = expr(f"ceil(100 * weight * ln({num_identities + 1} / holders))")
    vectors = build_unit_vectors(
        lookup_join(profiles, tag_counts, "tag").withColumn("weight", tf_idf),
        min_keywords=1,
    )
    tag_topics = (
        with_cluster(profiles, cluster_vectors(vectors, num_topics))
        .groupBy("tag", "cluster_id")
        .count()
        .groupBy("tag")
        .agg(
            expr("max(struct(count, cluster_id)).cluster_id AS topic"),
            expr("sum(count) AS holders"),
        )
    )
    return materialize(
        with_global_row_number(
            materialize(tag_topics), ["topic", desc("holders"), "tag"], "position"
        )
    )


def suggest_keywords(
    weights: DataFrame, count: int = 5, num_topics: int = 16
) -> DataFrame:
    """Recommend ``count`` new tags per identity, ranked by ``tag_rank``; fewer only if the vocabulary runs out.

    A tag's score is the identity's smoothed tag count in that topic, times the tag's share of the topic. The
    ranking within a topic is therefore the same for all identities, so only each topic's top tags are candidates.
    Every tag of every identity is used, and the cost stays linear in the size of the profiles.
    """
    profiles = materialize(weights.select("identity_id", "tag", "weight"))
    ranked = _rank_tags_by_topic(profiles, num_topics)
    # One row per topic.
    topic_stats = ranked.groupBy("topic").agg(
        expr("min(position) AS first"), expr("sum(holders) AS size")
    )
    profile_topics = lookup_join(profiles, ranked.select("tag", "topic"), "tag")
    topic_counts = array(
        *(count_if(col("topic") == topic) for topic in range(num_topics))
    )
    # Over-fetch by the identity's tag count in each topic, so enough candidates remain after the anti join.
    candidates = (
        materialize(
            profile_topics.groupBy("identity_id").agg(topic_counts.alias("owned"))
        )
        .selectExpr("identity_id", "posexplode(owned) AS (topic, owned)")
        .join(broadcast(topic_stats), "topic")
        .selectExpr(
            "*", f"explode(sequence(first, first + owned + {count - 1})) AS position"
        )
    )
    score = expr(
        f"holders * (owned / size + {_PRIOR_TAGS / max(profiles.count(), 1)}D)"
    )
    new_tags = lookup_join(candidates, ranked, ["topic", "position"]).join(
        profiles, ["identity_id", "tag"], "left_anti"
    )
    top_tags = top_n_per_group(
        new_tags, ["identity_id"], [desc(score), "tag"], count, "tag_rank"
    )
    return top_tags.select("identity_id", "tag_rank", "tag")

"""Queries for user tag profiles."""

import math

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import profiles, tag_sets
from tagloom.operators.identity import get_distinct_identities
from tagloom.plans.identity import publish_identities
from tagloom.plans.profiles import (
    find_similar_profiles,
    publish_guarded_profiles,
    publish_tag_profiles,
    publish_tag_weights,
)
from tagloom.queries.identity import ALLOWED_IDS_SQL
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import components, build_query


def tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main tagging job and return one profile per identity, as a main id and a 'tag:weight' string."""
    return Inputs(spark, data_dir).result_of(publish_tag_profiles)


TAG_PROFILES_SQL = build_query("""
    SELECT main_id, coalesce(string_agg(tag || ':' || weight, ',' ORDER BY tag, kind), '') AS tags
    FROM described LEFT JOIN tag_weights USING (identity_id) GROUP BY ALL""")


def tag_profiles_main_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tagging job, linking on main ids only so that a shared secondary id doesn't merge two users."""
    inputs = Inputs(spark, data_dir)
    return inputs.result_of(
        publish_tag_profiles, identities=inputs.run(publish_identities, link="main_ids")
    )


TAG_PROFILES_MAIN_IDS_SQL = build_query(
    """
    SELECT main_id, coalesce(string_agg(tag || ':' || weight, ',' ORDER BY tag, kind), '') AS tags
    FROM described LEFT JOIN tag_weights USING (identity_id) GROUP BY ALL""",
    identities=f"""
        SELECT node AS id_value, component AS identity_id
        FROM {components("SELECT row_key, id_value FROM row_ids WHERE id_value IN (SELECT main_id FROM log_rows)")}""",
)


def tag_profiles_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tagging job, excluding denylisted and hub ids from linking and row attribution to avoid false merges."""
    return Inputs(spark, data_dir).result_of(publish_guarded_profiles)


TAG_PROFILES_GUARDED_SQL = build_query(
    """
    SELECT main_id, id_type, coalesce(string_agg(tag || ':' || weight, ',' ORDER BY tag, kind), '') AS tags
    FROM (SELECT component, first(id_value ORDER BY priority, id_value) AS main_id,
                 first(id_type ORDER BY priority) AS id_type FROM owned GROUP BY ALL)
    LEFT JOIN (
        SELECT component, kind, tag, count(DISTINCT row_key) AS weight
        FROM row_tags JOIN owned USING (row_key) GROUP BY ALL) USING (component)
    GROUP BY ALL""",
    kept=ALLOWED_IDS_SQL,
    owned=f"SELECT * FROM kept JOIN {components('SELECT row_key, node FROM kept')} USING (node)",
)


def tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return long-format profiles, where the weight is the row count per identity and tag."""
    return Inputs(spark, data_dir).result_of(publish_tag_weights)


TAG_WEIGHTS_SQL = build_query("SELECT * FROM tag_weights")


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag catalogue with the number of identities each tag reaches."""
    inputs = Inputs(spark, data_dir)
    return profiles.compute_tag_reach(inputs.weights, inputs.identities)


TAG_REACH_SQL = build_query("""
    SELECT kind, tag, count(*) AS identity_count, sum(weight)::BIGINT AS total_weight,
           count(*) / (SELECT people FROM population) AS reach_share
    FROM tag_weights GROUP BY kind, tag""")


def profile_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compact profiles for serving: the top three tags by weight per identity and kind."""
    return profiles.get_top_tags(Inputs(spark, data_dir).weights)


PROFILE_TOP_TAGS_SQL = build_query("""
    SELECT identity_id, kind,
           (row_number() OVER (PARTITION BY identity_id, kind ORDER BY weight DESC, tag))::INT AS tag_rank,
           tag, weight, weight / sum(weight) OVER (PARTITION BY identity_id, kind) AS weight_share
    FROM tag_weights QUALIFY tag_rank <= 3""")


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent pairs and triples of keyword, sex and age tags, with support of at least 5 identities and 1%."""
    inputs = Inputs(spark, data_dir)
    weights = profiles.compute_weights_for_kinds(
        inputs.log, inputs.identities, "KW", "GD", "AG", tuples=inputs.tuples
    )
    identity_count = get_distinct_identities(inputs.identities).count()
    return tag_sets.frequent_tag_sets(
        weights, identity_count, min_holders=max(5, math.ceil(identity_count / 100))
    )


FREQUENT_TAG_SETS_SQL = build_query(
    """
    SELECT tag_1, tag_2, tag_3, count(*) AS identity_count, count(*) / max(people) / max(expected) AS lift FROM (
        SELECT a.tag AS tag_1, b.tag AS tag_2, NULL AS tag_3, a.people, a.share * b.share AS expected
        FROM common a JOIN common b USING (identity_id) WHERE a.tag < b.tag
        UNION ALL
        SELECT a.tag, b.tag, c.tag, a.people, a.share * b.share * c.share
        FROM common a JOIN common b USING (identity_id) JOIN common c USING (identity_id)
        WHERE a.tag < b.tag AND b.tag < c.tag)
    GROUP BY ALL HAVING count(*) >= 5 AND count(*) * 100 >= max(people)""",
    common="""
        SELECT identity_id, tag, people, count(*) OVER (PARTITION BY tag) AS holders, holders / people AS share
        FROM tag_weights CROSS JOIN population WHERE kind IN ('KW', 'GD', 'AG')
        QUALIFY holders >= 5 AND holders * 100 >= people""",
)


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity pairs whose frequent tags have a Jaccard similarity of at least 0.6. Recall is about 99.8%."""
    return Inputs(spark, data_dir).result_of(find_similar_profiles)


ALL_SIMILAR_PROFILES_SQL = build_query(
    """
    SELECT a.identity_id AS identity_a, b.identity_id AS identity_b,
           count(*) / (max(a.size) + max(b.size) - count(*)) AS jaccard
    FROM typical a JOIN typical b USING (kind, tag) WHERE a.identity_id < b.identity_id
    GROUP BY ALL HAVING jaccard >= 0.6""",
    typical="""
        SELECT identity_id, kind, tag, count(*) OVER (PARTITION BY identity_id) AS size
        FROM tag_weights JOIN described USING (identity_id) WHERE weight * 4 >= row_count QUALIFY size >= 8""",
)

"""Queries on advertisers' audiences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.identity import get_distinct_identities
from tagloom.operators.segment_insights import (
    compute_segment_overlaps,
    compute_segment_performance,
    compute_tag_affinity,
)
from tagloom.operators.segments import is_control, compute_segment_members
from tagloom.plans.audiences import (
    EXPORTED_IDS,
    Tag,
    answer_requests,
    export_segment_ids,
    publish_history_segments,
    publish_segment_changes,
    publish_segments,
    select_audience,
)
from tagloom.plans.history import merge_history
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import (
    IDS,
    decayed_weights_sql,
    rule_match_sql,
    build_query,
)
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import sibling_location, require_table
from tagloom.streaming.profiles import stream_audience_entries

LAST_EXPORT_DATE = date(2025, 3, 3)


def audience_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published audience of women aged 18 to 22 with an interest in fashion."""
    return Inputs(spark, data_dir).result_of(
        select_audience,
        all_tags=[Tag("GD", "GDF"), Tag("KW", "KWfashion")],
        any_tags=[Tag("AG", f"AG{age}") for age in range(18, 23)],
        min_weight=1,
    )


AUDIENCE_BY_TAGS_SQL = build_query("""
    SELECT identity_id, main_id, sum(weight)::BIGINT AS score FROM tag_weights JOIN described USING (identity_id)
    WHERE kind != 'A' AND tag IN ('GDF', 'KWfashion', 'AG18', 'AG19', 'AG20', 'AG21', 'AG22')
    GROUP BY ALL HAVING count(DISTINCT kind) = 3""")


def segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published members of every segment in the rule table."""
    return Inputs(spark, data_dir).result_of(publish_segments)


SEGMENT_MEMBERSHIP_SQL = build_query("SELECT * FROM members")


def segment_id_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device IDs exported to the bidding platform for each segment."""
    export_path = Inputs(spark, data_dir).run(export_segment_ids)
    return (
        spark.read.schema(EXPORTED_IDS.schema)
        .parquet(export_path)
        .select(*EXPORTED_IDS.names)
    )


SEGMENT_ID_EXPORT_SQL = build_query(
    """
    SELECT segment_id, id_type, id_value FROM (SELECT DISTINCT id_type, id_value FROM row_ids)
    JOIN identities USING (id_value) JOIN members USING (identity_id) ANTI JOIN id_denylist USING (id_value)"""
)


def history_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment members based on the merged, decayed profiles, with each member's exported ID count."""
    inputs = Inputs(spark, data_dir)
    profiles_path = inputs.run(merge_history, denylist=None)
    members_path = inputs.run(publish_history_segments, profiles=profiles_path)
    exported_ids = spark.read.schema(EXPORTED_IDS.schema).parquet(
        sibling_location(members_path, "export")
    )
    id_mapping = require_table(spark, profiles_path).filter("item = 'id'")
    counts = (
        exported_ids.join(id_mapping, ["id_type", "id_value"])
        .groupBy("segment_id", "identity_id")
        .count()
    )
    members = require_table(spark, members_path).join(
        counts, ["segment_id", "identity_id"], "left"
    )
    return members.selectExpr(
        "segment_id", "identity_id", "score", "coalesce(count, 0) AS exported_ids"
    )


HISTORY_AUDIENCES_SQL = build_query(
    """
    SELECT segment_id, identity_id, score, coalesce(exported_ids, 0) AS exported_ids FROM merged_members LEFT JOIN (
        SELECT identity_id, count(*) AS exported_ids
        FROM merged_typed_ids ANTI JOIN id_denylist USING (id_value) GROUP BY ALL) USING (identity_id)"""
)


def request_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad request in the new log lines to a known identity and its segments."""
    inputs = Inputs(spark, data_dir)
    profiles_path = inputs.run(merge_history, denylist=None)
    members_path = inputs.run(publish_history_segments, profiles=profiles_path)
    return inputs.result_of(
        answer_requests, profiles=profiles_path, members=members_path
    )


REQUEST_TARGETING_SQL = build_query(
    """
    SELECT log_id, id_type, identity_id, coalesce(segment_ids, []) AS segment_ids
    FROM loaded_lines LEFT JOIN recognised USING (log_id) LEFT JOIN (
        SELECT identity_id, list(segment_id ORDER BY segment_id) AS segment_ids FROM merged_members GROUP BY ALL
    ) USING (identity_id) WHERE requestmode = 1""",
    recognised=f"""
        SELECT log_id, arg_min(id_type, priority) AS id_type, arg_min(identity_id, priority) AS identity_id FROM (
            SELECT log_id, unnest(string_split('{IDS}', ', ')) AS id_type, unnest(range(12)) AS priority,
                   unnest([{IDS}]) AS id_value FROM loaded_lines
        ) JOIN merged_identities USING (id_value) SEMI JOIN merged_weights USING (identity_id)
        ANTI JOIN id_denylist USING (id_value) GROUP BY ALL""",
)


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identities that entered or left each segment after applying decay and merging the log."""
    inputs = Inputs(spark, data_dir)
    changes = inputs.result_of(publish_segment_changes, last_export=LAST_EXPORT_DATE)
    return changes.select("segment_id", "identity_id", "movement")


SEGMENT_CHANGES_SQL = build_query(
    f"""
    SELECT segment_id, identity_id, if({rule_match_sql("held_after", text_only=True)}, 'entered', 'left') AS movement
    FROM holdings JOIN audience_rules USING (segment_id)
    WHERE {rule_match_sql("held_before", text_only=True)} = (movement = 'left')""",
    both_weights=f"""
        SELECT identity_id, tag, sum(weight) AS weight, false AS is_after
        FROM {decayed_weights_sql(str(LAST_EXPORT_DATE))} JOIN profile_owners USING (profile_id) GROUP BY ALL
        UNION ALL SELECT *, true FROM merged_weights""",
    holdings="""
        SELECT segment_id, identity_id,
               list(tag) FILTER (NOT is_after) AS held_before, list(tag) FILTER (is_after) AS held_after
        FROM both_weights JOIN rule_tags USING (tag) WHERE weight >= least_weight GROUP BY ALL""",
)


def segment_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all segment members, with a deterministic 10% of identities flagged as the control group."""
    return Inputs(spark, data_dir).members.select(
        "segment_id", "identity_id", is_control().alias("is_control")
    )


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared member count and Jaccard similarity for each pair of overlapping segments."""
    return compute_segment_overlaps(Inputs(spark, data_dir).members)


SEGMENT_OVERLAP_SQL = build_query(
    """
    SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, a.size AS size_a, b.size AS size_b,
           count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (identity_id) WHERE a.segment_id < b.segment_id GROUP BY 1, 2, 3, 4""",
    sized="SELECT *, count(*) OVER (PARTITION BY segment_id) AS size FROM members",
)


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-target rate and member click-through rate for each segment's ad order."""
    inputs = Inputs(spark, data_dir)
    return compute_segment_performance(
        inputs.members, inputs.rules, inputs.log, inputs.identities
    )


SEGMENT_PERFORMANCE_SQL = build_query("""
    SELECT r.segment_id, (SELECT count(*) FROM members m WHERE m.segment_id = r.segment_id) AS member_count,
           count(*) FILTER (requestmode = 2) AS order_shows, count(score) FILTER (requestmode = 2) AS member_shows,
           count(score) FILTER (requestmode = 3) AS member_clicks,
           member_shows / nullif(order_shows, 0) AS on_target_rate,
           member_clicks / nullif(member_shows, 0) AS member_click_rate
    FROM audience_rules r LEFT JOIN unique_rows u ON u.adorderid = r.adorderid AND iseffective = 1
    LEFT JOIN members m ON m.segment_id = r.segment_id AND m.identity_id = u.identity_id
    GROUP BY r.segment_id""")


def segment_tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by lift among each segment's members."""
    inputs = Inputs(spark, data_dir)
    weights = materialize(inputs.weights)
    members = materialize(
        compute_segment_members(
            weights, inputs.rules, get_distinct_identities(inputs.identities)
        )
    )
    return compute_tag_affinity(members, weights, inputs.identities)


SEGMENT_TAG_AFFINITY_SQL = build_query(
    """
    SELECT segment_id,
           (row_number() OVER (
               PARTITION BY segment_id ORDER BY count(*) / holders DESC, count(*) DESC, kind, tag))::INT AS tag_rank,
           kind, tag, count(*) AS member_count, (count(*) / size) / (holders / people) AS lift
    FROM (SELECT *, count(*) OVER (PARTITION BY segment_id) AS size FROM members)
    JOIN (SELECT *, count(*) OVER (PARTITION BY kind, tag) AS holders FROM tag_weights) USING (identity_id)
    CROSS JOIN population
    GROUP BY segment_id, kind, tag, size, holders, people HAVING count(*) >= 5 QUALIFY tag_rank <= 10"""
)


def stream_audience_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed log row at which each device first qualified for each segment."""
    return Inputs(spark, data_dir).result_of(stream_audience_entries)


STREAM_AUDIENCE_ENTRY_SQL = build_query(
    f"""
    SELECT segment_id, main_id, log_id, received_at AS entered_at FROM (
        SELECT *, list(gained) OVER (PARTITION BY segment_id, main_id ORDER BY received_at, log_id) AS held
        FROM moments
    ) JOIN audience_rules USING (segment_id) WHERE main_id IS NOT NULL AND {rule_match_sql("held")}
    QUALIFY row_number() OVER (PARTITION BY segment_id, main_id ORDER BY received_at, log_id) = 1""",
    running="""
        SELECT *, count(*) OVER (PARTITION BY main_id, kind, tag ORDER BY received_at, log_id) AS weight
        FROM (SELECT DISTINCT t.main_id, t.log_id, received_at, kind, tag
              FROM row_tags t JOIN log_rows USING (row_key))""",
    moments="""
        SELECT segment_id, main_id, received_at, log_id, kind || chr(0) || tag AS gained
        FROM running JOIN rule_tags USING (kind, tag) WHERE weight = greatest(least_weight, 1)
        UNION ALL
        SELECT segment_id, main_id, first_at, first_id, NULL FROM audience_rules CROSS JOIN (
            SELECT main_id, min(received_at) AS first_at, first(log_id ORDER BY received_at, log_id) AS first_id
            FROM log_rows GROUP BY ALL)""",
)

"""Audience segmentation based on advertiser targeting rules.

A rule has ``all_tags``, ``any_tags`` and a ``min_weight`` (null means 1). Members must have every tag in
``all_tags`` and at least one in ``any_tags``, each with at least that weight. A null or empty list imposes
no condition. Rules are stored as data, so all of them are evaluated in one pass over the profiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tagloom.functions.device_ids import ID_COLUMNS
from tagloom.operators.identity import explode_ids
from tagloom.operators.skew import fits_broadcast, lookup_join
from tagloom.sources.scratch import materialize

# Every profile implicitly has this empty sentinel tag with weight 0. Rules without conditions match on it.
MATCH_ALL_TAG_EXPRS = ("'' AS kind", "'' AS tag")

# Aggregate predicate over one rule's matched ``explode_rule_conditions`` rows: true if those tags satisfy the rule.
RULE_MATCH_CONDITION = "count_if(required) = max(required_count) AND bool_or(optional OR NOT needs_optional)"


def build_single_rule(
    spark: SparkSession,
    all_tags: Sequence[tuple[str, str]],
    any_tags: Sequence[tuple[str, str]],
    min_weight: int,
) -> DataFrame:
    """Build a single-row rule table from lists of (kind, tag) pairs."""

    def to_tag_array(tags: Sequence[tuple[str, str]]) -> Column:
        entries = array(*(struct(lit(kind), lit(tag)) for kind, tag in tags))
        return entries.cast("array<struct<kind: string, tag: string>>")

    return spark.range(1, numPartitions=1).select(
        col("id").alias("segment_id"),
        lit(min_weight).alias("min_weight"),
        to_tag_array(all_tags).alias("all_tags"),
        to_tag_array(any_tags).alias("any_tags"),
    )


def explode_rule_conditions(rules: DataFrame, match_kind: bool = True) -> DataFrame:
    """Explode rules to one row per rule and distinct tag, flagged as ``required``, ``optional`` or both.

    Null or incomplete entries are kept as conditions that never match.
    """
    kind_sql = "entry.kind" if match_kind else "''"

    def normalize_tags_sql(column: str) -> str:
        entry_sql = f"struct({kind_sql} AS kind, nullif(entry.tag, '') AS tag)"
        return f"coalesce(array_distinct(transform({column}, entry -> {entry_sql})), array()) AS {column}"

    required_tags_sql = f"if(size(all_tags) + size(any_tags) = 0, array(struct({', '.join(MATCH_ALL_TAG_EXPRS)})), all_tags)"
    return (
        rules.selectExpr(
            "segment_id",
            "min_weight",
            normalize_tags_sql("all_tags"),
            normalize_tags_sql("any_tags"),
        )
        .withColumn("all_tags", expr(required_tags_sql))
        .withColumn("entry", expr("explode(array_union(all_tags, any_tags))"))
        .selectExpr(
            "segment_id",
            "entry.kind",
            "entry.tag",
            "if(entry.tag = '', 0, coalesce(min_weight, 1)) AS min_weight",
            "array_contains(all_tags, entry) AS required",
            "array_contains(any_tags, entry) AS optional",
            "size(all_tags) AS required_count",
            "size(any_tags) > 0 AS needs_optional",
        )
    )


def compute_segment_members(
    weights: DataFrame, rules: DataFrame, everybody: DataFrame | None
) -> DataFrame:
    """Return one row per ``segment_id`` and member, with the total weight of its matching tags as ``score``.

    ``weights`` contains ``tag``, ``weight`` and the profile key columns. Without a ``kind`` column, tags
    are matched on ``tag`` alone. ``everybody`` provides all profile keys for rules without conditions;
    if it is ``None``, those rules have no members.
    """
    tag_keys = [name for name in ("kind", "tag") if name in weights.columns]
    profile_keys = [
        name for name in weights.columns if name not in (*tag_keys, "weight")
    ]
    conditions = explode_rule_conditions(rules, match_kind="kind" in tag_keys)
    if can_broadcast := fits_broadcast(conditions):
        # Spark pushes this semi join below the weight aggregation, so unreferenced tags are never shuffled.
        profile_tags = weights.join(broadcast(conditions), tag_keys, "left_semi")
    else:
        profile_tags = materialize(weights)
    if everybody is not None:
        profile_tags = profile_tags.unionByName(
            everybody.selectExpr(
                *profile_keys, *MATCH_ALL_TAG_EXPRS, "0 AS weight"
            ).select(*profile_tags.columns)
        )
    matched = (
        profile_tags.join(broadcast(conditions), tag_keys)
        if can_broadcast
        else lookup_join(profile_tags, conditions, tag_keys)
    )
    return (
        matched.filter("weight >= min_weight")
        .groupBy("segment_id", *profile_keys)
        .agg(expr("sum(weight) AS score"), expr(f"{RULE_MATCH_CONDITION} AS is_member"))
        .filter("is_member")
        .drop("is_member")
    )


def compute_membership_changes(
    before: DataFrame, after: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the identities that ``entered`` or ``left`` each segment between two snapshots of tag weights."""
    snapshots = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    return (
        compute_segment_members(snapshots, rules, everybody=None)
        .groupBy("segment_id", "identity_id")
        .agg(expr("sum(if(is_after, 1, -1)) AS change"))
        .filter("change != 0")
        .selectExpr(
            "segment_id", "identity_id", "if(change > 0, 'entered', 'left') AS movement"
        )
    )


def get_member_device_ids(
    members: DataFrame, device_ids: DataFrame, denylist: DataFrame
) -> DataFrame:
    """Return the device ids of each segment's members, excluding unknown id types and denylisted values.

    ``device_ids`` is a materialized table with one row per ``identity_id``, ``id_type`` and ``id_value``.
    The result is partitioned by id type, and is exploded to one row per segment only after that final shuffle.
    """
    supported_ids = device_ids.filter(col("id_type").isin(*ID_COLUMNS))
    allowed_ids = lookup_join(
        supported_ids, denylist.select("id_value"), "id_value", "left_anti"
    )
    segment_list = expr("sort_array(collect_list(struct(segment_id))) AS listed")
    segments = materialize(members.groupBy("identity_id").agg(segment_list))
    ids_with_segments = lookup_join(allowed_ids, segments, "identity_id").select(
        "listed", "id_type", "id_value"
    )
    # Rebalancing keeps each rare id type in one partition and splits common types across several.
    return ids_with_segments.hint("rebalance", "id_type").selectExpr(
        "inline(listed)", "id_type", "id_value"
    )


def match_requests_to_segments(
    requests: DataFrame, device_ids: DataFrame, members: DataFrame, denylist: DataFrame
) -> DataFrame:
    """Return each ``log_id`` with the ``id_type``, ``identity_id`` and ``segment_ids`` of its highest-priority known id.

    Expects materialized ``requests``. An id is known if its value is in ``device_ids`` and not in the denylist.
    Requests without a known id get nulls and an empty segment list.
    """
    request_ids = explode_ids(requests, "log_id")
    allowed_values = lookup_join(
        request_ids.select("id_value").distinct(),
        denylist.select("id_value"),
        "id_value",
        "left_anti",
    )
    known_ids = lookup_join(
        device_ids, materialize(allowed_values), "id_value", "left_semi"
    ).select("id_value", "identity_id")
    known_ids = materialize(known_ids.distinct())
    segments = materialize(
        lookup_join(
            members,
            known_ids.select("identity_id").distinct(),
            "identity_id",
            "left_semi",
        )
        .groupBy("identity_id")
        .agg(expr("sort_array(collect_set(segment_id)) AS segment_ids"))
    )
    best_match = expr("min(struct(priority, id_type, identity_id)) AS best")
    matched_requests = (
        lookup_join(request_ids, known_ids, "id_value")
        .groupBy("log_id")
        .agg(best_match)
        .select("log_id", "best.*")
    )
    request_segments = lookup_join(
        materialize(matched_requests), segments, "identity_id", "left"
    )
    return requests.join(request_segments, "log_id", "left").selectExpr(
        "log_id",
        "id_type",
        "identity_id",
        "coalesce(segment_ids, array()) AS segment_ids",
    )


def is_control(percent: int = 10, experiment: str = "holdout") -> Column:
    """Flag control group members by hashing ``identity_id``, so assignment is stable across runs and segments."""
    return pmod(xxhash64(lit(experiment), "identity_id"), lit(100)) < percent

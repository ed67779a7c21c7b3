"""Segment analytics: audience overlap, tag affinity and ad order performance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tagloom.functions.funnel import SHOW_OR_CLICK
from tagloom.operators.identity import get_distinct_identities, with_identity
from tagloom.operators.ordering import top_n_per_group
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize


def compute_segment_overlaps(members: DataFrame) -> DataFrame:
    """Compute the sizes, shared member count and Jaccard index for each pair of overlapping segments.

    Identities are first counted per combination of segments. Pairs are generated per combination rather
    than per identity, and the length of a combination is bounded by the number of rules.
    """
    combinations = materialize(
        members.groupBy("identity_id")
        .agg(expr("sort_array(collect_list(segment_id)) AS segments"))
        .groupBy("segments")
        .count()
    )
    exploded = combinations.selectExpr(
        "posexplode(segments) AS (at, segment_a)", "segments", "count"
    )
    segment_sizes = exploded.groupBy("segment_a").agg(expr("sum(count) AS size_a"))
    return (
        exploded.selectExpr(
            "segment_a",
            "explode(slice(segments, at + 2, size(segments))) AS segment_b",
            "count",
        )
        .groupBy("segment_a", "segment_b")
        .agg(expr("sum(count) AS shared_count"))
        .join(segment_sizes, "segment_a")
        .join(segment_sizes.toDF("segment_b", "size_b"), "segment_b")
        .selectExpr(
            "segment_a",
            "segment_b",
            "size_a",
            "size_b",
            "shared_count",
            "shared_count / (size_a + size_b - shared_count) AS jaccard",
        )
    )


def compute_segment_performance(
    members: DataFrame, rules: DataFrame, log: DataFrame, identities: DataFrame
) -> DataFrame:
    """Per segment, compute its ad order's on-target impressions and its members' click-through rate."""
    orders = rules.select("segment_id", "adorderid")
    events = lookup_join(
        log.filter(SHOW_OR_CLICK), orders.select("adorderid"), "adorderid", "left_semi"
    )
    activity = materialize(
        with_identity(events, identities, "left")
        .select("log_id", "adorderid", "identity_id", "requestmode")
        .distinct()
        .groupBy("adorderid", "identity_id")
        .agg(
            expr("count_if(requestmode = 2) AS shows"),
            expr("count_if(requestmode = 3) AS clicks"),
        )
    )
    order_totals = activity.groupBy("adorderid").agg(expr("sum(shows) AS order_shows"))
    member_totals = (
        lookup_join(members, orders, "segment_id")
        .join(activity, ["adorderid", "identity_id"], "left")
        .groupBy("segment_id")
        .agg(
            expr("count(*) AS member_count"),
            expr("sum(shows) AS member_shows"),
            expr("sum(clicks) AS member_clicks"),
        )
    )
    count_cols = ["member_count", "order_shows", "member_shows", "member_clicks"]
    return (
        orders.join(member_totals, "segment_id", "left")
        .join(order_totals, "adorderid", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "segment_id",
            *count_cols,
            "try_divide(member_shows, order_shows) AS on_target_rate",
            "try_divide(member_clicks, member_shows) AS member_click_rate",
        )
    )


def compute_tag_affinity(
    members: DataFrame,
    weights: DataFrame,
    identities: DataFrame,
    top_n: int = 10,
    min_members: int = 5,
) -> DataFrame:
    """Return each segment's top tags by lift. Expects materialized ``members`` and ``weights``.

    ``lift`` is a tag's share among the members divided by its share among all identities.
    """
    total_identities = get_distinct_identities(identities).count()
    tag_counts = weights.groupBy("kind", "tag").agg(expr("count(*) AS holders"))
    segment_sizes = members.groupBy("segment_id").agg(expr("count(*) AS size"))
    candidates = (
        lookup_join(weights, members.select("identity_id", "segment_id"), "identity_id")
        .groupBy("segment_id", "kind", "tag")
        .agg(expr("count(*) AS member_count"))
        .filter(f"member_count >= {min_members}")
        .join(tag_counts, ["kind", "tag"])
    )
    # Within a segment, ranking by this ratio is equivalent to ranking by lift. Unlike a double, its
    # 25 decimal places distinguish any two ratios of counts below 10^12.
    member_ratio = expr(
        "CAST(member_count AS decimal(24, 12)) / CAST(holders AS decimal(12, 0))"
    )
    order = [member_ratio.desc(), desc("member_count"), "kind", "tag"]
    lift_sql = (
        f"(member_count / size) / try_divide(holders, {total_identities}) AS lift"
    )
    return (
        top_n_per_group(candidates, ["segment_id"], order, top_n, "tag_rank")
        .join(segment_sizes, "segment_id")
        .selectExpr("segment_id", "tag_rank", "kind", "tag", "member_count", lift_sql)
    )

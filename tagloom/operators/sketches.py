"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling every id."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, xxhash64

from tagloom.functions.device_ids import ID_COLUMNS, id_values
from tagloom.functions.funnel import is_finite_sql, sum_measures
from tagloom.operators.areas import with_area
from tagloom.operators.identity import filter_device_rows
from tagloom.operators.profiles import count_tags
from tagloom.operators.reports import PLACE_KEYS, rollup_by_place
from tagloom.operators.segments import MATCH_ALL_TAG_EXPRS, explode_rule_conditions
from tagloom.operators.skew import lookup_join, repartition_for_parallelism
from tagloom.operators.tagging import explode_tags

# The standard error is 0.8% with 2^14 HyperLogLog registers and 0.55% with 2^15 Theta entries.
HLL_BITS = 14
THETA_BITS = 15

_DEVICE_SKETCH_SQL = f"hll_sketch_agg(main_id, {HLL_BITS}) AS devices"
_REACH_ESTIMATE_SQL = "hll_sketch_estimate(hll_union_agg(devices))"

# Frequent-items sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def _sort_key(*columns: str) -> Column:
    """Return a hash of ``columns`` to use as the leading grouping key.

    Spark uses sort-based aggregation when building many sketches, which is fast only if the leading key
    resolves the comparisons.
    """
    return xxhash64(*columns).alias("_sort_key")


def region_reach(log: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct main id counts per city, per region and overall."""
    city_sketches = (
        filter_device_rows(log)
        .groupBy(*PLACE_KEYS)
        .agg(expr("count(*) AS row_count"), expr(_DEVICE_SKETCH_SQL))
    )
    return rollup_by_place(
        city_sketches,
        *sum_measures("row_count"),
        expr(f"{_REACH_ESTIMATE_SQL} AS reach"),
    ).fillna(0, ["row_count"])


def build_daily_tag_sketches(log: DataFrame, library: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``devices`` and an exact ``row_count`` per tag and ``event_date``."""
    device_rows = repartition_for_parallelism(
        filter_device_rows(log.filter("ts IS NOT NULL")), "log_id"
    )
    rows_with_area = with_area(device_rows, library).selectExpr(
        "*", "date(ts) AS event_date"
    )
    return (
        explode_tags(rows_with_area, ["main_id", "event_date"])
        .groupBy(_sort_key("tag", "event_date"), "kind", "tag", "event_date")
        .agg(expr("count(*) AS row_count"), expr(_DEVICE_SKETCH_SQL))
        .drop("_sort_key")
    )


def estimate_reach_between(
    daily_sketches: DataFrame, first_date, last_date
) -> DataFrame:
    """Return each tag's row count and estimated device reach over an inclusive date range."""
    sketches_in_range = daily_sketches.filter(
        col("event_date").between(first_date, last_date)
    )
    return sketches_in_range.groupBy("kind", "tag").agg(
        *sum_measures("row_count"), expr(f"{_REACH_ESTIMATE_SQL} AS reach")
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Return each daily sketch's row count and its tag's estimated reach over a trailing window of ``days`` days."""
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy("kind", "tag", expr("date_add(event_date, age) AS event_date"))
        .agg(
            expr("sum(if(age = 0, row_count, NULL)) AS row_count"),
            expr(f"{_REACH_ESTIMATE_SQL} AS reach_{days}d"),
        )
        .filter("row_count IS NOT NULL")
    )


def build_audience_sketches(
    log: DataFrame, library: DataFrame, max_weight: int
) -> DataFrame:
    """Build a Theta sketch of main ids per tag and ``weight``.

    Weights are capped at ``max_weight``, which bounds the number of sketches per tag and is the highest
    ``min_weight`` they support. An additional match-all sketch contains every main id.
    """
    device_rows = filter_device_rows(log)
    weights = count_tags(
        with_area(repartition_for_parallelism(device_rows, "log_id"), library),
        ["main_id"],
    )
    return (
        weights.unionByName(
            device_rows.selectExpr("main_id", *MATCH_ALL_TAG_EXPRS, "0 AS weight")
        )
        .withColumn("weight", expr(f"int(least(weight, {max_weight}))"))
        .groupBy(_sort_key("tag", "weight"), "kind", "tag", "weight")
        .agg(expr(f"theta_sketch_agg(main_id, {THETA_BITS}) AS devices"))
        .drop("_sort_key")
    )


def estimate_segment_sizes(sketches: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rule's ``estimated_size`` using only the output of ``build_audience_sketches``.

    A rule is an intersection of clauses: one per required tag, and one for the union of its optional tags.
    """
    clauses = (
        lookup_join(sketches, explode_rule_conditions(rules), ["kind", "tag"])
        .filter("weight >= min_weight")
        .selectExpr(
            "segment_id",
            "devices",
            "required_count + int(needs_optional) AS clause_count",
            "stack(2, required, kind || ':' || tag, optional, 'any') AS (applies, clause)",
        )
        .filter("applies")
        .groupBy("segment_id", "clause_count", "clause")
        .agg(expr(f"theta_union_agg(devices, {THETA_BITS}) AS devices"))
    )
    size_sql = "if(count(*) = max(clause_count), theta_sketch_estimate(theta_intersection_agg(devices)), 0)"
    segment_sizes = clauses.groupBy("segment_id").agg(
        expr(f"{size_sql} AS estimated_size")
    )
    return (
        rules.select("segment_id")
        .join(segment_sizes, "segment_id", "left")
        .fillna(0, ["estimated_size"])
    )


def estimate_win_price_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate win price percentiles per ad space type within 0.01% rank error, with the exact count, min and max."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        log.filter(f"iswin = 1 AND {is_finite_sql('winprice')}")
        .groupBy("adspacetype")
        .agg(
            expr("count(*) AS win_count"),
            expr("min(winprice) AS min_price"),
            expr("max(winprice) AS max_price"),
            expr(
                f"percentile_approx(winprice, array({quantiles_sql}), 10000) AS prices"
            ),
        )
        .selectExpr(
            "*",
            *(
                f"prices[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
        .drop("prices")
    )


def find_heavy_hitter_ids(log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find id values present in at least 1 / ``one_in`` of the rows. Values below half that threshold are never returned.

    ``estimated_rows`` never underestimates, and overestimates by less than half the threshold. A frequent-items
    sketch with m counters has an error of at most 3.5 / m of its input size, here up to twelve values per row.
    """
    row_count = log.count()
    top_k = 2 * one_in * len(ID_COLUMNS)
    num_counters = math.ceil(3.5 * top_k)
    return (
        log.select(
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
            explode(id_values()).alias("value"),
        )
        .groupBy("group")
        .agg(expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"))
        # Combining zero sketches raises an error. Grouping by a constant yields no groups for empty input.
        .groupBy(lit(True))
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
            )
        )
        .selectExpr("inline_outer(top) AS (id_value, estimated_rows)")
        .filter(f"estimated_rows * {one_in} >= {row_count}")
    )

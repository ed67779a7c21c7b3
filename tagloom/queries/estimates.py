"""Approximate queries based on sketches. The SQL statements compute the exact reference values."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.sketches import (
    find_heavy_hitter_ids,
    region_reach,
    estimate_rolling_reach,
    estimate_win_price_quantiles,
)
from tagloom.plans.sketches import (
    estimate_audience_sizes,
    summarize_daily_reach,
    summarize_tag_holders,
)
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import rule_match_sql, build_query


def approx_region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count per city, per region and overall."""
    return region_reach(Inputs(spark, data_dir).log)


EXACT_REGION_REACH_SQL = build_query("""
    SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS rollup_level,
           region, city, count(*) AS row_count, count(DISTINCT main_id) AS reach
    FROM log_rows WHERE main_id IS NOT NULL GROUP BY ROLLUP (region, city)""")


def approx_tag_reach_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 7-day device reach per tag and day from stored daily sketches."""
    return estimate_rolling_reach(
        Inputs(spark, data_dir).result_of(summarize_daily_reach), days=7
    )


EXACT_TAG_REACH_WEEKLY_SQL = build_query(
    """
    SELECT kind, tag, day + later::INT AS event_date, count(*) FILTER (later = 0) AS row_count,
           count(DISTINCT main_id) AS reach_7d
    FROM dated_tags, range(7) days(later) GROUP BY ALL HAVING row_count > 0""",
    dated_tags="""
        SELECT t.*, ts::DATE AS day FROM row_tags t JOIN log_rows USING (row_key)
        WHERE ts IS NOT NULL AND t.main_id IS NOT NULL""",
)


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices matching each audience rule from stored per-tag sketches."""
    inputs = Inputs(spark, data_dir)
    max_weight = inputs.rules.selectExpr("greatest(max(min_weight), 1)").first()[0]
    summaries_location = inputs.run(summarize_tag_holders, max_weight=max_weight)
    return inputs.result_of(estimate_audience_sizes, summaries=summaries_location)


EXACT_AUDIENCE_SIZE_SQL = build_query(
    f"""
    SELECT segment_id, count(main_id) FILTER ({rule_match_sql("held")}) AS size,
           count(main_id) FILTER (held IS NOT NULL OR {rule_match_sql("held")}) AS candidates
    FROM audience_rules CROSS JOIN (SELECT DISTINCT main_id FROM log_rows)
    LEFT JOIN holdings USING (segment_id, main_id) GROUP BY ALL""",
    holdings="""
        SELECT segment_id, main_id, list(kind || chr(0) || tag) AS held
        FROM (SELECT main_id, kind, tag, count(*) AS weight FROM row_tags GROUP BY ALL)
        JOIN rule_tags USING (kind, tag) WHERE weight >= least_weight GROUP BY ALL""",
)


def approx_winprice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the win price per ad space type."""
    return estimate_win_price_quantiles(Inputs(spark, data_dir).log)


SORTED_WIN_PRICES_SQL = """
    SELECT adspacetype, list(winprice ORDER BY winprice) AS prices
    FROM ad_log WHERE iswin = 1 AND isfinite(winprice) GROUP BY ALL"""


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for heavy hitters: ids in at least 0.1% of rows, such as placeholders and bots."""
    return find_heavy_hitter_ids(Inputs(spark, data_dir).log)


ID_ROW_COUNTS_SQL = build_query(
    "SELECT id_value, count(DISTINCT row_key) AS row_count FROM row_ids GROUP BY ALL"
)

"""Queries for traffic and ad funnel reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.funnel import cast_money_to_bigint
from tagloom.operators.reports import aggregate_funnel_by_area, funnel_with_subtotals
from tagloom.plans.reports import (
    DAILY_REPORTS,
    DIMENSION_REPORTS,
    Report,
    publish_ads_region_report,
    publish_region_report,
    register_funnel_views,
    restate_region_report,
    run_reports,
)
from tagloom.queries.inputs import RUN_DATE, Inputs
from tagloom.queries.shared_sql import MEASURES, RATES, build_query
from tagloom.sources.scratch import new_scratch_location
from tagloom.sources.tables import sibling_location, require_table
from tagloom.streaming.reports import stream_hourly_funnel, stream_region_counts

_NON_NULL_KEY_ROWS = "ad_log WHERE region IS NOT NULL AND city IS NOT NULL"
_ACTIVE_CONDITION = (
    "least(success_rtx_cnt, join_rtx_cnt, media_click_cnt, ad_click_cnt) > 0"
)


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's published table of log rows per region and city."""
    return Inputs(spark, data_dir).result_of(publish_region_report)


REGION_REPORT_SQL = f"""
    SELECT DATE '{RUN_DATE}' AS report_date, region, city, count(*) AS count FROM {_NON_NULL_KEY_ROWS} GROUP BY ALL"""


def ads_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's published table of funnel measures and rates, for cities that have bids, wins and clicks."""
    return Inputs(spark, data_dir).result_of(publish_ads_region_report)


ADS_REGION_REPORT_SQL = f"""
    SELECT DATE '{RUN_DATE}' AS report_date, region, city, {MEASURES}, {RATES}
    FROM {_NON_NULL_KEY_ROWS} GROUP BY region, city HAVING {_ACTIVE_CONDITION}"""


def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both daily reports for every date in the log and return their measures in long format."""
    output_dir = new_scratch_location(spark, "reports")
    run_reports(spark, data_dir, output_dir, DAILY_REPORTS)

    def unpivot_report(report: Report) -> DataFrame:
        measures = [name for name in report.spec.names if name not in report.spec.key]
        stack_args = ", ".join(f"'{name}', double({name})" for name in measures)
        return require_table(spark, f"{output_dir}/{report.target}").selectExpr(
            f"'{report.target}' AS report",
            *report.spec.key,
            f"stack({len(measures)}, {stack_args}) AS (measure, amount)",
        )

    return reduce(DataFrame.unionByName, map(unpivot_report, DAILY_REPORTS))


DAILY_REPORTS_SQL = f"""
    SELECT 'report_data_region' AS report, received_at::DATE AS report_date, region, city,
           'count' AS measure, count(*)::DOUBLE AS amount
    FROM {_NON_NULL_KEY_ROWS} GROUP BY ALL
    UNION ALL
    SELECT 'report_ads_region', report_date, region, city, measure, amount FROM (
        SELECT received_at::DATE AS report_date, region, city, {MEASURES}, {RATES}
        FROM {_NON_NULL_KEY_ROWS} GROUP BY report_date, region, city HAVING {_ACTIVE_CONDITION}
    ) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (report_date, region, city))))"""


def ads_region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 funnel measures by region and city from the view exposed to SQL users."""
    register_funnel_views(Inputs(spark, data_dir).log)
    return spark.sql("SELECT * FROM ads_region_kpi")


ADS_REGION_KPI_SQL = f"SELECT region, city, {MEASURES} FROM ad_log GROUP BY ALL"


def ads_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures by city, with region subtotals and a grand total."""
    return funnel_with_subtotals(Inputs(spark, data_dir).log)


ADS_KPI_ROLLUP_SQL = f"""
    SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS rollup_level,
           region, city, {MEASURES}, {RATES}
    FROM ad_log GROUP BY ROLLUP (region, city)"""


def ads_dimension_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the funnel reports by channel, ad space type and ad platform, and return their union."""
    output_dir = new_scratch_location(spark, "reports")
    run_reports(
        spark,
        data_dir,
        output_dir,
        DIMENSION_REPORTS,
        as_of=Inputs(spark, data_dir).run_date,
    )
    report_dfs = [
        require_table(spark, f"{output_dir}/{report.target}")
        for report in DIMENSION_REPORTS
    ]
    return reduce(DataFrame.unionByName, report_dfs).drop("report_date")


ADS_DIMENSION_REPORTS_SQL = f"""
    SELECT dimension, dimension_value, {MEASURES}, {RATES} FROM (
        SELECT *, unnest(['channelid', 'adspacetype', 'adplatformproviderid']) AS dimension,
               unnest([channelid, adspacetype::VARCHAR, adplatformproviderid::VARCHAR]) AS dimension_value
        FROM ad_log)
    GROUP BY dimension, dimension_value"""


def ads_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel measures and spend by business area."""
    inputs = Inputs(spark, data_dir)
    return aggregate_funnel_by_area(inputs.log, inputs.library)


ADS_AREA_REPORT_SQL = build_query(
    f"""
    SELECT area_name, count(*) AS row_count, {MEASURES}
    FROM (SELECT *, unnest(list_distinct(names)) AS area_name FROM located_rows) GROUP BY ALL"""
)


def late_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily city counts that were restated because of late-arriving rows."""
    return require_table(
        spark,
        sibling_location(Inputs(spark, data_dir).run(restate_region_report), "changes"),
    )


LATE_REPORT_RESTATEMENT_SQL = f"""
    SELECT ts::DATE AS event_date, region, city, count(*) FILTER (received_at::DATE <= ts::DATE) AS first_count,
           count(*) AS final_count, max(received_at::DATE) AS last_received
    FROM {_NON_NULL_KEY_ROWS} AND ts IS NOT NULL GROUP BY ALL HAVING first_count != final_count"""


def stream_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return row counts by event date, region and city."""
    return Inputs(spark, data_dir).result_of(stream_region_counts)


STREAM_REGION_REPORT_SQL = f"""
    SELECT coalesce(ts, received_at)::DATE AS report_date, region, city, count(*) AS count
    FROM {_NON_NULL_KEY_ROWS} GROUP BY ALL"""


def stream_ads_kpi_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and aggregate the funnel by hour and region, dropping duplicates and rows over an hour late."""
    return cast_money_to_bigint(Inputs(spark, data_dir).result_of(stream_hourly_funnel))


STREAM_ADS_KPI_HOURLY_SQL = f"""
    SELECT date_trunc('hour', ts) AS hour_start, region, count(*) AS row_count, {MEASURES}
    FROM (SELECT DISTINCT * FROM ad_log) WHERE received_at <= ts + INTERVAL 60 MINUTE GROUP BY ALL"""

"""Queries for log ingestion, data quality and row-level enrichment."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.geohash import with_geohash
from tagloom.operators.areas import with_area
from tagloom.operators.identity import explode_ids, main_ids
from tagloom.operators.log_quality import compute_id_coverage
from tagloom.operators.tagging import explode_tags, tag_texts_with_nulls
from tagloom.plans.log import check_log, load_log, reject_rows_without_id
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import IDS, non_blank_sql, items, build_query
from tagloom.sources.schemas import LOG
from tagloom.streaming.log import get_file_load_stats, stream_log


def log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw collector lines into typed rows, keeping the last well-formed line per log id."""
    return (
        Inputs(spark, data_dir)
        .result_of(load_log)
        .selectExpr("log_id", "line_id", *LOG.names[1:])
    )


LOG_LOAD_SQL = build_query("SELECT * EXCLUDE (source_file) FROM loaded_lines")


def stream_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines as a stream and count the loaded, superseded and rejected lines per source file."""
    return get_file_load_stats(spark, Inputs(spark, data_dir).run(stream_log))


STREAM_LOG_LOAD_SQL = build_query(
    """
    SELECT t.source_file, count(*) AS line_count, count(w.line_id) AS loaded,
           count(*) FILTER (accepted AND w.line_id IS NULL) AS superseded, count(*) FILTER (NOT accepted) AS rejected
    FROM typed_lines t LEFT JOIN loaded_lines w ON w.line_id = t.line_id GROUP BY ALL"""
)


def log_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log schema and count null, blank and invalid values per column."""
    return Inputs(spark, data_dir).result_of(check_log)


LOG_COLUMN_CHECK_SQL = f"""
    SELECT column_name, count(is_row) AS row_count, count(is_row) - count(value) AS null_count,
           count(*) FILTER (NOT {non_blank_sql("value")}) AS blank_count,
           count(*) FILTER (CASE
               WHEN column_name = 'longitude' THEN number NOT BETWEEN -180 AND 180
               WHEN column_name = 'latitude' THEN number NOT BETWEEN -90 AND 90
               WHEN column_name IN ('requestmode', 'processnode') THEN number NOT BETWEEN 1 AND 3
               WHEN column_name IN ('iseffective', 'isbilling', 'isbid', 'iswin') THEN number NOT IN (0, 1)
               WHEN column_name IN ('winprice', 'adpayment') THEN number < 0 OR NOT isfinite(number)
           END) AS invalid_count
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number
          FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM ad_log UNION ALL BY NAME SELECT NULL AS is_row)
          UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row)))))
    GROUP BY ALL"""


def channel_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per channel that can't be profiled because their ids are missing, hashed or placeholders."""
    inputs = Inputs(spark, data_dir)
    return compute_id_coverage(inputs.log, inputs.denylist)


CHANNEL_ID_COVERAGE_SQL = build_query("""
    SELECT channelid, count(*) AS row_count, count(*) - count(main_id) AS rows_without_id,
           count(*) FILTER (hashed) AS hashed_only_rows, count(*) FILTER (denied) AS denied_only_rows,
           count(DISTINCT main_id) AS main_id_count
    FROM log_rows LEFT JOIN (
        SELECT row_key, bool_and(priority % 3 != 1) AS hashed,
               bool_and(coalesce(id_value IN (SELECT id_value FROM id_denylist), false)) AS denied
        FROM row_ids GROUP BY ALL) USING (row_key)
    GROUP BY ALL""")


def log_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's 8-character geohash, or null if its coordinates are missing or invalid."""
    return with_geohash(Inputs(spark, data_dir).log).select("log_id", "geohash")


LOG_GEOHASH_SQL = build_query("SELECT log_id, geohash FROM log_rows")


def log_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each log row with the business areas for its geohash cell, if any."""
    inputs = Inputs(spark, data_dir)
    return with_area(inputs.log, inputs.library).select(
        "log_id", "geohash", "area", "in_library"
    )


LOG_WITH_AREA_SQL = build_query(
    "SELECT log_id, geohash, area, in_library FROM located_rows"
)


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each log row into its non-blank device ids, with type and priority."""
    return explode_ids(Inputs(spark, data_dir).log, "log_id")


ROW_IDS_SQL = build_query("SELECT log_id, id_type, priority, id_value FROM row_ids")


def row_main_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's main id. Rows without ids are flagged and written in full to a rejects table."""
    inputs = Inputs(spark, data_dir)
    inputs.run(reject_rows_without_id)
    return main_ids(inputs.log)


ROW_MAIN_ID_SQL = build_query("""
    SELECT log_id, main_id, id_type, coalesce(id_count, 0)::INT AS id_count, id_count IS NULL AS rejected
    FROM log_rows LEFT JOIN (
        SELECT row_key, arg_min(id_type, priority) AS id_type, count(*) AS id_count FROM row_ids GROUP BY ALL
    ) USING (row_key)""")


def rows_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejects table: full log rows that can't be profiled because they have no device id."""
    return Inputs(spark, data_dir).result_of(reject_rows_without_id)


ROWS_WITHOUT_ID_SQL = (
    f"SELECT * FROM ad_log WHERE NOT {non_blank_sql(f'concat({IDS})')}"
)


def row_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each log row into audience tags of all eight kinds, each with weight 1."""
    inputs = Inputs(spark, data_dir)
    return explode_tags(with_area(inputs.log, inputs.library), ["log_id"]).selectExpr(
        "*", "1 AS weight"
    )


ROW_TAGS_SQL = build_query("SELECT log_id, kind, tag, 1 AS weight FROM row_tags")


def row_tags_literal_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's tags in the legacy format, where a null attribute yields a tag such as GDnull."""
    inputs = Inputs(spark, data_dir)
    return with_area(inputs.log, inputs.library).select(
        "log_id", tag_texts_with_nulls().alias("tags")
    )


ROW_TAGS_LITERAL_NULLS_SQL = build_query(f"""
    SELECT log_id, list_sort(list_distinct(
        ['AD' || coalesce(adspacetype::VARCHAR, 'null'), 'CH' || coalesce(channelid, 'null'),
         'PN' || coalesce(region, 'null'), 'CN' || coalesce(city, 'null'),
         'GD' || coalesce(sex, 'null'), 'AG' || coalesce(age, 'null')]
        || ['KW' || word FOR word IN {items("keywords")}] || ['A' || name FOR name IN names])) AS tags
    FROM located_rows""")

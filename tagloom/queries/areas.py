"""Queries on the business-area library."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.areas import (
    build_area_directory,
    library_coverage,
    parse_replies,
    pending_cells,
    propose_from_neighbours,
    register_fetch_area,
)
from tagloom.operators.skew import repartition_for_parallelism
from tagloom.plans.areas import (
    read_library_with_origin,
    build_area_library,
    check_area_updates,
    correct_area_library,
)
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import GRID_COORDINATES, items, build_query
from tagloom.sources.tables import sibling_location, require_table
from tagloom.streaming.areas import stream_lookup_queue, stream_replies_into_library


def pending_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that still need geocoding, each with lookup coordinates and its traffic volume."""
    inputs = Inputs(spark, data_dir)
    return pending_cells(inputs.log, inputs.library)


PENDING_AREAS_SQL = build_query("SELECT * FROM pending")


def stream_pending_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of cells to geocode after streaming the entire log."""
    return Inputs(spark, data_dir).result_of(stream_lookup_queue)


def parse_area_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each geocoder reply into comma-separated area names, or flag it as failed or malformed."""
    parsed = parse_replies(
        repartition_for_parallelism(Inputs(spark, data_dir).replies, "reply_id")
    )
    return parsed.select("reply_id", "geohash", "outcome", "area").distinct()


PARSE_AREA_REPLIES_SQL = build_query(
    "SELECT reply_id, geohash, outcome, area FROM read_replies"
)


def pending_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each pending cell in the stored geocoder replies using the ``fetch_area`` SQL function."""
    inputs = Inputs(spark, data_dir)
    register_fetch_area(inputs.replies)
    lookup_sql = (
        "SELECT geohash, reason, fetch_area(longitude, latitude) AS area FROM {pending}"
    )
    return spark.sql(lookup_sql, pending=pending_cells(inputs.log, inputs.library))


PENDING_AREA_LOOKUP_SQL = build_query(
    "SELECT geohash, reason, area FROM pending LEFT JOIN best_replies USING (geohash)"
)


def area_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the library from scratch, assigning every cell in the log the area from its best reply."""
    return (
        Inputs(spark, data_dir)
        .result_of(build_area_library, library=None)
        .select("geohash", "area")
    )


AREA_FULL_BUILD_SQL = build_query(
    """
    SELECT DISTINCT geohash, area FROM log_rows LEFT JOIN best_replies USING (geohash) WHERE geohash IS NOT NULL"""
)


def area_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored library after geocoding only the log's new and unresolved cells."""
    return read_library_with_origin(
        spark, Inputs(spark, data_dir).run(build_area_library)
    ).select("geohash", "area", "origin")


EXTENDED_LIBRARY_SQL = """
    SELECT geohash, area, if(reason = 'absent', 'inserted', 'retried') AS origin
    FROM pending LEFT JOIN best_replies USING (geohash)
    UNION ALL SELECT geohash, area, 'kept' FROM business_area ANTI JOIN pending USING (geohash)"""
AREA_INCREMENTAL_BUILD_SQL = build_query(EXTENDED_LIBRARY_SQL)


def stream_area_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the library after streaming all replies into it, with the source reply ID for each area."""
    return (
        Inputs(spark, data_dir)
        .result_of(stream_replies_into_library)
        .select("geohash", "area", "reply_id")
    )


STREAM_AREA_LIBRARY_SQL = build_query("""
    SELECT geohash, if(outcome = 'parsed' OR stored.area IS NULL, reply.area, stored.area) AS area,
           if(outcome = 'parsed' OR stored.area IS NULL, reply_id, NULL) AS reply_id
    FROM business_area stored FULL JOIN best_replies reply USING (geohash)""")


def update_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, duplicate and conflicting keys that prevent writing the batch of corrections as is."""
    return require_table(
        spark,
        sibling_location(Inputs(spark, data_dir).run(check_area_updates), "violations"),
    )


UPDATE_KEY_VIOLATIONS_SQL = """
    SELECT geohash,
           CASE WHEN geohash IS NULL THEN 'null_key' WHEN count(DISTINCT [area]) = 1 THEN 'repeated_key'
                ELSE 'conflicting_key' END AS violation,
           count(*) AS row_count, min(update_id) AS first_update_id
    FROM area_updates GROUP BY geohash HAVING geohash IS NULL OR count(*) > 1"""


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the library after upserting the latest correction for each cell."""
    return (
        Inputs(spark, data_dir)
        .result_of(correct_area_library)
        .select("geohash", "area", "update_id")
    )


KEYED_UPSERT_SQL = """
    SELECT geohash, area, update_id FROM (SELECT * FROM area_updates UNION ALL BY NAME SELECT * FROM business_area)
    WHERE geohash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each city's traffic that maps to a named area, with the rest broken down by reason."""
    inputs = Inputs(spark, data_dir)
    return library_coverage(inputs.log, inputs.library)


AREA_COVERAGE_SQL = build_query("""
    SELECT region, city, count(*) AS row_count, count(*) - count(geohash) AS no_cell_rows,
           count(geohash) FILTER (area IS NULL) AS pending_rows, count(area) FILTER (len(names) = 0) AS no_area_rows,
           count(*) FILTER (len(names) > 0) AS named_rows,
           count(DISTINCT geohash) FILTER (area IS NULL) AS pending_cells, named_rows / row_count AS coverage
    FROM located_rows GROUP BY region, city""")


def area_neighbor_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose areas for pending cells by majority vote of the adjacent cells in the library."""
    inputs = Inputs(spark, data_dir)
    return propose_from_neighbours(
        pending_cells(inputs.log, inputs.library), inputs.library
    )


AREA_NEIGHBOR_FILL_SQL = build_query(
    """
    SELECT geohash, len(lists)::INT AS donor_count, coalesce(array_to_string(list_sort(
        [name FOR name IN list_distinct(flatten(lists))
         IF 2 * len([names FOR names IN lists IF list_contains(names, name)]) > len(lists)]), ','), '') AS area
    FROM (SELECT around.geohash, list(names) AS lists FROM around JOIN donors USING (x, y) GROUP BY ALL)""",
    around=f"""
        SELECT geohash, (x + east + 1048576) % 1048576 AS x, y + north AS y
        FROM (SELECT geohash, {GRID_COORDINATES} FROM pending), range(-1, 2) e(east), range(-1, 2) n(north)""",
    donors=f"""
        SELECT {GRID_COORDINATES}, {items("area")} AS names FROM business_area
        WHERE len(names) > 0 AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{8}}')""",
)


def area_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business area with its cell count, bounding box and centroid."""
    return build_area_directory(Inputs(spark, data_dir).library)


AREA_EXTENTS_SQL = f"""
    SELECT area_name, count(*) AS cell_count,
           min(x * 360 / 1048576 - 180) AS west, max((x + 1) * 360 / 1048576 - 180) AS east,
           min(y * 180 / 1048576 - 90) AS south, max((y + 1) * 180 / 1048576 - 90) AS north,
           avg((2 * x + 1) * 180 / 1048576 - 180) AS center_longitude,
           avg((2 * y + 1) * 90 / 1048576 - 90) AS center_latitude
    FROM (SELECT {GRID_COORDINATES}, unnest(list_distinct({items("area")})) AS area_name
          FROM business_area WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{8}}'))
    GROUP BY ALL"""

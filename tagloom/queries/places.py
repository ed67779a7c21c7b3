"""Queries for location and mobility analytics."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.places import (
    find_colocated_pairs,
    compute_footfall,
    find_hotspots,
    compute_traffic_density,
    count_area_transitions,
    get_most_visited_cells,
)
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import components, build_query


def geohash_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and clicks per cell at geohash lengths 4, 6 and 8, using the ``geohash`` SQL function."""
    return compute_traffic_density(Inputs(spark, data_dir).log)


GEOHASH_DENSITY_SQL = build_query(
    """
    SELECT geohash_length, left(r.geohash, geohash_length) AS geohash, count(*) AS row_count,
           count(*) FILTER (requestmode = 3 AND iseffective = 1) AS click_count
    FROM log_rows r, (VALUES (4), (6), (8)) lengths(geohash_length) WHERE r.geohash IS NOT NULL GROUP BY ALL"""
)


def area_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and first-time visitors per business area, deduplicated by identity."""
    inputs = Inputs(spark, data_dir)
    return compute_footfall(inputs.log, inputs.library, inputs.identities)


AREA_FOOTFALL_SQL = build_query("""
    SELECT area_name, ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT identity_id) AS visitors,
           count(DISTINCT identity_id) FILTER (ts = first_ts) AS new_visitors
    FROM (SELECT *, min(ts) OVER (PARTITION BY area_name, identity_id) AS first_ts
          FROM (SELECT identity_id, ts, unnest(list_distinct(names)) AS area_name FROM unique_rows))
    WHERE ts IS NOT NULL AND identity_id IS NOT NULL GROUP BY ALL""")


def area_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between business areas within six hours, and the distinct identities making them."""
    inputs = Inputs(spark, data_dir)
    return count_area_transitions(inputs.log, inputs.library, inputs.identities)


AREA_TRANSITIONS_SQL = build_query("""
    SELECT from_area, to_area, count(*) AS move_count, count(DISTINCT identity_id) AS identity_count FROM (
        SELECT identity_id, ts, names[1] AS to_area, lag(names[1]) OVER w AS from_area, lag(ts) OVER w AS left_at
        FROM unique_rows WHERE ts IS NOT NULL AND identity_id IS NOT NULL AND len(names) > 0
        WINDOW w AS (PARTITION BY identity_id ORDER BY ts, log_id))
    WHERE from_area != to_area AND ts <= left_at + INTERVAL 6 HOUR GROUP BY ALL""")


def identity_usual_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's most visited geohash cell, ranked by distinct days."""
    inputs = Inputs(spark, data_dir)
    return get_most_visited_cells(inputs.log, inputs.library, inputs.identities)


IDENTITY_USUAL_CELL_SQL = build_query(
    """
    SELECT identity_id, geohash, count(DISTINCT ts::DATE) AS day_count, count(*) AS row_count, area
    FROM unique_rows WHERE ts IS NOT NULL AND identity_id IS NOT NULL AND geohash IS NOT NULL
    GROUP BY identity_id, geohash, area
    QUALIFY row_number() OVER (PARTITION BY identity_id ORDER BY day_count DESC, row_count DESC, geohash) = 1"""
)


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate business areas: clusters of adjacent cells with at least three devices per cell."""
    return find_hotspots(Inputs(spark, data_dir).log)


LOCATION_HOTSPOTS_SQL = build_query(
    f"""
    SELECT geohash, main_id_count, component AS hotspot_id, count(*) OVER (PARTITION BY component) AS hotspot_cells
    FROM busy JOIN {components("SELECT cells, unnest(cells) FROM touching")} ON node = geohash""",
    busy="""
        SELECT geohash, x, y, count(DISTINCT main_id) AS main_id_count FROM log_rows
        WHERE geohash IS NOT NULL GROUP BY ALL HAVING main_id_count >= 3""",
    touching="""
        SELECT [a.geohash, b.geohash] AS cells FROM busy a, range(-1, 2) e(east), range(-1, 2) n(north), busy b
        WHERE b.x = (a.x + east + 1048576) % 1048576 AND b.y = a.y + north""",
)


def colocated_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity pairs that share low-traffic cells and may be the same person or household."""
    inputs = Inputs(spark, data_dir)
    return find_colocated_pairs(inputs.log, inputs.identities)


COLOCATED_IDENTITIES_SQL = build_query(
    """
    SELECT a.identity_id AS identity_a, b.identity_id AS identity_b, count(*) AS shared_cells,
           count(*) / (max(a.cells) + max(b.cells) - count(*)) AS jaccard
    FROM quiet a JOIN quiet b ON a.geohash = b.geohash AND a.identity_id < b.identity_id
    GROUP BY ALL HAVING count(*) >= 2""",
    quiet="""
        SELECT *, count(*) OVER (PARTITION BY identity_id) AS cells FROM (
            SELECT geohash, identity_id FROM unique_rows WHERE geohash IS NOT NULL AND identity_id IS NOT NULL
            GROUP BY geohash, identity_id QUALIFY count(*) OVER (PARTITION BY geohash) <= 20)""",
)

"""Location analytics: traffic density, footfall, area transitions, hotspots and co-location."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode_outer, expr

from tagloom.functions.clock import MICROSECOND, epoch_micros
from tagloom.functions.device_ids import main_id
from tagloom.functions.funnel import CLICK
from tagloom.functions.geohash import (
    GRID_SIZE,
    grid_position,
    register_geohash,
    with_geohash,
)
from tagloom.functions.text import split_comma_list
from tagloom.operators.components import connected_components
from tagloom.operators.identity import filter_device_rows, join_identity, with_identity
from tagloom.operators.ordering import top_n_per_group, with_previous_row
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize


def compute_traffic_density(
    log: DataFrame, lengths: Sequence[int] = (4, 6, 8)
) -> DataFrame:
    """Count rows and clicks per geohash at each length. Also registers the ``geohash`` SQL function.

    The log is aggregated only at the highest precision; coarser cells are rolled up by prefix.
    """
    register_geohash(log.sparkSession)
    return log.sparkSession.sql(
        f"""
        WITH placed AS (
            SELECT geohash(longitude, latitude, {max(lengths)}) AS cell, {CLICK} AS is_click FROM {{log}}
        ), finest AS (
            SELECT cell, count(*) AS row_count, count_if(is_click) AS click_count
            FROM placed WHERE cell IS NOT NULL GROUP BY cell
        )
        SELECT geohash_length, left(cell, geohash_length) AS geohash,
               sum(row_count) AS row_count, sum(click_count) AS click_count
        FROM finest LATERAL VIEW explode(array({", ".join(map(str, sorted(set(lengths))))})) AS geohash_length
        GROUP BY ALL
        """,
        log=log,
    )


def _get_area_visits(
    log: DataFrame, library: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return log rows that have a timestamp, an identity and at least one area, with the areas in ``names``."""
    area_names = library.select(
        "geohash", split_comma_list("area").alias("names")
    ).filter("size(names) > 0")
    device_rows = filter_device_rows(log.filter("ts IS NOT NULL"))
    return join_identity(
        lookup_join(with_geohash(device_rows), area_names, "geohash"),
        identities,
        keys_like=device_rows,
    )


def compute_footfall(
    log: DataFrame, library: DataFrame, identities: DataFrame
) -> DataFrame:
    """Count rows, visitors and first-time visitors per business area and day."""
    return (
        _get_area_visits(log, library, identities)
        .selectExpr("log_id", "identity_id", "date(ts) AS event_date", "names")
        .distinct()
        .withColumn("area_name", explode_outer("names"))
        .groupBy("area_name", "identity_id", "event_date")
        .count()
        .selectExpr(
            "*",
            "min(event_date) OVER (PARTITION BY area_name, identity_id) AS first_date",
        )
        .groupBy("area_name", "event_date")
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS visitors"),
            expr("count_if(event_date = first_date) AS new_visitors"),
        )
    )


def count_area_transitions(
    log: DataFrame,
    library: DataFrame,
    identities: DataFrame,
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Count transitions and distinct identities per pair of areas, using each visit's first listed area."""
    visits = _get_area_visits(log, library, identities).select(
        "identity_id",
        epoch_micros("ts").alias("time"),
        "log_id",
        expr("names[0] AS area"),
    )
    return (
        with_previous_row(visits.distinct(), "identity_id", ["time", "log_id"])
        .filter(
            f"area != previous.area AND time - previous.time <= {max_gap // MICROSECOND}"
        )
        .groupBy(col("previous.area").alias("from_area"), col("area").alias("to_area"))
        .agg(
            expr("count(*) AS move_count"),
            expr("count(DISTINCT identity_id) AS identity_count"),
        )
    )


def get_most_visited_cells(
    log: DataFrame, library: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return each identity's top cell and its ``area``, ranked by distinct days and then by row count."""
    geohashed = with_geohash(log).filter("ts IS NOT NULL AND geohash IS NOT NULL")
    cell_visits = (
        with_identity(geohashed, identities)
        .selectExpr("log_id", "identity_id", "geohash", "date(ts) AS day")
        .distinct()
        .groupBy("identity_id", "geohash")
        .agg(expr("count(DISTINCT day) AS day_count"), expr("count(*) AS row_count"))
    )
    order = [desc("day_count"), desc("row_count"), "geohash"]
    top_cells = top_n_per_group(cell_visits, ["identity_id"], order, 1, "_rank")
    return lookup_join(
        top_cells, library, "geohash", "left", keys_like=geohashed
    ).select(*cell_visits.columns, "area")


def find_hotspots(log: DataFrame, min_devices: int = 3) -> DataFrame:
    """Label each cell that has at least ``min_devices`` distinct main ids with its cluster of adjacent dense cells."""
    dense_cells = materialize(
        with_geohash(log)
        .select("geohash", main_id())
        .filter("geohash IS NOT NULL")
        .groupBy("geohash")
        .agg(expr("count(DISTINCT main_id) AS main_id_count"))
        .filter(f"main_id_count >= {min_devices}")
    )
    # Cells are adjacent if and only if they share a corner, and each corner has at most four cells.
    corners = (
        dense_cells.select("geohash", *grid_position("geohash"))
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (east, north)")
        .groupBy(expr(f"(grid_column + east) % {GRID_SIZE}"), expr("grid_row + north"))
        .agg(expr("sort_array(collect_list(geohash)) AS members"))
    )
    labels = connected_components(corners).toDF("geohash", "hotspot_id")
    hotspot_sizes = labels.groupBy("hotspot_id").agg(expr("count(*) AS hotspot_cells"))
    return dense_cells.join(lookup_join(labels, hotspot_sizes, "hotspot_id"), "geohash")


def find_colocated_pairs(
    log: DataFrame, identities: DataFrame, max_visitors: int = 20, min_shared: int = 2
) -> DataFrame:
    """Find identity pairs that share at least ``min_shared`` cells, ignoring cells with over ``max_visitors`` visitors."""
    geohashed = with_geohash(log).filter("geohash IS NOT NULL")
    visits = (
        with_identity(geohashed, identities).select("geohash", "identity_id").distinct()
    )
    # Keeping max_visitors + 1 rows is enough to detect cells over the limit, and bounds the collected arrays.
    low_traffic_cells = materialize(
        top_n_per_group(visits, ["geohash"], ["identity_id"], max_visitors + 1, "_rank")
        .groupBy("geohash")
        .agg(expr("sort_array(collect_list(identity_id)) AS visitors"))
        .filter(f"size(visitors) <= {max_visitors}")
    )
    exploded = low_traffic_cells.selectExpr(
        "posexplode(visitors) AS (at, identity_a)", "visitors"
    )
    pairs = (
        exploded.selectExpr(
            "identity_a",
            "explode(slice(visitors, at + 2, size(visitors))) AS identity_b",
        )
        .groupBy("identity_a", "identity_b")
        .agg(expr("count(*) AS shared_cells"))
        .filter(f"shared_cells >= {min_shared}")
    )
    cell_counts = materialize(
        exploded.groupBy("identity_a").count().filter(f"count >= {min_shared}")
    )
    pairs_with_counts = pairs
    for side in "ab":
        side_counts = cell_counts.toDF(f"identity_{side}", f"cells_{side}")
        pairs_with_counts = lookup_join(
            pairs_with_counts, side_counts, f"identity_{side}", keys_like=pairs
        )
    return pairs_with_counts.selectExpr(
        "identity_a",
        "identity_b",
        "shared_cells",
        "shared_cells / (cells_a + cells_b - shared_cells) AS jaccard",
    )

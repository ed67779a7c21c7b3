"""The business-area library, which maps each geohash cell to the named areas that contain it.

A stored ``area`` is a comma-separated list of names. An empty string means that the cell was geocoded
and has no areas; null means that geocoding should be retried.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, size, struct

from tagloom.functions.geohash import (
    GRID_SIZE,
    cell_at,
    grid_position,
    is_valid_cell,
    register_geohash,
    with_geohash,
)
from tagloom.functions.json_text import parse_json_fields
from tagloom.functions.text import split_comma_list
from tagloom.operators.skew import lookup_join, repartition_for_parallelism

# A geocoding response can list its business areas in either of two fields.
_GEOCODE_RESPONSE_SCHEMA = {
    "regeocode": "struct<addressComponent: struct<businessAreas: variant>, businessAreas: variant>"
}


def with_area(
    log: DataFrame, library: DataFrame, positions_like: DataFrame | None = None
) -> DataFrame:
    """Add ``geohash``, the stored ``area`` and ``in_library`` without dropping or duplicating rows."""
    area_lookup = library.selectExpr("geohash", "area", "true AS in_library")
    keys_like = None if positions_like is None else with_geohash(positions_like)
    joined = lookup_join(with_geohash(log), area_lookup, "geohash", "left", keys_like)
    return joined.withColumn("in_library", isnotnull("in_library"))


def summarize_log_cells(log: DataFrame) -> DataFrame:
    """Return each cell in the log with the coordinates of its first row and its ``row_count``."""
    cells = (
        with_geohash(log)
        .groupBy("geohash")
        .agg(
            expr("min_by(longitude, log_id) AS longitude"),
            expr("min_by(latitude, log_id) AS latitude"),
            expr("count(*) AS row_count"),
        )
    )
    return cells.filter("geohash IS NOT NULL")


def find_cells_to_geocode(cells: DataFrame, library: DataFrame) -> DataFrame:
    """Return the cells that need geocoding, with a ``reason`` of ``absent`` or ``null_area``."""
    library_status = library.selectExpr("geohash", "area IS NOT NULL AS settled")
    unresolved = cells.join(library_status, "geohash", "left").filter(
        "settled IS NOT TRUE"
    )
    reason_sql = "if(settled IS NULL, 'absent', 'null_area') AS reason"
    return unresolved.selectExpr(
        "geohash", reason_sql, *(name for name in cells.columns if name != "geohash")
    )


def pending_cells(log: DataFrame, library: DataFrame) -> DataFrame:
    """Summarize the log's cells and return those that need geocoding, with the ``reason``."""
    return find_cells_to_geocode(summarize_log_cells(log), library)


def parse_replies(responses: DataFrame) -> DataFrame:
    """Parse geocoding responses, adding ``outcome`` and ``area``.

    A ``failed`` request yields an empty area. An ``unreadable`` body yields null, so the cell is retried.
    A ``parsed`` body yields the area names under ``addressComponent``, falling back to those under ``regeocode``.
    """
    extracted = responses.withColumn(
        "_answer", parse_json_fields("body", _GEOCODE_RESPONSE_SCHEMA)["regeocode"]
    ).selectExpr(
        *responses.columns,
        "_answer.addressComponent AS _address",
        "try_cast(_answer.addressComponent.businessAreas AS array<variant>) AS _inside",
        "try_cast(_answer.businessAreas AS array<variant>) AS _beside",
    )
    outcome_sql = """
        CASE WHEN http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'failed'
             WHEN _address IS NULL AND _beside IS NULL THEN 'unreadable' ELSE 'parsed' END"""
    raw_names_sql = "transform(coalesce(_inside, _beside, array()), item -> try_variant_get(item, '$.name', 'variant'))"
    names_sql = f"transform({raw_names_sql}, name -> if(schema_of_variant(name) = 'STRING', string(name), NULL))"
    area_sql = f"CASE outcome WHEN 'failed' THEN '' WHEN 'parsed' THEN array_join({names_sql}, ',') END AS area"
    return extracted.withColumn("outcome", expr(outcome_sql)).selectExpr(
        *responses.columns, "outcome", area_sql
    )


def _max_per_cell(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``columns`` from the top row of each cell, ranking by those columns in descending order."""
    return (
        rows.groupBy("geohash")
        .agg(F.max(struct(*columns)).alias("_best"))
        .select("geohash", "_best.*")
    )


def best_replies(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest parsed response for each cell, or its latest response if none was parsed."""
    return _max_per_cell(
        parsed_responses,
        expr("outcome = 'parsed' AS is_parsed"),
        "fetched_at",
        "reply_id",
        "area",
    )


def look_up(cells: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the geocoded ``area`` to a materialized table of cells. Cells without a response get null."""
    matching_responses = lookup_join(
        repartition_for_parallelism(responses, "reply_id"),
        cells.select("geohash"),
        "geohash",
        "left_semi",
    )
    return cells.join(
        best_replies(parse_replies(matching_responses)).select("geohash", "area"),
        "geohash",
        "left",
    )


def register_fetch_area(responses: DataFrame) -> None:
    """Register the SQL function ``fetch_area(longitude, latitude)``, which looks up a cell's area in ``responses``.

    Spark plans each call as a join on the cell, so call it on distinct cells rather than on individual log rows.
    """
    spark = responses.sparkSession
    best_responses = best_replies(
        parse_replies(repartition_for_parallelism(responses, "reply_id"))
    )
    best_responses.select("geohash", "area").createOrReplaceTempView("fetched_areas")
    register_geohash(spark)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION area_of_cell(cell STRING) RETURNS STRING
        RETURN (SELECT max(area) FROM fetched_areas WHERE geohash = cell)
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION fetch_area(longitude DOUBLE, latitude DOUBLE) RETURNS STRING
        RETURN area_of_cell(geohash(longitude, latitude))
    """)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the unmodified ``area`` and the ``update_id`` of each cell's latest update."""
    latest = _max_per_cell(
        updates.filter("geohash IS NOT NULL"), "updated_at", "update_id", "area"
    )
    return latest.select("geohash", "area", "update_id")


def library_coverage(log: DataFrame, library: DataFrame) -> DataFrame:
    """Count the rows per city that resolve to a named area, and break down the rest by reason."""
    cell_counts = with_geohash(log).groupBy("region", "city", "geohash").count()
    area_counts = library.filter("area IS NOT NULL").select(
        "geohash", size(split_comma_list("area")).alias("names")
    )
    is_pending = "geohash IS NOT NULL AND names IS NULL"
    return (
        cell_counts.join(area_counts, "geohash", "left")
        .groupBy("region", "city")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(geohash IS NULL, count, 0)) AS no_cell_rows"),
            expr(f"sum(if({is_pending}, count, 0)) AS pending_rows"),
            expr("sum(if(names = 0, count, 0)) AS no_area_rows"),
            expr("sum(if(names > 0, count, 0)) AS named_rows"),
            expr(f"count_if({is_pending}) AS pending_cells"),
        )
        .selectExpr("*", "named_rows / row_count AS coverage")
    )


def propose_from_neighbours(cells: DataFrame, library: DataFrame) -> DataFrame:
    """For cells adjacent to named cells (donors), propose the area names listed by more than half of the donors."""
    offsets_sql = ", ".join(
        f"{east}, {north}"
        for east in (-1, 0, 1)
        for north in (-1, 0, 1)
        if east or north
    )
    neighbours = (
        cells.select("geohash", *grid_position("geohash"))
        .selectExpr("*", f"stack(8, {offsets_sql}) AS (east, north)")
        .select(
            "geohash", cell_at("grid_column + east", "grid_row + north").alias("donor")
        )
    )
    donors = library.select(
        col("geohash").alias("donor"), split_comma_list("area").alias("names")
    )
    votes = (
        neighbours.join(donors.filter("size(names) > 0"), "donor")
        .groupBy("geohash")
        .agg(
            expr("int(count(*)) AS donor_count"),
            expr("sort_array(flatten(collect_list(names))) AS votes"),
        )
    )
    # Votes are sorted, so a name has a majority if it also appears donor_count // 2 positions later.
    majority_sql = "array_distinct(filter(votes, (name, at) -> name = get(votes, at + int(donor_count / 2))))"
    return votes.selectExpr(
        "geohash", "donor_count", f"array_join({majority_sql}, ',') AS area"
    )


def build_area_directory(library: DataFrame) -> DataFrame:
    """Return each business area with its cell count, its bounding box and the mean of its cell centres."""
    cell_width = f"{360 / GRID_SIZE!r}D"
    cell_height = f"{180 / GRID_SIZE!r}D"
    return (
        library.filter(is_valid_cell("geohash"))
        .select("area", *grid_position("geohash"))
        .withColumn("area_name", explode(split_comma_list("area")))
        .groupBy("area_name")
        .agg(
            expr("count(*) AS cell_count"),
            expr(f"min(grid_column) * {cell_width} - 180 AS west"),
            expr(f"(max(grid_column) + 1) * {cell_width} - 180 AS east"),
            expr(f"min(grid_row) * {cell_height} - 90 AS south"),
            expr(f"(max(grid_row) + 1) * {cell_height} - 90 AS north"),
            expr(f"(avg(grid_column) + 0.5D) * {cell_width} - 180 AS center_longitude"),
            expr(f"(avg(grid_row) + 0.5D) * {cell_height} - 90 AS center_latitude"),
        )
    )

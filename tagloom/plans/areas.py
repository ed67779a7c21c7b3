"""Jobs that build and maintain the business-area library.

Jobs that modify the library operate on the table at ``target``. If it doesn't exist yet, they bootstrap it from
``library``, which may be plain Parquet files, or start with an empty table. The library is partitioned by zone,
and each change rewrites and verifies only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tagloom.operators.areas import (
    get_latest_updates,
    look_up,
    parse_replies,
    pending_cells,
)
from tagloom.operators.ordering import with_global_row_number
from tagloom.plans.job import job
from tagloom.sources.map_service import MapService
from tagloom.sources.schemas import AREA_LIBRARY, AREA_UPDATES, GEOCODER_REPLIES, LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import (
    Table,
    sibling_location,
    publish,
    read_table,
    require_table,
)

# ``origin`` and ``update_id`` record how a row was last modified; ``change`` is that change's sequence number.
PARTITIONED_LIBRARY = AREA_LIBRARY.plus(
    "origin string, update_id bigint, change int, zone string", partition_by=("zone",)
)
REJECTED_UPDATES = AREA_UPDATES.plus(
    "reason string", key=("update_id",), verified=False
)

# A zone is a two-character geohash prefix, about 1,250 by 625 km at the equator. Malformed keys go to 'other'.
_ZONE_EXPR = "if(geohash RLIKE '^[0-9a-z]{2}', left(geohash, 2), 'other') AS zone"


def read_area_library(spark: SparkSession, *locations: str | None) -> DataFrame:
    """Read the library from the first location that has one, or return an empty DataFrame."""
    for location in filter(None, locations):
        if (library_df := read_table(spark, location, AREA_LIBRARY)) is not None:
            return library_df
    return AREA_LIBRARY.empty(spark)


def _read_current_library(table: Table, initial_library: str | None) -> DataFrame:
    return (
        table.read()
        if table.exists
        else read_area_library(table.spark, initial_library).selectExpr("*", _ZONE_EXPR)
    )


def _upsert_cells(
    table: Table, initial_library: str | None, cells: DataFrame, rows: DataFrame
) -> None:
    """Upsert ``rows`` for the given cells, rewriting only the affected zone partitions."""
    change_number = table.notes.get("change", 0) + 1
    existing = _read_current_library(table, initial_library)
    zones = []
    if table.exists:
        zones = [row.zone for row in cells.selectExpr(_ZONE_EXPR).distinct().collect()]
        existing = existing.filter(col("zone").isin(zones))
    merged = PARTITIONED_LIBRARY.empty(table.spark)
    for df in (
        existing.join(cells, "geohash", "left_anti"),
        rows.selectExpr("*", f"{change_number} AS change", _ZONE_EXPR),
    ):
        merged = merged.unionByName(df, allowMissingColumns=True)
    table.replace_partitions(
        merged.hint("rebalance", "zone"), zones, change=change_number
    )


def geocode_pending_cells(
    table: Table, initial_library: str | None, log: DataFrame, replies: DataFrame
) -> None:
    """Look up each of the log's pending cells once and upsert the results into the library."""
    origin_expr = "if(reason = 'absent', 'inserted', 'retried') AS origin"
    pending = materialize(
        pending_cells(log, _read_current_library(table, initial_library)).selectExpr(
            "geohash", origin_expr
        )
    )
    _upsert_cells(table, initial_library, pending, look_up(pending, replies))


def read_library_with_origin(spark: SparkSession, location: str) -> DataFrame:
    """Read a library written by these jobs, setting ``origin`` to 'kept' for rows unaffected by the latest change."""
    table = Table(spark, location)
    return table.read().withColumn(
        "origin", expr(f"if(change = {table.notes['change']}, origin, 'kept')")
    )


@job
def build_area_library(
    spark: SparkSession, log: str, replies: str, target: str, library: str | None = None
) -> None:
    """Geocode the log's new and unresolved cells from the stored replies, or all its cells if there is no library."""
    log_df = require_table(spark, log, LOG)
    replies_df = require_table(spark, replies, GEOCODER_REPLIES)
    geocode_pending_cells(
        Table(spark, target, PARTITIONED_LIBRARY), library, log_df, replies_df
    )


@job
def correct_area_library(
    spark: SparkSession, updates: str, target: str, library: str | None = None
) -> None:
    """Apply each cell's latest correction to the library. Corrections with a null key go to <target>_rejected."""
    updates_df = require_table(spark, updates, AREA_UPDATES)
    rejected = (
        updates_df.filter(AREA_LIBRARY.null_key)
        .distinct()
        .selectExpr("*", "'null_key' AS reason")
    )
    Table(spark, sibling_location(target, "rejected"), REJECTED_UPDATES).upsert(
        rejected
    )
    corrections = materialize(get_latest_updates(updates_df)).selectExpr(
        "*", "'corrected' AS origin"
    )
    _upsert_cells(
        Table(spark, target, PARTITIONED_LIBRARY), library, corrections, corrections
    )


@job
def check_area_updates(
    spark: SparkSession, updates: str, target: str, library: str | None = None
) -> dict:
    """Apply a batch of corrections only if it already satisfies the library's key constraint.

    Null, duplicate and conflicting keys are reported in <target>_violations, and the library is left unchanged.
    """
    updates_df = require_table(spark, updates, AREA_UPDATES)
    violations = AREA_LIBRARY.key_violations(updates_df, first_update_id="update_id")
    if violation_count := publish(
        violations, sibling_location(target, "violations")
    ).count():
        return {"status": "refused", "bad_keys": violation_count}
    return correct_area_library(spark, updates, target, library)


def fetch_geocoder_replies(
    pending: DataFrame,
    service: MapService,
    replies_table: Table,
    cells_per_write: int = 100_000,
) -> int:
    """Fetch replies for pending cells that have no valid reply yet, and return the number of cells requested.

    Cells with the most log rows go first. Replies are written in batches, so an interruption or a lost
    executor wastes at most one batch of API calls.
    """
    geocoded = (
        parse_replies(replies_table.read())
        .filter("outcome = 'parsed'")
        .select("geohash")
        .distinct()
    )
    sort_order = [desc("row_count"), "geohash"]
    queue = materialize(
        with_global_row_number(
            pending.join(geocoded, "geohash", "left_anti"), sort_order, "place"
        )
    )
    cell_count = queue.count()
    for offset in range(0, max(cell_count, 1), cells_per_write):
        replies_table.append(
            service.ask(
                queue.filter(
                    f"place > {offset} AND place <= {offset + cells_per_write}"
                )
            )
        )
    return cell_count


@job
def fetch_area_replies(
    spark: SparkSession,
    log: str,
    target: str,
    url: str,
    library: str | None = None,
    requests_per_second: float = 10,
    connections: int = 4,
) -> dict:
    """Query a map service for the log's pending cells and store the replies for build-area-library.

    The URL has {longitude} and {latitude} placeholders; $NAME is expanded from the executors' environment.
    """
    pending = pending_cells(
        require_table(spark, log, LOG), read_area_library(spark, library)
    )
    service = MapService(url, requests_per_second, connections)
    return {
        "cells_asked": fetch_geocoder_replies(
            pending, service, Table(spark, target, GEOCODER_REPLIES)
        )
    }

"""Streaming jobs that maintain the area library and the geocoding lookup queue."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from tagloom.functions.geohash import with_geohash
from tagloom.operators.areas import best_replies, parse_replies, find_cells_to_geocode
from tagloom.plans.areas import read_area_library
from tagloom.plans.job import job
from tagloom.sources.schemas import AREA_LIBRARY, GEOCODER_REPLIES, LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import Table, sibling_location
from tagloom.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_stream,
    filter_by_batch_keys,
    run,
    build_stream_writer,
)

LOOKUP_QUEUE = TableSpec(
    "geohash string, reason string, longitude double, latitude double"
)
REFRESHED_LIBRARY = AREA_LIBRARY.plus(
    "reply_id bigint", verified=False, sort_by=("geohash",)
)

_UNREADABLE_REPLIES = GEOCODER_REPLIES.plus(
    "outcome string", key=("reply_id",), verified=False
)


@job
def stream_lookup_queue(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Enqueue each geohash cell that the library can't resolve, once, when it first appears in the log.

    Spark's state store tracks the batch in which each cell was first seen, so the queue itself is never read.
    """

    def enqueue(batch: MicroBatch) -> None:
        cells = materialize(batch.rows)
        existing_areas = filter_by_batch_keys(
            read_area_library(cells.sparkSession, library), cells, "geohash"
        )
        batch.table(LOOKUP_QUEUE).append(find_cells_to_geocode(cells, existing_areas))

    # Unlike dropDuplicates, this partially aggregates a hot cell's rows before the shuffle. A batch keeps its
    # timestamp on retry.
    new_cells = (
        with_geohash(read_stream(spark, log, LOG, files_per_batch))
        .selectExpr(
            "geohash",
            "log_id",
            "longitude",
            "latitude",
            "current_timestamp() AS batch_time",
        )
        .groupBy("geohash")
        .agg(
            expr("min_by(longitude, log_id) AS longitude"),
            expr("min_by(latitude, log_id) AS latitude"),
            expr("min(batch_time) = max(batch_time) AS new"),
        )
        .filter("new AND geohash IS NOT NULL")
    )
    run(build_stream_writer(new_cells, target, enqueue), poll_seconds=poll_seconds)


def _upsert_best_replies(batch: MicroBatch) -> None:
    """Upsert each cell's best reply so far, skipping failed replies where the initial library has an area."""
    replies = materialize(batch.rows)
    library = batch.table(REFRESHED_LIBRARY)
    existing_areas = filter_by_batch_keys(
        library.read(), replies.filter("NOT is_parsed"), "geohash"
    )
    library.upsert(
        replies.join(
            existing_areas.filter("reply_id IS NULL AND area IS NOT NULL"),
            "geohash",
            "left_anti",
        )
    )


def _quarantine_replies(batch: MicroBatch) -> None:
    batch.table(_UNREADABLE_REPLIES).upsert(batch.rows.distinct())


@job
def stream_replies_into_library(
    spark: SparkSession,
    replies: str,
    target: str,
    library: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Update a copy of the library from geocoder replies. Failed or older replies never overwrite a valid result.

    Spark's state store holds each cell's best reply. Unparseable replies go to <target>_rejected.
    """
    parsed = parse_replies(
        read_stream(spark, replies, GEOCODER_REPLIES, files_per_batch)
    )
    target_table = Table(spark, target, REFRESHED_LIBRARY)
    if not target_table.exists:
        target_table.replace(
            read_area_library(spark, library).selectExpr(
                "*", "bigint(NULL) AS reply_id"
            )
        )
    run(
        build_stream_writer(best_replies(parsed), target, _upsert_best_replies),
        build_stream_writer(
            parsed.filter("outcome = 'unreadable'"),
            sibling_location(target, "rejected"),
            _quarantine_replies,
        ),
        poll_seconds=poll_seconds,
    )

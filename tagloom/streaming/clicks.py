"""Streaming attribution of clicks to ad impressions (shows)."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from tagloom.functions.clock import MICROSECOND, epoch_micros, is_in_dates
from tagloom.operators.campaigns import CLICK_WINDOW, ad_events, clicks_after_shows
from tagloom.operators.skew import lookup_join
from tagloom.operators.time_ranges import time_block_sql, collect_distinct_dates
from tagloom.plans.job import job
from tagloom.sources.schemas import LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_stream,
    run,
    build_stream_writer,
)

MATCHED_SHOWS = TableSpec(
    "show_id bigint, click_count bigint, first_click_id bigint",
    ("show_id",),
    verified=False,
)

_EVENTS = TableSpec(
    "log_id bigint, main_id string, adcreativeid bigint, ts timestamp_ntz, is_click boolean, block bigint, day date",
    partition_by=("day",),
)
_BLOCK_KEY = ["main_id", "adcreativeid", "block"]


def _match_clicks_to_shows(batch: MicroBatch) -> None:
    """Recompute click counts for the impressions that the batch can affect.

    Events are bucketed into time blocks the length of the click window. An event affects only impressions
    in its own block and the previous one, and their clicks fall at most one block after the event's.
    """
    batch_events = batch.rows.distinct().withColumn("time", epoch_micros("ts"))
    block_sql = time_block_sql("time", CLICK_WINDOW // MICROSECOND)
    new_events = materialize(
        _EVENTS.conform(
            batch_events.selectExpr("*", f"{block_sql} AS block", "date(ts) AS day")
        )
    )
    events_table = batch.table(_EVENTS, "events")
    candidates = affected = new_events
    if events_table.exists:
        days = {
            day + timedelta(days=offset)
            for day in collect_distinct_dates(new_events, "day")
            for offset in (-1, 0, 1)
        }
        blocks = (
            new_events.selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
            .groupBy("main_id", "adcreativeid", expr("block + shift AS block"))
            .agg(expr("min(shift) <= 0 AS affected"))
        )
        existing_events = materialize(
            lookup_join(
                events_table.read().filter(is_in_dates("day", days)), blocks, _BLOCK_KEY
            )
        )
        new_events = materialize(
            new_events.join(existing_events, "log_id", "left_anti")
        )
        candidates = new_events.unionByName(existing_events.drop("affected"))
        affected = new_events.unionByName(
            existing_events.filter("affected").drop("affected")
        )
    events_table.append(new_events.hint("rebalance", "day"))
    batch.table(MATCHED_SHOWS).upsert(
        clicks_after_shows(
            affected.filter("NOT is_click"), candidates.filter("is_click")
        )
    )


@job
def stream_click_matches(
    spark: SparkSession,
    log: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Match each impression to its subsequent clicks, regardless of arrival order."""
    run(
        build_stream_writer(
            ad_events(read_stream(spark, log, LOG, files_per_batch)),
            target,
            _match_clicks_to_shows,
        ),
        poll_seconds=poll_seconds,
    )

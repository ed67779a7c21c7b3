"""Reports updated incrementally from the log stream."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit

from tagloom.functions.clock import EVENT_DATE
from tagloom.functions.funnel import (
    FUNNEL_COLUMNS,
    MEASURES,
    MONEY,
    funnel_measures,
    sum_measures,
)
from tagloom.plans.job import job
from tagloom.plans.reports import REGION_REPORT
from tagloom.sources.schemas import LOG
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import sibling_location
from tagloom.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    deduplicate_batch,
    read_stream,
    run,
    build_stream_writer,
)

REGION_COUNTS = replace(REGION_REPORT.spec, partition_by=(), verified=False)
HOURLY_FUNNEL = TableSpec(
    f"""hour_start timestamp_ntz, region string, row_count bigint,
    {", ".join(f"{name} {'decimal(38, 0)' if name in MONEY else 'bigint'}" for name in MEASURES)}""",
    key=("hour_start", "region"),
    verified=False,
)


def _stage_batch(batch: MicroBatch) -> None:
    batch.table(LOG).append(batch.rows)


@job
def stream_region_counts(
    spark: SparkSession,
    log: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain row counts per date, region and city, including late rows. Null-key rows go to <target>_rejected.

    Spark's state store holds the counts, with one entry per city and day regardless of traffic volume.
    """
    log_stream = read_stream(spark, log, LOG, files_per_batch).selectExpr(
        "*", f"{EVENT_DATE} AS report_date"
    )
    has_null_key = expr(REGION_COUNTS.null_key)
    counts = log_stream.filter(~has_null_key).groupBy(*REGION_COUNTS.key).count()
    run(
        build_stream_writer(
            counts, target, lambda batch: batch.table(REGION_COUNTS).upsert(batch.rows)
        ),
        build_stream_writer(
            log_stream.filter(has_null_key),
            sibling_location(target, "rejected"),
            _stage_batch,
        ),
        poll_seconds=poll_seconds,
    )


@job
def stream_hourly_funnel(
    spark: SparkSession,
    log: str,
    target: str,
    max_delay_minutes: int = 60,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain the ad funnel per hour and region, deduplicating redelivered rows.

    Rows with no timestamp, or received more than ``max_delay_minutes`` late, go to <target>_diverted instead.
    """
    is_on_time = expr(
        f"(received_at - ts <= INTERVAL {max_delay_minutes} MINUTES) IS TRUE"
    )
    hour_start = expr(
        "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start"
    )

    def upsert_funnel(batch: MicroBatch) -> None:
        batch_totals = (
            deduplicate_batch(batch.rows, batch)
            .groupBy(*HOURLY_FUNNEL.key)
            .agg(
                expr("count(*) AS row_count"),
                *funnel_measures(),
                lit(True).alias("changed"),
            )
        )
        funnel_table = batch.table(HOURLY_FUNNEL)
        funnel_table.upsert(
            batch_totals.unionByName(funnel_table.read(), allowMissingColumns=True)
            .groupBy(*HOURLY_FUNNEL.key)
            .agg(
                *sum_measures("row_count", *MEASURES),
                expr("bool_or(changed) AS changed"),
            )
            .filter("changed")
        )

    log_stream = read_stream(spark, log, LOG, files_per_batch)
    on_time_rows = log_stream.filter(is_on_time).select(
        "log_id", "received_at", hour_start, "region", *FUNNEL_COLUMNS
    )
    run(
        build_stream_writer(on_time_rows, target, upsert_funnel),
        build_stream_writer(
            log_stream.filter(~is_on_time),
            sibling_location(target, "diverted"),
            _stage_batch,
        ),
        poll_seconds=poll_seconds,
    )

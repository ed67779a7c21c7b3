"""Streaming ingestion of raw collector log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.functions.funnel import sum_measures
from tagloom.operators.log_lines import parse_lines, rejected_lines, deduplicate_lines
from tagloom.plans.job import job, run_concurrently
from tagloom.plans.log import LOADED_LOG, REJECTED_LINES, merge_into_log
from tagloom.sources.schemas import LOG_LINES
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import Table, sibling_location
from tagloom.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_stream,
    run,
    build_stream_writer,
)

_LINE_COUNTS_SPEC = TableSpec("source_file string, line_count bigint, rejected bigint")


def _load(batch: MicroBatch) -> None:
    parsed = materialize(parse_lines(batch.rows))
    counts = parsed.groupBy("source_file").agg(
        expr("count(*) AS line_count"), expr("count(reason) AS rejected")
    )
    run_concurrently(
        parsed.sparkSession,
        lambda: batch.table(_LINE_COUNTS_SPEC, "line_counts").append(counts),
        lambda: batch.table(REJECTED_LINES, "rejected").upsert(rejected_lines(parsed)),
        lambda: merge_into_log(batch.table(LOADED_LOG), deduplicate_lines(parsed)),
    )


@job
def stream_log(
    spark: SparkSession,
    lines: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Load incoming lines into the typed log, deduplicated by log id. Invalid lines go to <target>_rejected."""
    run(
        build_stream_writer(
            read_stream(spark, lines, LOG_LINES, files_per_batch), target, _load
        ),
        poll_seconds=poll_seconds,
    )


def get_file_load_stats(spark: SparkSession, target: str) -> DataFrame:
    """Return the current counts of loaded, superseded and rejected lines per source file.

    A loaded line can be superseded at any later time, so loaded counts are computed from the log itself.
    """
    line_counts = Table(
        spark, sibling_location(target, "line_counts"), _LINE_COUNTS_SPEC
    ).read()
    loaded_counts = (
        Table(spark, target, LOADED_LOG)
        .read()
        .groupBy("source_file")
        .agg(expr("count(*) AS loaded"))
    )
    return (
        line_counts.groupBy("source_file")
        .agg(*sum_measures("line_count", "rejected"))
        .join(loaded_counts, "source_file", "left")
        .fillna(0, ["loaded"])
        .selectExpr(
            "source_file",
            "line_count",
            "loaded",
            "line_count - loaded - rejected AS superseded",
            "rejected",
        )
    )

"""Jobs that load and validate the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tagloom.functions.clock import is_in_dates
from tagloom.operators.identity import rows_without_id
from tagloom.operators.log_lines import parse_lines, rejected_lines, deduplicate_lines
from tagloom.operators.log_quality import compute_column_quality
from tagloom.operators.time_ranges import collect_distinct_dates
from tagloom.plans.job import job, run_concurrently
from tagloom.sources.schemas import LOG, LOG_LINES
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import Table, sibling_location, publish, require_table

LOADED_LOG = LOG.plus(
    "line_id bigint NOT NULL, source_file string NOT NULL, received_date date NOT NULL",
    key=("log_id",),
    partition_by=("received_date",),
)
REJECTED_LINES = LOG_LINES.plus("reason string NOT NULL", verified=False)


def filter_to_log_id_range(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter existing rows to the incoming ``log_id`` range. If ids increase over time, the scan skips most files."""
    return existing.filter(
        col("log_id").between(
            *incoming.selectExpr("min(log_id)", "max(log_id)").first()
        )
    )


def merge_into_log(log: Table, deduplicated_lines: DataFrame) -> None:
    """Upsert the output of ``deduplicate_lines`` into the log, keeping the highest ``line_id`` per ``log_id``.

    Only date partitions with superseded rows are rewritten; the others are appended to.
    """
    incoming = deduplicated_lines.withColumn("received_date", expr("date(received_at)"))
    if not log.exists:
        log.append(incoming)
        return
    incoming = materialize(incoming)
    existing = log.read()
    conflicts = materialize(
        filter_to_log_id_range(existing, incoming)
        .join(incoming.selectExpr("log_id", "line_id AS new_line_id"), "log_id")
        .selectExpr("log_id", "received_date", "new_line_id > line_id AS superseded")
    )
    superseded = conflicts.filter("superseded")
    dates_to_rewrite = collect_distinct_dates(superseded, "received_date")
    retained = existing.filter(is_in_dates("received_date", dates_to_rewrite)).join(
        superseded, "log_id", "left_anti"
    )
    upserts = incoming.join(conflicts.filter("NOT superseded"), "log_id", "left_anti")
    log.replace_partitions(retained.unionByName(upserts), dates_to_rewrite)


def quarantine_rows_without_id(log: DataFrame, location: str) -> dict:
    """Publish the rows that have no id, with all their columns, and report the row count."""
    return {"rows_without_id": publish(rows_without_id(log), location).count()}


@job
def load_log(spark: SparkSession, lines: str, target: str) -> None:
    """Load raw JSON lines into the typed log. Invalid lines go to <target>_rejected with a reason."""
    parsed = materialize(parse_lines(require_table(spark, lines, LOG_LINES)))
    run_concurrently(
        spark,
        lambda: Table(
            spark, sibling_location(target, "rejected"), REJECTED_LINES
        ).upsert(rejected_lines(parsed)),
        lambda: merge_into_log(
            Table(spark, target, LOADED_LOG), deduplicate_lines(parsed)
        ),
    )


@job
def check_log(spark: SparkSession, log: str, target: str) -> None:
    """Publish a per-column data quality report. Fail if the log has missing or incorrectly typed columns."""
    publish(compute_column_quality(require_table(spark, log, LOG)), target)


@job
def reject_rows_without_id(spark: SparkSession, log: str, target: str) -> dict:
    """Publish the log rows that can't be profiled because they have no device id."""
    return quarantine_rows_without_id(require_table(spark, log, LOG), target)

"""Restartable entry point for the nightly pipeline.

Each stage ends by publishing one table for the run date. On restart, these tables act as checkpoints:
the output of completed stages is read back instead of being recomputed.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.functions.clock import is_in_dates, is_on_dates
from tagloom.operators.arrivals import date_digests, find_unprocessed_rows
from tagloom.operators.history import Decay
from tagloom.operators.log_lines import parse_lines, rejected_lines, deduplicate_lines
from tagloom.operators.merging import HistoryMerge, MergedProfiles, stable_weight_sum
from tagloom.operators.ownership import LinkMode
from tagloom.operators.skew import lookup_join, repartition_for_parallelism
from tagloom.operators.time_ranges import collect_distinct_dates
from tagloom.plans.areas import PARTITIONED_LIBRARY, geocode_pending_cells
from tagloom.plans.history import read_previous_history
from tagloom.plans.job import job, run_concurrently
from tagloom.plans.log import REJECTED_LINES, filter_to_log_id_range
from tagloom.plans.reports import DAILY_REPORTS, Report, publish_as_of
from tagloom.sources.schemas import (
    GEOCODER_REPLIES,
    ID_DENYLIST,
    IDENTITIES,
    LOG,
    LOG_LINES,
    MERGED_PROFILES,
)
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import Table, require_table

LOG_DATES = TableSpec("received_date date, row_count bigint, digest bigint")
PROCESSED_ROWS = TableSpec(
    "log_id bigint, received_date date", partition_by=("received_date",)
)
LOG_BY_RUN = LOG.plus("run_date date", partition_by=("run_date",))
PROFILES_BY_RUN = TableSpec(
    "profile string, profile_date date, run_date date", partition_by=("run_date",)
)
IDENTITY_SIZES = TableSpec("identity_id string, id_count bigint, log_rows bigint")
PROFILE_SUMMARY = IDENTITY_SIZES.plus("tag_count bigint, total_weight double")


class _NightlyRun:
    """Access to the tables in a warehouse directory, scoped to one run date."""

    def __init__(self, spark: SparkSession, warehouse: str, run_date: date):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.run_date = run_date
        self.skipped: list[str] = []

    def table(self, name: str, spec: TableSpec) -> Table:
        """Return the named table as it was before this run."""
        return Table(
            self.spark, f"{self.warehouse}/{name}", spec, step=str(self.run_date)
        )

    def stage(
        self, name: str, spec: TableSpec, write: Callable[[Table], None]
    ) -> DataFrame:
        """Publish the named table with ``write``, unless already done for this run date, and return its rows."""
        table = self.table(name, spec)
        if table.done:
            self.skipped.append(name)
            return Table(self.spark, table.location).read()
        write(table)
        return table.read()

    def append(self, table: Table, rows: DataFrame) -> None:
        table.append(rows.selectExpr("*", f"DATE '{self.run_date}' AS run_date"))

    def added_to(self, name: str) -> DataFrame:
        """Return the rows that a completed stage appended for this run date."""
        rows = Table(self.spark, f"{self.warehouse}/{name}").read()
        return rows.filter(f"run_date = DATE '{self.run_date}'").drop("run_date")


def _load_new_lines(
    run: _NightlyRun, loaded_table: Table, lines: DataFrame, log: DataFrame
) -> None:
    parsed = materialize(parse_lines(lines))
    run.table("rejected_lines", REJECTED_LINES).upsert(rejected_lines(parsed))
    deduplicated = materialize(deduplicate_lines(parsed))
    stored_ids = log.select("log_id").union(
        run.table("taken_rows", PROCESSED_ROWS).read().select("log_id")
    )
    duplicate_ids = lookup_join(
        filter_to_log_id_range(stored_ids, deduplicated),
        deduplicated.select("log_id"),
        "log_id",
        "left_semi",
    )
    run.append(
        loaded_table, deduplicated.join(duplicate_ids.distinct(), "log_id", "left_anti")
    )


def _stage_new_rows(run: _NightlyRun, log: DataFrame, lines: DataFrame) -> DataFrame:
    """Stage this run's input: newly loaded lines plus log rows that no previous run processed.

    All downstream stages read this snapshot, so they stay consistent even if rows arrive before a restart.
    """
    previous_digests = run.table("log_dates", LOG_DATES)
    current_digests = run.stage(
        "log_dates", LOG_DATES, lambda table: table.replace(date_digests(log))
    )
    loaded = run.stage(
        "loaded_log", LOG_BY_RUN, lambda table: _load_new_lines(run, table, lines, log)
    )

    def write_new_rows(table: Table) -> None:
        rows = candidates = log
        if previous_digests.exists:
            changed_dates = collect_distinct_dates(
                current_digests.exceptAll(previous_digests.read()), "received_date"
            )
            candidates = log.filter(is_on_dates("received_at", changed_dates))
            processed = (
                run.table("taken_rows", PROCESSED_ROWS)
                .read()
                .filter(is_in_dates("received_date", changed_dates))
            )
            rows = find_unprocessed_rows(candidates, processed)
        # Exclude rows already loaded from raw lines, so they aren't counted twice if they reach the log later.
        if previous_digests.exists or run.skipped:
            already_loaded_ids = (
                candidates.select("log_id")
                .distinct()
                .join(filter_to_log_id_range(loaded, candidates), "log_id", "left_semi")
            )
            rows = lookup_join(
                rows, materialize(already_loaded_ids), "log_id", "left_anti"
            )
        table.replace(
            repartition_for_parallelism(rows, "log_id").unionByName(
                run.added_to("loaded_log")
            )
        )

    return run.stage("night_log", LOG, write_new_rows)


def _summarize_profiles(
    profiles: MergedProfiles, identity_sizes: DataFrame
) -> DataFrame:
    aggregates = expr("count(*) AS tag_count"), stable_weight_sum().alias(
        "total_weight"
    )
    return (
        profiles.weights()
        .groupBy("identity_id")
        .agg(*aggregates)
        .join(identity_sizes, "identity_id")
    )


@job
def run_night(
    spark: SparkSession,
    log: str,
    replies: str,
    target: str,
    run_date: date,
    lines: str | None = None,
    library: str | None = None,
    history: str | None = None,
    factor: float = 0.95,
    threshold: float = 0.1,
    link: LinkMode = "all_ids",
    denylist: str | None = None,
) -> dict:
    """Load new lines, extend the area library, publish reports, compute tags and merge them with the history.

    All tables are stored in the target directory. The library and history arguments seed the first run.
    Later runs continue from the tables in the target directory and pick up every unprocessed log row,
    regardless of when it was received.
    """
    log_rows = require_table(spark, log, LOG)
    geocoder_replies = require_table(spark, replies, GEOCODER_REPLIES)
    raw_lines = (
        require_table(spark, lines, LOG_LINES) if lines else LOG_LINES.empty(spark)
    )
    denied_ids = require_table(spark, denylist, ID_DENYLIST) if denylist else None
    decay = Decay(factor, threshold)
    run = _NightlyRun(spark, target, run_date)
    last_completed = run.table("profile_summary", PROFILE_SUMMARY).last_step
    if (last_started := run.table("log_dates", LOG_DATES).last_step) != last_completed:
        raise ValueError(
            f"the night of {last_started} isn't finished; run it again first"
        )
    previous_history = read_previous_history(
        run.table("profiles", MERGED_PROFILES), history
    )
    rows = _stage_new_rows(run, log_rows, raw_lines)

    def record_processed_rows(table: Table) -> None:
        table.append(
            rows.selectExpr("log_id", "date(received_at) AS received_date").hint(
                "rebalance", "received_date"
            )
        )

    def publish_report(report: Report) -> None:
        run.stage(
            report.target,
            report.spec,
            lambda table: publish_as_of(report, rows, table, run_date),
        )

    def extend_area_library() -> DataFrame:
        return run.stage(
            "business_area",
            PARTITIONED_LIBRARY,
            lambda table: geocode_pending_cells(table, library, rows, geocoder_replies),
        )

    def merge_profiles(profiles_table: Table) -> None:
        areas, merge = run_concurrently(
            spark,
            extend_area_library,
            lambda: HistoryMerge(rows, previous_history, link, denied_ids),
        )
        auxiliary_stages = [
            (
                "identities",
                IDENTITIES,
                lambda table: table.replace(merge.ownership.identities),
            ),
            (
                "identity_sizes",
                IDENTITY_SIZES,
                lambda table: table.replace(merge.identity_sizes()),
            ),
            (
                "rows_without_id",
                LOG_BY_RUN,
                partial(run.append, rows=merge.rows_left_out()),
            ),
            (
                "profiles_without_id",
                PROFILES_BY_RUN,
                partial(run.append, rows=merge.profiles_left_out()),
            ),
        ]
        run_concurrently(
            spark, *(partial(run.stage, *stage_args) for stage_args in auxiliary_stages)
        )
        profiles_table.replace(merge.profiles(areas, run_date, decay))

    merged, *_ = run_concurrently(
        spark,
        partial(run.stage, "profiles", MERGED_PROFILES, merge_profiles),
        partial(run.stage, "taken_rows", PROCESSED_ROWS, record_processed_rows),
        *(partial(publish_report, report) for report in DAILY_REPORTS),
    )
    summary = _summarize_profiles(
        MergedProfiles(merged), require_table(spark, f"{run.warehouse}/identity_sizes")
    )
    run.stage("profile_summary", PROFILE_SUMMARY, lambda table: table.replace(summary))
    rejected_counts = {
        name: run.added_to(name).count()
        for name in ("rows_without_id", "profiles_without_id")
    }
    return {
        "rows": rows.count(),
        **rejected_counts,
        "skipped_stages": sorted(run.skipped),
    }

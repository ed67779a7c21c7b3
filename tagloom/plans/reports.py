"""Date-partitioned report tables and the runner that publishes them."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.clock import is_on_or_after, is_in_dates, is_on_dates
from tagloom.functions.funnel import MEASURES, MONEY, RATES, cast_money_to_bigint
from tagloom.operators.reports import (
    PLACE_KEYS,
    aggregate_active_funnel,
    count_rows_by_arrival,
    aggregate_funnel,
    with_rates,
)
from tagloom.operators.time_ranges import collect_distinct_dates
from tagloom.plans.job import job, run_concurrently
from tagloom.sources.schemas import LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import (
    Table,
    sibling_location,
    publish,
    read_table,
    require_table,
    resolve_table_location,
)


@dataclass(frozen=True)
class Report:
    """Definition of a report that the runner can publish.

    ``compute`` receives the rows of ``source`` with a ``report_date`` column and must group by it, so that
    any number of dates can be computed in one pass. ``spec`` describes the ``target`` table.
    """

    target: str
    spec: TableSpec
    compute: Callable[[DataFrame], DataFrame]
    source: str = "ad_log"
    source_spec: TableSpec = LOG
    dated_by: str = "received_at"


def build_report_spec(columns: str, *key_columns: str) -> TableSpec:
    """Build the spec of a table partitioned by ``report_date`` and keyed by ``key_columns`` within each date."""
    return TableSpec(
        f"report_date date NOT NULL, {columns}",
        ("report_date", *key_columns),
        ("report_date",),
    )


_PLACE_COLUMNS = "region string NOT NULL, city string NOT NULL"
_FUNNEL_COLUMNS = ", ".join(
    [*(f"{name} bigint" for name in MEASURES), *(f"{name} double" for name in RATES)]
)

REGION_REPORT = Report(
    "report_data_region",
    build_report_spec(f"{_PLACE_COLUMNS}, count bigint NOT NULL", *PLACE_KEYS),
    lambda log: log.groupBy("report_date", *PLACE_KEYS).count(),
)
ADS_REGION_REPORT = Report(
    "report_ads_region",
    build_report_spec(f"{_PLACE_COLUMNS}, {_FUNNEL_COLUMNS}", *PLACE_KEYS),
    lambda log: aggregate_active_funnel(log, "report_date", *PLACE_KEYS),
)


def dimension_report(column: str) -> Report:
    """Define an ad funnel report grouped by one log column. Nulls form their own group."""

    def compute(log: DataFrame) -> DataFrame:
        measures = with_rates(aggregate_funnel(log, "report_date", column))
        return measures.selectExpr(
            "*", f"'{column}' AS dimension", f"string({column}) AS dimension_value"
        )

    columns = f"dimension string NOT NULL, dimension_value string, {_FUNNEL_COLUMNS}"
    return Report(
        f"report_ads_{column}", build_report_spec(columns, "dimension_value"), compute
    )


DAILY_REPORTS = (REGION_REPORT, ADS_REGION_REPORT)
DIMENSION_REPORTS = tuple(
    map(dimension_report, ("channelid", "adspacetype", "adplatformproviderid"))
)
REPORTS = {report.target: report for report in (*DAILY_REPORTS, *DIMENSION_REPORTS)}


def _overwrite_date_partitions(
    report: Report,
    dated_rows: DataFrame,
    table: Table,
    dates: Collection[date],
    **notes,
) -> None:
    """Overwrite the report's partitions for the given dates.

    Groups with a null key or a monetary total that overflows bigint go to <target>_rejected.
    """
    aggregated = report.compute(dated_rows)
    money_columns = [
        name
        for name, dtype in aggregated.dtypes
        if name in MONEY and dtype.startswith("decimal")
    ]
    overflow_condition = (
        " OR ".join(
            f"{name} IS NOT NULL AND try_cast({name} AS bigint) IS NULL"
            for name in money_columns
        )
        or "false"
    )
    reason = f"CASE WHEN {report.spec.null_key} THEN 'null_key' WHEN {overflow_condition} THEN 'money_out_of_range' END"
    report.spec.conform(cast_money_to_bigint(aggregated))
    aggregated = materialize(
        aggregated.selectExpr(*report.spec.names, f"{reason} AS reason")
    )
    rejected_spec = TableSpec(aggregated.schema.toDDL(), partition_by=("report_date",))
    # Write the report last, so that any date it lists is complete in both tables.
    Table(
        table.spark, sibling_location(table.location, "rejected"), rejected_spec
    ).replace_partitions(aggregated.filter("reason IS NOT NULL"), dates)
    table.replace_partitions(
        cast_money_to_bigint(aggregated.filter("reason IS NULL")), dates, **notes
    )


def publish_as_of(
    report: Report, rows: DataFrame, table: Table, report_date: date
) -> None:
    """Publish a report over all rows under a single report date, regardless of their timestamps."""
    _overwrite_date_partitions(
        report,
        rows.selectExpr("*", f"DATE '{report_date}' AS report_date"),
        table,
        [report_date],
    )


def publish_by_day(
    report: Report,
    rows: DataFrame,
    table: Table,
    dates: Collection[date] | None,
    redo: bool,
) -> list[date]:
    """Publish a report for each date whose source row count changed since it was published, and return those dates."""
    dated_rows = rows.selectExpr("*", f"date({report.dated_by}) AS report_date")
    selected_rows = dated_rows.filter(
        "report_date IS NOT NULL"
        if dates is None
        else is_on_dates(report.dated_by, dates)
    )
    counts = dict.fromkeys(dates or (), 0) | dict(
        selected_rows.groupBy("report_date").count().collect()
    )
    published_counts = table.notes.get("source_rows", {})
    stale_dates = sorted(
        day
        for day, count in counts.items()
        if redo or published_counts.get(str(day)) != count
    )
    if stale_dates or not table.exists:
        updated_counts = published_counts | {
            str(day): counts[day] for day in stale_dates
        }
        _overwrite_date_partitions(
            report,
            dated_rows.filter(is_on_dates(report.dated_by, stale_dates)),
            table,
            stale_dates,
            source_rows=updated_counts,
        )
    return stale_dates


def register_funnel_views(log: DataFrame) -> None:
    """Register temp views for the log (``ad_log``) and its funnel measures per city (``ads_region_kpi``)."""
    log.createOrReplaceTempView("ad_log")
    cast_money_to_bigint(aggregate_funnel(log, *PLACE_KEYS)).createOrReplaceTempView(
        "ads_region_kpi"
    )


@job
def publish_region_report(
    spark: SparkSession, log: str, target: str, report_date: date
) -> None:
    """Publish log row counts per region and city under the given report date."""
    rows = require_table(spark, log, LOG)
    publish_as_of(
        REGION_REPORT, rows, Table(spark, target, REGION_REPORT.spec), report_date
    )


@job
def publish_ads_region_report(
    spark: SparkSession, log: str, target: str, report_date: date
) -> None:
    """Publish ad funnel measures and rates per region and city under the given report date."""
    rows = require_table(spark, log, LOG)
    publish_as_of(
        ADS_REGION_REPORT,
        rows,
        Table(spark, target, ADS_REGION_REPORT.spec),
        report_date,
    )


@job
def run_reports(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    reports: Sequence[Report] = DAILY_REPORTS,
    dates: Sequence[date] | None = None,
    as_of: date | None = None,
    redo: bool = False,
) -> dict:
    """Publish each report to its own date-partitioned table, skipping reports whose source is missing.

    If dates is omitted, all source dates are considered. Dates whose row count is unchanged since they were
    published are skipped unless redo is set.
    If as_of is given, the entire source is reported under that date instead.
    """

    def run_report(report: Report) -> list[date] | None:
        rows = read_table(
            spark,
            resolve_table_location(spark, source_dir, report.source),
            report.source_spec,
        )
        if rows is None:
            return None
        table = Table(spark, f"{target_dir}/{report.target}", report.spec)
        if as_of:
            publish_as_of(report, rows, table, as_of)
            return [as_of]
        return publish_by_day(report, rows, table, dates, redo)

    tasks = {report.target: partial(run_report, report) for report in reports}
    results = dict(zip(tasks, run_concurrently(spark, *tasks.values())))
    return {
        "published": {
            target: days for target, days in results.items() if days is not None
        },
        "skipped": [target for target, days in results.items() if days is None],
    }


@job
def restate_region_report(
    spark: SparkSession, log: str, target: str, since: date | None = None
) -> dict:
    """Restate region counts per event date to account for late-arriving rows.

    A new date is first published with its end-of-day counts. Every date with stale counts is then
    corrected, and groups that differ from their initial counts are written to <target>_changes.
    """
    counts = materialize(
        count_rows_by_arrival(
            require_table(spark, log, LOG).filter(is_on_or_after("ts", since))
        )
    )
    report = Table(spark, target, REGION_REPORT.spec)
    key_columns = list(report.spec.key)

    def select_counts(column: str) -> DataFrame:
        return counts.selectExpr(
            "event_date AS report_date", *PLACE_KEYS, f"{column} AS count"
        )

    published_dates = [date.fromisoformat(day) for day in report.partition_values()]
    report.append(
        select_counts("first_count")
        .filter("count > 0")
        .filter(~is_in_dates("report_date", published_dates))
    )

    stored = report.read()
    corrections = select_counts("final_count").join(
        stored, [*key_columns, "count"], "left_anti"
    )
    dates = collect_distinct_dates(corrections, "report_date")
    if dates:
        unchanged = stored.filter(is_in_dates("report_date", dates)).join(
            corrections, key_columns, "left_anti"
        )
        report.replace_partitions(
            unchanged.unionByName(corrections).hint("rebalance", "report_date"), dates
        )
    publish(
        counts.filter("first_count != final_count"), sibling_location(target, "changes")
    )
    return {"corrected_dates": dates}

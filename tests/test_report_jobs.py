"""Tests for publishing date-partitioned reports: null keys, reruns, restarts and late-arriving data."""

from dataclasses import replace
from datetime import date, timedelta

from tagloom.plans.reports import (
    ADS_REGION_REPORT,
    REGION_REPORT,
    Report,
    build_report_spec,
    publish_region_report,
    register_funnel_views,
    restate_region_report,
    run_reports,
)
from tagloom.sources.schemas import LOG
from tagloom.sources.tables import require_table
from tests.support import (
    NOON,
    make_dataframe,
    log_rows,
    published,
    stopping_before,
    write,
)

TODAY = date(2025, 3, 10)
TOMORROW = date(2025, 3, 11)
NEXT_NOON = NOON + timedelta(days=1)
ALTON = {"region": "North", "city": "Alton"}


def test_rerun_overwrites_only_its_partition_and_rejects_null_keys(spark, tmp_path):
    first_log = write(
        tmp_path / "first.parquet", LOG, log_rows(ALTON, ALTON, {"city": "Alton"})
    )
    second_log = write(
        tmp_path / "second.parquet", LOG, log_rows({"region": "", "city": ""})
    )
    target = str(tmp_path / "report")
    for log_path, report_date in [
        (first_log, TODAY),
        (first_log, TOMORROW),
        (second_log, TOMORROW),
    ]:
        publish_region_report(spark, log_path, target, report_date)
    assert published(spark, target) == [
        (TODAY, "North", "Alton", 2),
        (TOMORROW, "", "", 1),
    ]
    assert published(spark, f"{target}_rejected") == [
        (TODAY, None, "Alton", 1, "null_key")
    ]


def test_missing_log_skips_job_without_writing(spark, tmp_path):
    result = publish_region_report(
        spark, str(tmp_path / "log"), str(tmp_path / "report"), TODAY
    )
    assert result == {"status": "skipped", "missing_table": str(tmp_path / "log")}
    assert list(tmp_path.iterdir()) == []


def test_runner_resumes_after_failure_and_skips_missing_sources(spark, tmp_path):
    write(
        tmp_path / "ad_log.parquet",
        LOG,
        log_rows(ALTON, ALTON | {"received_at": NEXT_NOON}),
    )
    reports = [
        replace(REGION_REPORT, target="orphan", source="absent"),
        REGION_REPORT,
        ADS_REGION_REPORT,
    ]
    dirs = str(tmp_path), str(tmp_path / "reports")
    with stopping_before(ADS_REGION_REPORT.target):
        run_reports(spark, *dirs, reports, dates=[TODAY])

    result = run_reports(spark, *dirs, reports)
    assert result["published"] == {
        REGION_REPORT.target: [TOMORROW],
        ADS_REGION_REPORT.target: [TODAY, TOMORROW],
    }
    assert result["skipped"] == ["orphan"]
    assert not any(run_reports(spark, *dirs, reports)["published"].values())
    counts = published(
        spark, tmp_path / "reports" / REGION_REPORT.target, "report_date", "count"
    )
    assert counts == [(TODAY, 1), (TOMORROW, 1)]


def test_date_is_republished_when_new_rows_arrive(spark, tmp_path):
    def append_and_run(file_stem: str, *rows: dict, **options) -> list[date]:
        write(tmp_path / "ad_log" / f"{file_stem}.parquet", LOG, log_rows(*rows))
        result = run_reports(
            spark, str(tmp_path), str(tmp_path), [REGION_REPORT], **options
        )
        return result["published"][REGION_REPORT.target]

    assert append_and_run("first", ALTON, ALTON | {"received_at": NEXT_NOON}) == [
        TODAY,
        TOMORROW,
    ]
    assert append_and_run("second", *[ALTON] * 9) == [TODAY]
    assert append_and_run("third") == []
    assert append_and_run("fourth", ALTON, dates=[TODAY, TOMORROW]) == [TODAY]
    assert published(
        spark, tmp_path / REGION_REPORT.target, "report_date", "count"
    ) == [(TODAY, 11), (TOMORROW, 1)]


def test_runner_supports_custom_reports(spark, tmp_path):
    write(tmp_path / "ad_log.parquet", LOG, log_rows({"age": "20"}, {"age": "20"}, {}))
    spec = build_report_spec("age string NOT NULL, count bigint", "age")
    age_report = Report(
        "report_age", spec, lambda log_df: log_df.groupBy("report_date", "age").count()
    )
    run_reports(spark, str(tmp_path), str(tmp_path), [age_report])
    assert published(spark, tmp_path / "report_age") == [(TODAY, "20", 2)]
    assert published(spark, tmp_path / "report_age_rejected") == [
        (TODAY, None, 1, "null_key")
    ]


def test_late_rows_restate_their_event_date_once(spark, tmp_path):
    log_dir = tmp_path / "log"
    target = str(tmp_path / "report")
    write(
        log_dir / "on_time.parquet",
        LOG,
        log_rows(ALTON, ALTON | {"ts": NEXT_NOON, "received_at": NEXT_NOON}),
    )
    restate_region_report(spark, str(log_dir), target)
    unaffected_files = {
        file
        for file in require_table(spark, target).inputFiles()
        if f"={TOMORROW}" in file
    }

    write(
        log_dir / "late.parquet",
        LOG,
        log_rows(ALTON | {"log_id": 3, "received_at": NEXT_NOON}),
    )
    assert (
        restate_region_report(spark, str(log_dir), target, since=TOMORROW)[
            "corrected_dates"
        ]
        == []
    )
    assert restate_region_report(spark, str(log_dir), target)["corrected_dates"] == [
        TODAY
    ]
    assert restate_region_report(spark, str(log_dir), target)["corrected_dates"] == []
    assert published(spark, target, "report_date", "count") == [
        (TODAY, 2),
        (TOMORROW, 1),
    ]
    assert published(spark, f"{target}_changes") == [
        (TODAY, "North", "Alton", 1, 2, TOMORROW)
    ]
    assert unaffected_files and unaffected_files < set(
        require_table(spark, target).inputFiles()
    )


def test_funnel_views_expose_log_and_metrics_to_sql(spark):
    register_funnel_views(
        make_dataframe(
            spark, LOG, log_rows(ALTON | {"requestmode": 2, "iseffective": 1})
        )
    )
    joined_df = spark.sql(
        "SELECT log_id, ad_show_cnt FROM ad_log JOIN ads_region_kpi USING (region, city)"
    )
    assert joined_df.collect() == [(1, 1)]

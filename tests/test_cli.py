"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tagloom.cli import all_jobs, main
from tagloom.queries.inputs import RUN_DATE_SETTING
from tests.support import published, settings


def run(capsys, *args) -> tuple[int, dict]:
    exit_code = main(list(map(str, args)))
    return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])


def test_every_job_prints_help(capsys):
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"usage: tagloom {name}" in capsys.readouterr().out


def test_parses_list_date_and_report_options(spark, odd_data, tmp_path, capsys):
    dir_args = ("--source-dir", odd_data, "--target-dir", tmp_path)
    report_args = (
        "--reports",
        "report_ads_channelid",
        "--dates",
        "2025-03-09",
        "2025-03-10",
    )
    exit_code, result = run(capsys, "run-reports", *dir_args, *report_args)
    assert (exit_code, result["published"]) == (
        0,
        {"report_ads_channelid": ["2025-03-09", "2025-03-10"]},
    )
    assert (
        len(set(published(spark, tmp_path / "report_ads_channelid", "report_date")))
        == 2
    )

    exit_code, result = run(
        capsys, "list-table-folders", "--table", tmp_path / "report_ads_channelid"
    )
    assert (exit_code, len(result["in_use"]), result["unused"]) == (0, 1, [])


def test_job_skips_missing_table_but_fails_on_schema_mismatch(
    spark, odd_data, tmp_path, capsys
):
    exit_code, result = run(
        capsys,
        "check-log",
        "--log",
        tmp_path / "absent",
        "--target",
        tmp_path / "checked",
    )
    assert (exit_code, result["status"]) == (0, "skipped")
    exit_code, result = run(
        capsys,
        "check-log",
        "--log",
        odd_data / "log_lines.parquet",
        "--target",
        tmp_path / "checked",
    )
    assert (
        exit_code == 1 and "log_id should be bigint but is missing" in result["reason"]
    )


def test_query_without_target_prints_results(spark, odd_data, capsys):
    main(["run-query", "--name", "area_extents", "--data-dir", str(odd_data)])
    assert "Quay" in capsys.readouterr().out


def test_run_date_option_overrides_session_config(spark, odd_data, tmp_path, capsys):
    query_args = (
        "--name",
        "region_report",
        "--data-dir",
        odd_data,
        "--target",
        tmp_path / "report",
    )
    with settings(spark, {RUN_DATE_SETTING: "2025-01-01"}):
        run(capsys, "run-query", *query_args, "--run-date", "2026-02-03")
    assert set(published(spark, tmp_path / "report", "report_date")) == {
        (date(2026, 2, 3),)
    }

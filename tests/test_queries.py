"""Tests that compare each query with its reference SQL, where one exists."""

import inspect

import pytest

from tagloom.queries.catalog import QUERIES
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_data, name):
    expected = run_sql(get_reference_sql(name), odd_data)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, str(odd_data)), expected)


@pytest.mark.parametrize(
    "name", ["ads_region_report", "area_incremental_build", "log_load", "tag_profiles"]
)
def test_main_jobs_match_reference_sql_on_sample_data(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    assert_same_rows(
        QUERIES[name](spark, str(data_dir)), run_sql(get_reference_sql(name), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["history_merge", "segment_membership", "area_transitions", "click_attribution"],
)
def test_large_table_strategies_match_reference_sql(
    spark, odd_data, as_on_a_cluster, name
):
    assert_same_rows(
        QUERIES[name](spark, str(odd_data)), run_sql(get_reference_sql(name), odd_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_reports",
        "tag_profiles",
        "nightly_run",
        "denied_id_spread",
        "approx_heavy_ids",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, str(write_tables(tmp_path, {}))).isEmpty()


def test_empty_log_returns_zero_totals(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    for name, row_count in [("ads_kpi_rollup", 1), ("log_column_check", 35)]:
        totals = QUERIES[name](spark, str(data_dir)).toArrow()
        assert totals.num_rows == row_count
        assert_same_rows(totals, run_sql(get_reference_sql(name), data_dir))
    assert QUERIES["approx_region_reach"](spark, str(data_dir)).collect() == [
        ("total", None, None, 0, 0)
    ]


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []

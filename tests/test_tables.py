"""Tests for table specs, table reads and writes, and the scratch directory for intermediate results."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tagloom.sources.scratch import materialize, scratch_scope, get_scratch_root
from tagloom.sources.spec import ConstraintViolation, SchemaMismatch, TableSpec
from tagloom.sources.tables import (
    WRITES_PER_COMPACTION,
    Table,
    read_table,
    resolve_table_location,
)
from tests.support import make_dataframe, published, stopping_before, tuples, write

PAIRS = TableSpec("key string NOT NULL, value int", key=("key",))
UNVERIFIED_PAIRS = replace(PAIRS, verified=False)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(
        spark, PAIRS, ({"key": key, "value": value} for key, value in rows)
    )


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "pairs")


def test_read_table_returns_none_for_missing_tables(spark, tmp_path, location, pairs):
    assert read_table(spark, str(tmp_path)) is None
    assert read_table(spark, location) is None
    assert read_table(spark, "table:no_such_table") is None
    with stopping_before("pairs"):
        Table(spark, location, UNVERIFIED_PAIRS).replace(pairs(("a", 1)))
    assert read_table(spark, location) is None


def test_reads_catalog_tables_by_name(spark, pairs):
    pairs(("a", 1)).createOrReplaceGlobalTempView("named_pairs")
    assert tuples(
        read_table(
            spark,
            resolve_table_location(spark, "table:global_temp", "named_pairs"),
            PAIRS,
        )
    ) == [("a", 1)]


def test_schema_mismatch_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    mismatched_path = write(tmp_path / "other.parquet", TableSpec("value bigint"), [])
    with pytest.raises(
        SchemaMismatch,
        match="key should be string but is missing; value should be int but is bigint",
    ):
        read_table(spark, mismatched_path, PAIRS)


@pytest.mark.parametrize("bad_rows", [[("b", 1), ("b", 1)], [(None, 1)]])
def test_key_constraint_violation_leaves_table_unchanged(
    spark, location, pairs, bad_rows
):
    Table(spark, location, PAIRS).replace(pairs(("a", None)))
    with pytest.raises(ConstraintViolation):
        Table(spark, location, PAIRS).replace(pairs(*bad_rows))
    assert published(spark, location) == [("a", None)]


def test_overwriting_table_from_itself_is_atomic(spark, location, pairs):
    def double_values() -> None:
        table = Table(spark, location, UNVERIFIED_PAIRS)
        table.replace(table.read().selectExpr("key", "value * 2 AS value"))

    Table(spark, location, UNVERIFIED_PAIRS).replace(pairs(("a", 1)))
    with stopping_before("pairs", publication=2):
        double_values()
    assert published(spark, location) == [("a", 1)]
    double_values()
    assert published(spark, location) == [("a", 2)]


def test_upserts_keep_latest_row_and_trigger_compaction(spark, location, pairs):
    table = Table(spark, location, UNVERIFIED_PAIRS)
    for i in range(WRITES_PER_COMPACTION + 1):
        table.upsert(pairs((f"own{i}", i), (f"shared{i % 2}", i or None)))
    insert_only_rows = [(f"own{i}", i) for i in range(WRITES_PER_COMPACTION + 1)]
    assert published(spark, location) == [
        *insert_only_rows,
        ("shared0", WRITES_PER_COMPACTION),
        ("shared1", WRITES_PER_COMPACTION - 1),
    ]
    assert len(table.folders()) == 2


def test_retried_step_replaces_previous_attempt(spark, location, pairs):
    for step, row in [(1, ("a", 1)), (2, ("b", 2)), (2, ("c", 3))]:
        Table(spark, location, UNVERIFIED_PAIRS, step).append(pairs(row))
    assert published(spark, location) == [("a", 1), ("c", 3)]
    with pytest.raises(ValueError, match="has moved on"):
        Table(spark, location, UNVERIFIED_PAIRS, step=1)


def test_unused_folders_excludes_data_needed_for_retry(spark, location, pairs):
    written_dirs = []
    for step in range(3):
        table = Table(spark, location, UNVERIFIED_PAIRS, step)
        table.replace(pairs(("a", step)))
        written_dirs += table.folders()
    assert Table(spark, location).unused_folders() == written_dirs[:1]
    assert all(Path(directory).exists() for directory in written_dirs)


def test_publish_does_not_overwrite_unmanaged_files(spark, location, pairs):
    write(Path(location) / "theirs.parquet", PAIRS, [{"key": "theirs"}])
    with pytest.raises(FileExistsError):
        Table(spark, location, PAIRS).replace(pairs(("a", 1)))
    assert published(spark, location) == [("theirs", None)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not scratch_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_shared_storage_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
                sparkContext=context,
            )
        )


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("yarn", "hdfs:///warehouse"), ("local[2]", "file:/warehouse")],
)
def test_scratch_root_falls_back_to_warehouse_accessible_to_all_executors(
    master, warehouse
):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )
    assert get_scratch_root(session) == f"{warehouse}/_scratch"

"""Test helpers for building small tables and comparing results."""

import inspect
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tagloom.functions.geohash import ALPHABET
from tagloom.queries.catalog import QUERIES
from tagloom.sources.files import HadoopFileSystem
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import require_table

NOON = datetime(2025, 3, 10, 12)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema.toNullable()))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema.toNullable())


def write(path: Path, spec: TableSpec, rows: Iterable[dict]) -> str:
    """Write rows to a single Parquet file with small row groups and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path, row_group_size=200)
    return str(path)


def log_rows(*rows: dict) -> list[dict]:
    """Fill in log row defaults: a sequential ``log_id`` from 1, and noon for ``ts`` and ``received_at``."""
    return [
        {"log_id": log_id, "ts": NOON, "received_at": NOON} | row
        for log_id, row in enumerate(rows, 1)
    ]


def bisect_geohash(longitude: float, latitude: float, length: int = 8) -> str:
    """Compute a reference geohash by alternately bisecting longitude and latitude, five bits per character."""
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(5 * length):
        bounds = ranges[bit_index % 2]
        degrees = (longitude, latitude)[bit_index % 2]
        midpoint = sum(bounds) / 2
        bits += "01"[degrees >= midpoint]
        bounds[degrees < midpoint] = midpoint
    return "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, len(bits), 5)
    )


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL defined in the query's module, or None if there is none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def published(
    spark: SparkSession, table_path: str | Path, *columns: str
) -> list[tuple]:
    """Read the table at ``table_path`` and return its rows as sorted tuples."""
    return tuples(require_table(spark, str(table_path)), *columns)


@contextmanager
def rows_moved(spark: SparkSession):
    """Yield a counter filled on exit with the block's input (``read``) and shuffle write (``shuffled``) row counts."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(table: str, publication: int = 1):
    """Fail a table's nth commit after its data files are written, and assert that the block raises."""
    create_text = HadoopFileSystem.create_text

    def create_text_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path.endswith(f"/{table}/_published/{publication:010d}.json"):
            raise SimulatedJobFailure("stopped for the test")
        create_text(fs, path, text)

    with patch.object(
        HadoopFileSystem, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="stopped for the test"):
        yield


def _sort_key(row: tuple) -> tuple:
    def nulls_first_key(values: Iterable) -> list:
        return [(value is not None, value) for value in values]

    non_float_values = (value for value in row if not isinstance(value, float))
    return repr(list(non_float_values)), nulls_first_key(
        value for value in row if isinstance(value, float)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point error."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    column_types = [
        {field.name: field.type.id for field in table.schema} for table in tables
    ]
    assert column_types[0] == column_types[1]
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in column_types[0])), key=_sort_key
        )
        for table in tables
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_values_match, a, b))
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)

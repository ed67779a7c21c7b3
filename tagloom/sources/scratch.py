"""Scratch storage in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tagloom.settings import get_table_codec
from tagloom.sources.files import HadoopFileSystem

_run_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a folder in the warehouse.

    The fallback raises ``RuntimeError`` if the warehouse is on a local file system outside local mode.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith(("file:", "/"))
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/_scratch"


def _get_run_folder(spark: SparkSession) -> str:
    scratch_root = get_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, scratch_root)
    if run_key not in _run_folders:
        _run_folders[run_key] = HadoopFileSystem(spark, scratch_root).folder_until_exit(
            scratch_root
        )
    return _run_folders[run_key]


def new_scratch_location(spark: SparkSession, prefix: str = "rows") -> str:
    """Return a unique path that is deleted when the current ``scratch_scope`` (or, if none, the application) exits."""
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate results on exit, so they don't accumulate in a long-running stream."""
    run_folder = _get_run_folder(spark)
    with HadoopFileSystem(spark, run_folder).temporary_folder(run_folder) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute the rows once by writing them to Parquet and reading them back, which truncates lineage.

    Unlike a checkpointed RDD, the result has accurate size statistics for join planning and supports
    column pruning, row group skipping and partition pruning.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark)
    rows.write.partitionBy(*partition_by).parquet(
        location, compression=get_table_codec(spark)
    )
    return spark.read.schema(rows.schema).parquet(location)

"""Ranking and lag operations that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lag,
    spark_partition_id,
    struct,
)

from tagloom.sources.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies small limits before the shuffle, so a hot group shuffles only ``limit`` rows per task.
    For limits above Spark's threshold, this function applies the per-partition limit itself.
    """

    def take_top_n(df: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return df.withColumn(rank_column, row_number).filter(
            f"{rank_column} <= {limit}"
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows.withColumn("_task", spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return take_top_n(rows, *keys)


def _assign_range_slices(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size, adding the partition id as ``_slice``.

    The range boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def _slice_summary_window() -> Window:
    """Return a window over a summary that has one row per slice."""
    return Window.partitionBy(isnull("_slice")).orderBy("_slice")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must have no ties."""
    sliced = _assign_range_slices(rows, order_by)
    preceding_count = F.sum("count").over(_slice_summary_window()) - col("count")
    offsets = (
        sliced.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_offset"))
    )
    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return sliced.join(broadcast(offsets), "_slice").select(
        *rows.columns, row_number.alias(output_column)
    )


def with_previous_row(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the same group, or null for the group's first row.

    ``order_by`` is ascending and must have no ties within a group. A large group spans many slices, so the
    first row of a slice falls back to the last row of the previous slice.
    """
    sliced = _assign_range_slices(rows, [key, *order_by])
    row_struct = struct(
        key, *order_by, *(name for name in rows.columns if name not in (key, *order_by))
    )
    last_rows = sliced.groupBy("_slice").agg(F.max(row_struct).alias("_last"))
    boundary_rows = last_rows.select(
        "_slice", lag("_last").over(_slice_summary_window()).alias("_handed")
    )
    previous_in_slice = lag(row_struct).over(
        Window.partitionBy("_slice", key).orderBy(*order_by)
    )
    return (
        sliced.withColumn("_in_slice", previous_in_slice)
        .join(broadcast(boundary_rows), "_slice")
        .selectExpr(
            *rows.columns,
            f"coalesce(_in_slice, if(_handed.{key} = {key}, _handed, NULL)) AS previous",
        )
    )

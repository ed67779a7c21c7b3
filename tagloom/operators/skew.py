"""Helpers for mitigating data skew caused by hot keys, such as placeholder ids, or by large input files."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tagloom.settings import get_broadcast_threshold, get_rows_per_task
from tagloom.sources.files import iter_file_sizes
from tagloom.sources.scratch import materialize

# Caps the size of the hot key broadcast. Any key past this limit has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100
_SAMPLED_ROWS_PER_BLOCK = 20

# Column holding the number of source rows that each summary row represents.
SAMPLE_WEIGHT_COLUMN = "stands_for"

# Minimum on-disk size that justifies a separate task, and the default Parquet row group size.
_MIN_TASK_BYTES = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# On-disk bytes per task that still fit in memory after the rows are exploded.
_PACKED_TASK_BYTES = 8 * 1024 * 1024


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: 8 bytes, plus the payload for variable-length types."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            expr("0L"),
            lambda total, item: total
            + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return expr("8L")
    return expr("8L") + coalesce(payload_bytes, lit(0))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast, based on its estimated in-memory size.

    File size is a poor proxy: it ignores decompression and any explode after the scan, and it includes
    rows that were filtered out.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold <= 0:
        return False
    row_bytes = 8 + sum(
        _estimate_value_bytes(rows[position], field.dataType)
        for position, field in enumerate(rows.schema)
    )
    return (rows.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= threshold


def repartition_for_parallelism(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a file-backed DataFrame before parsing or tagging if its file layout could leave most cores idle.

    A scan can't split a row group. Input that is guaranteed to have enough row groups is returned unchanged.
    """
    files = df.inputFiles()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    total_bytes = sum(iter_file_sizes(df.sparkSession, files))
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    if num_partitions <= 2 * max(len(files), math.ceil(total_bytes / _ROW_GROUP_BYTES)):
        return df
    # Hash partitioning avoids the sort that round-robin requires. Including the partition id keeps
    # duplicates from different input partitions spread out.
    return df.repartition(num_partitions, row_id, spark_partition_id())


def estimate_explode_partitions(*sources: DataFrame) -> int:
    """Estimate the partition count for rows from ``sources`` that will be exploded after a shuffle.

    Spark would size the partitions from the unexploded rows, causing tasks to spill.
    """
    spark = sources[0].sparkSession
    total_bytes = sum(
        iter_file_sizes(spark, {file for df in sources for file in df.inputFiles()})
    )
    return max(
        math.ceil(total_bytes / _PACKED_TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )


def sample_summary_keys(summary: DataFrame, key: str) -> DataFrame:
    """Materialize a weighted sample of a summary's keys, preserving approximate row counts for hot key detection."""
    sample_interval = max(
        get_rows_per_task(summary.sparkSession) // _SAMPLED_ROWS_PER_TASK, 1
    )
    sample = summary.select(key, SAMPLE_WEIGHT_COLUMN).filter(
        f"rand(1234567) * {sample_interval} < {SAMPLE_WEIGHT_COLUMN}"
    )
    return materialize(
        sample.groupBy(key).agg(
            expr(
                f"sum(greatest({SAMPLE_WEIGHT_COLUMN}, {sample_interval})) AS {SAMPLE_WEIGHT_COLUMN}"
            )
        )
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the number of ``_tasks`` each needs.

    Counts are estimated from a sample. They only affect partitioning, so sampling error can't change results.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    samples_per_task = min(rows_per_task, _SAMPLED_ROWS_PER_TASK)
    sample_probability = (
        col(SAMPLE_WEIGHT_COLUMN) if SAMPLE_WEIGHT_COLUMN in rows.columns else lit(1)
    ) * (samples_per_task / rows_per_task)
    sample = (
        rows.select(*keys, sample_probability.alias("_chance"))
        .filter("rand(0) < _chance")
        .dropna()
    )
    key_counts = sample.groupBy(*keys).agg(expr("sum(greatest(_chance, 1)) AS count"))
    hot_keys = (
        key_counts.filter(f"count > {samples_per_task}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return materialize(
        hot_keys.selectExpr(*keys, f"int(ceil(count / {samples_per_task})) AS _tasks")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has few rows per key.

    ``lookup`` is scanned to estimate its size before the join, so ``materialize`` it if it is expensive to compute.
    A small lookup is broadcast. Otherwise both sides are shuffled, with hot and null keys salted.
    ``keys_like`` is an optional DataFrame or summary with the same keys as ``rows`` that is cheaper to sample.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if not lookup.inputFiles():
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)

    hot_keys = broadcast(
        detect_hot_keys(rows if keys_like is None else keys_like, join_keys)
    )
    # Salting by input partition id spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    null_key_condition = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salt_sql = f"if({null_key_condition}, spark_partition_id(), spark_partition_id() % coalesce(_tasks, 1))"
    salted_rows = (
        rows.join(hot_keys, join_keys, "left")
        .withColumn("_salt", expr(salt_sql))
        .drop("_tasks")
    )
    all_salts = expr("explode(sequence(0, coalesce(_tasks, 1) - 1))")
    replicated_lookup = (
        lookup.join(hot_keys, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_tasks")
    )
    # Force a sort-merge join: the lookup is too large, but Spark might broadcast it based on its compressed file size.
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def find_pairs_sharing_key(
    rows: DataFrame, key: str, item: str, condition: str = "true"
) -> DataFrame:
    """Return distinct item pairs (``<item>_a`` < ``<item>_b``) that share a key and satisfy ``condition``.

    ``condition`` is a SQL predicate over the other columns, referenced as ``<column>_a`` and ``<column>_b``. It is
    evaluated in the self-join, so rejected pairs are never shuffled. Items under a hot key are split into blocks
    and each pair of blocks gets its own join key, which spreads the work across tasks without missing any pair.
    Hot keys are detected from a sample, which only affects partitioning.
    """
    spark = rows.sparkSession
    block_size = math.isqrt(get_rows_per_task(spark))
    samples_per_block = min(block_size, _SAMPLED_ROWS_PER_BLOCK)
    sample = materialize(
        rows.select(key).filter(f"rand(0) < {samples_per_block / block_size}D")
    )
    hot_keys = (
        sample.groupBy(key)
        .agg(expr(f"ceil(count(*) / {samples_per_block}) AS _blocks"))
        .filter("_blocks > 1")
    )
    num_partitions = max(
        math.ceil(sample.count() / (samples_per_block * block_size)),
        spark.sparkContext.defaultParallelism,
    )
    value_cols = [name for name in rows.columns if name != key]
    tiles = (
        lookup_join(rows, materialize(hot_keys), key, "left")
        .fillna(1, ["_blocks"])
        .selectExpr(
            "*",
            f"pmod(xxhash64({item}), _blocks) AS _own",
            "explode(sequence(0, _blocks - 1)) AS _other",
        )
        .withColumn(
            "_tile", expr("least(_own, _other) * _blocks + greatest(_own, _other)")
        )
        .selectExpr(key, *value_cols, "int(sign(_own - _other)) AS _side", "_tile")
        .repartition(num_partitions, key, "_tile")
    )

    def build_join_side(suffix: str) -> DataFrame:
        return tiles.selectExpr(
            key,
            "_tile",
            *(f"{name} AS {name}_{suffix}" for name in (*value_cols, "_side")),
        )

    # Both sides of the self-join reuse the same shuffle.
    pairs = (
        build_join_side("a")
        .join(build_join_side("b").hint("merge"), [key, "_tile"])
        .filter("_side_a + _side_b = 0")
    )
    return (
        pairs.filter(f"{item}_a < {item}_b AND ({condition})")
        .select(f"{item}_a", f"{item}_b")
        .distinct()
    )

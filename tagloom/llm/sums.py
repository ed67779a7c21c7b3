"""Distributed element-wise sum of fixed-size arrays over a DataFrame of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.llm.arrays import from_binary, to_binary

_BLOCK_BYTES = 8 << 20
_VALUES_PER_ROW = 1 << 16
_PARTIAL_SUMS_SCHEMA = "first bigint, values binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    values = from_binary(parts["values"].combine_chunks(), np.float64)[0].reshape(
        len(parts), -1
    )
    return pa.table(
        {
            "first": parts["first"][:1],
            "values": to_binary(values.sum(axis=0, keepdims=True)),
        }
    )


def sum_over_blocks(
    rows: DataFrame, func: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each block of rows and sum the resulting 1-D arrays. ``rows`` must not be empty.

    Each task computes a partial sum and Spark merges them, so only the final sum is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.asarray(sum(map(func, _blocks(batches))), np.float64)
        if total.ndim:
            starts = np.arange(0, len(total), _VALUES_PER_ROW)
            yield pa.record_batch(
                {
                    "first": starts,
                    "values": to_binary(total, np.append(starts, len(total))),
                }
            )

    sums = (
        rows.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
        .groupBy("first")
        .applyInArrow(_merge_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .toArrow()
    )
    return from_binary(sums.sort_by("first")["values"].combine_chunks(), np.float64)[0]

"""Helpers for ragged arrays stored as flat NumPy arrays: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Number of partial counts a task buffers before aggregating them and emitting them to the shuffle.
_MAX_BUFFERED_COUNTS = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges of about ``chunk_size`` values, not counting each range's last row.

    Chunks are balanced to avoid a small remainder at the end.
    """
    num_chunks = max(1, round(offsets[-1] / chunk_size))
    start_rows = np.flatnonzero(
        np.diff(offsets[:-1] * num_chunks // max(offsets[-1], 1), prepend=-1)
    )
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom permutation of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def from_binary(
    rows: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of an Arrow string or binary array, which must have no nulls."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array from each row's bytes. ``offsets`` can be omitted for a 2-D array."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values).ravel(),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_lists(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return rows.flatten().to_numpy(), sizes_to_offsets(rows.value_lengths().to_numpy())


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def release_memory() -> None:
    """Release unused memory to the OS. The Arrow and C library allocators would otherwise each retain their own."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def preaggregate_counts(partial_counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum the last column grouped by the others, map-side and in bounded memory. Spark does the final aggregation."""

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        *keys, count_col = tables[0].column_names
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([(count_col, "sum")])
        )
        return (
            sums.select([*keys, f"{count_col}_sum"])
            .rename_columns([*keys, count_col])
            .to_batches(1 << 16)
        )

    buffer, buffered_rows = [], 0
    for table in partial_counts:
        buffer.append(table)
        buffered_rows += len(table)
        if buffered_rows >= _MAX_BUFFERED_COUNTS:
            yield from sum_by_key(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from sum_by_key(buffer)

"""Vectorized operations that run within a single task on a size-limited chunk of rows.

Graphs are passed as Arrow batches with a ``members`` column. Each row is a list of node names
that are all connected to each other.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Emit labels in batches of this many rows to avoid holding all output strings in memory at once.
_LABELS_PER_BATCH = 10_000
# Labelling uses several times the memory of a chunk's node names, in all of an executor's workers concurrently.
_MAX_CHUNK_BYTES = 4 << 20


def _rank_texts(strings: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, the indices that sort them by code point, and each input string's dense rank."""
    encoded = strings.cast(pa.large_string()).dictionary_encode().combine_chunks()
    order = pc.sort_indices(encoded.dictionary).to_numpy().astype(np.int32)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order), dtype=np.int32)
    return encoded.dictionary, order, ranks[encoded.indices.to_numpy()]


def _dictionary_encode_sorted(strings: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings sorted by code point, and each input string's index into them."""
    dictionary, order, ranks = _rank_texts(strings)
    return dictionary.take(order).cast(strings.type), ranks.astype(np.int64)


def _min_connected_node(
    nodes: np.ndarray, row_sizes: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. ``row_sizes`` splits ``nodes`` into graph rows."""
    left = nodes
    right = np.repeat(nodes[np.cumsum(row_sizes) - row_sizes], row_sizes)
    parent = np.arange(node_count, dtype=nodes.dtype)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    members = pa.chunked_array(
        [batch["members"] for batch in batches] or [pa.array([], pa.list_(pa.string()))]
    )
    row_sizes = pc.list_value_length(members).to_numpy()
    row_sizes = row_sizes[row_sizes > 0]
    if not row_sizes.size:
        return
    names, order, nodes = _rank_texts(pc.list_flatten(members))
    pa.default_memory_pool().release_unused()
    indices_by_column = {
        "node": order,
        "component": order[_min_connected_node(nodes, row_sizes, len(order))],
    }
    for start in range(0, len(order), _LABELS_PER_BATCH):
        batch_slice = slice(start, start + _LABELS_PER_BATCH)
        yield pa.record_batch(
            {
                column: names.take(indices[batch_slice]).cast(members.type.value_type)
                for column, indices in indices_by_column.items()
            }
        )


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` with its ``component``: the smallest node connected to it within these batches."""
    yield from _label_components(batches)
    # Spark keeps idle workers alive, and each would otherwise retain the memory used by its largest chunk.
    pa.default_memory_pool().release_unused()


def fits_in_chunk(member_count: int, name_bytes: int, share_size: int) -> bool:
    """Return whether a graph's member count and total node name bytes are within the limits of one chunk."""
    return member_count <= share_size and name_bytes <= _MAX_CHUNK_BYTES


def _row_sizes(members: pa.ListArray) -> np.ndarray:
    """Return each row's member count and the total size of its node names in bytes."""
    member_counts = pc.list_value_length(members).to_numpy()
    byte_lengths = pc.binary_length(members.flatten()).fill_null(0).to_numpy()
    return np.column_stack(
        [
            member_counts,
            np.diff(
                np.append(0, np.cumsum(byte_lengths))[np.cumsum(member_counts)],
                prepend=0,
            ),
        ]
    )


def label_in_shares(
    batches: Iterable[pa.RecordBatch], share_size: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``label_components`` to consecutive chunks of rows.

    A chunk ends once it reaches ``share_size`` members or ``_MAX_CHUNK_BYTES`` of node names.
    """
    limits = np.array([share_size, _MAX_CHUNK_BYTES])
    chunk, remaining_capacity = [], limits
    for batch in batches:
        row_sizes = _row_sizes(batch["members"])
        while (
            split_index := (row_sizes.cumsum(axis=0) < remaining_capacity)
            .all(axis=1)
            .sum()
            + 1
        ) <= len(row_sizes):
            yield from label_components([*chunk, batch.slice(0, split_index)])
            chunk = []
            remaining_capacity = limits
            batch = batch.slice(split_index)
            row_sizes = row_sizes[split_index:]
        chunk.append(batch)
        remaining_capacity = remaining_capacity - row_sizes.sum(axis=0)
    yield from label_components(chunk)


def _propagate_labels(
    offsets: np.ndarray,
    neighbours: np.ndarray,
    frontier: np.ndarray,
    labels: np.ndarray,
    visited: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frontier's unvisited neighbours, each with its smallest incoming label, and mark them visited."""
    degrees = offsets[frontier + 1] - offsets[frontier]
    reached = neighbours[
        np.repeat(offsets[frontier] - np.cumsum(degrees) + degrees, degrees)
        + np.arange(degrees.sum())
    ]
    is_unvisited = ~visited[reached]
    reached = reached[is_unvisited]
    labels = np.repeat(labels, degrees)[is_unvisited]
    order = np.argsort(labels, kind="stable")
    reached, first_indices = np.unique(reached[order], return_index=True)
    visited[reached] = True
    return reached, labels[order][first_indices]


def search_from_sources(
    batches: Iterator[pa.RecordBatch], first_hop: int
) -> Iterator[pa.RecordBatch]:
    """Run a multi-source breadth-first search. Members of rows with a ``source`` start at distance ``first_hop``."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    names, nodes = _dictionary_encode_sorted(pc.list_flatten(table["members"]))
    row_sizes = pc.list_value_length(table["members"]).to_numpy()
    row_offsets = np.concatenate([[0], np.cumsum(row_sizes)])
    node_offsets = np.concatenate([[0], np.cumsum(np.bincount(nodes))])
    rows_by_node = np.repeat(np.arange(len(row_sizes)), row_sizes)[np.argsort(nodes)]

    sources, labels = _dictionary_encode_sorted(table["source"].drop_null())
    visited_rows = table["source"].is_valid().to_numpy().copy()
    visited_nodes = np.zeros(len(names), bool)
    hops = np.zeros(len(names), np.int32)
    nearest_source = np.zeros(len(names), np.int64)
    frontier_rows = np.flatnonzero(visited_rows)
    hop = first_hop
    while frontier_rows.size:
        frontier_nodes, labels = _propagate_labels(
            row_offsets, nodes, frontier_rows, labels, visited_nodes
        )
        hops[frontier_nodes], nearest_source[frontier_nodes] = hop, labels
        frontier_rows, labels = _propagate_labels(
            node_offsets, rows_by_node, frontier_nodes, labels, visited_rows
        )
        hop += 1
    yield pa.record_batch(
        {
            "node": names.filter(visited_nodes),
            "hops": hops[visited_nodes],
            "source": sources.take(nearest_source[visited_nodes]),
        }
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def min_hash_bands(
    hash_sets: pa.ListArray, bands: range, band_size: int
) -> pa.ListArray:
    """For each non-empty list of 64-bit hashes, return one digest of ``band_size`` MinHash values per given band."""
    hashes = hash_sets.flatten().to_numpy().view(np.uint64)
    set_sizes = hash_sets.value_lengths().to_numpy()
    set_offsets = np.cumsum(set_sizes) - set_sizes
    seeds = _splitmix64_finalize(
        np.arange(bands.start * band_size, bands.stop * band_size, dtype=np.uint64) + 1
    ).reshape(-1, band_size)
    digests = np.zeros((len(bands), len(hash_sets)), np.uint64)
    for band, band_seeds in enumerate(seeds):
        for seed in band_seeds:
            digests[band] = _splitmix64_finalize(
                digests[band]
                + np.minimum.reduceat(_splitmix64_finalize(hashes ^ seed), set_offsets)
            )
    output_offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * len(bands)
    return pa.ListArray.from_arrays(output_offsets, digests.T.ravel().view(np.int64))

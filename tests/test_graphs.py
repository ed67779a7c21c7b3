"""Tests for connected components and shortest distances against a reference breadth-first search (BFS)."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tagloom.operators.array_tasks import label_components, label_in_shares
from tagloom.operators.components import (
    connected_components,
    merge_local_components,
    vertex_components,
)
from tagloom.operators.distances import find_nearest_source
from tagloom.settings import ROWS_PER_TASK
from tagloom.sources.spec import TableSpec
from tests.support import make_dataframe, settings, tuples


def graph(spark, rows):
    return make_dataframe(
        spark, TableSpec("members array<string>"), ({"members": row} for row in rows)
    )


def search(rows: list[list[str]], sources: set[str]) -> dict[str, tuple[int, str]]:
    """Return (hops, nearest source) for each reachable node using BFS, breaking ties by the smallest source."""
    visited = frontier = {
        node: (0, node) for row in rows for node in row if node in sources
    }
    while frontier:
        reached = {}
        for row in rows:
            for hops, source in (frontier[node] for node in row if node in frontier):
                for node in set(row) - set(visited):
                    reached[node] = min(
                        reached.get(node, (hops + 1, source)), (hops + 1, source)
                    )
        visited, frontier = visited | reached, reached
    return visited


def reference_connected_components(rows: list[list[str]]) -> dict[str, str]:
    labels = {}
    for node in sorted({node for row in rows for node in row}):
        if node not in labels:
            labels |= dict.fromkeys(search(rows, {node}), node)
    return labels


def make_edge_case_graph() -> list[list[str]]:
    """Build a graph with a long shuffled chain, a hub in a third of the rows, small groups and a few edge cases."""
    rng = random.Random(0)
    chain = rng.sample([f"c{i}" for i in range(300)], 300)
    return [
        *(list(edge) for edge in zip(chain, chain[1:])),
        *(["hub", f"{rng.choice('az')}{i}"] for i in range(300)),
        *(
            [f"g{rng.randrange(900)}" for _ in range(rng.randint(1, 3))]
            for _ in range(300)
        ),
        *([], ["self", "self"], ["😀", "￮"], ["", " "]),
    ]


@search_settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.lists(st.text("ab😀￮", max_size=2), max_size=4), max_size=8)),
    st.integers(1, 30),
)
def test_chunked_labeling_preserves_nodes_and_connectivity(batches, chunk_size):
    arrow_batches = [
        pa.record_batch({"members": pa.array(rows, pa.list_(pa.string()))})
        for rows in batches
    ]
    output_batches = list(label_in_shares(arrow_batches, chunk_size))
    edges = [
        [row["node"], row["component"]]
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        [row for rows in batches for row in rows]
    )
    assert all(batch.num_rows < chunk_size + 4 for batch in output_batches)


@pytest.mark.parametrize("share_size", ["40", "1000000"])
def test_connected_components_match_bfs(spark, share_size):
    rows = make_edge_case_graph()
    with settings(spark, {ROWS_PER_TASK: share_size}):
        labels = connected_components(graph(spark, rows)).collect()
    assert sorted(labels) == sorted(reference_connected_components(rows).items())


def test_vertex_components_preserves_attributes_and_ignores_dangling_edges(spark):
    vertices = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, "d")], "key int, name string"
    )
    edges = spark.createDataFrame(
        [(2, 1), (1, 2), (3, 9), (9, 4), (4, None)], "start int, finish int"
    )
    assert tuples(vertex_components(vertices, edges, "key", "start", "finish")) == [
        (1, "a", "1"),
        (2, "b", "1"),
        (3, None, "3"),
        (4, "d", "4"),
    ]


def test_distances_match_bfs_when_core_exceeds_task_limit(spark):
    rng = random.Random(1)
    core = [[f"n{rng.randrange(40)}" for _ in range(3)] for _ in range(60)]
    tails = [
        [f"n{tail}" + "-" * step, f"n{tail}" + "-" * (step + 1)]
        for tail in range(6)
        for step in range(25)
    ]
    rows = [*core, *tails, ["far", "away"], ["alone"]]
    sources = {"n11", "n12", "alone", "absent"}
    sources_df = make_dataframe(
        spark, TableSpec("node string"), ({"node": node} for node in sources)
    )
    with settings(spark, {ROWS_PER_TASK: "120"}):
        actual = find_nearest_source(graph(spark, rows), sources_df).collect()
    assert sorted(actual) == sorted(
        (node, *nearest) for node, nearest in search(rows, sources).items()
    )


def test_chunk_labels_are_streamed_in_batches():
    rows = [[f"{i:040}", f"{i + 1:040}"] for i in range(0, 200_000, 2)]
    chunk = pa.record_batch({"members": pa.array(rows)})
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    labels = {}
    for batch in label_in_shares([chunk], share_size=1_000_000):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        labels.update(zip(batch["node"].to_pylist(), batch["component"].to_pylist()))
    assert labels == {node: row[0] for row in rows for node in row}
    assert peak_bytes < 1.6 * chunk.nbytes


@pytest.mark.parametrize("length", [100, 1000])
def test_task_memory_is_bounded_regardless_of_node_id_length(length):
    def generate_batches():
        for batch_index in range(60):
            node_ids = [
                f"{batch_index}-{i}".rjust(length) for i in range(1_000_000 // length)
            ]
            yield pa.record_batch(
                {"members": pa.array(zip(node_ids[::2], node_ids[1::2]))}
            )

    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    label_count = 0
    root_count = 0
    for batch in label_in_shares(generate_batches(), share_size=1_000_000):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        label_count += batch.num_rows
        root_count += pc.equal(batch["node"], batch["component"]).true_count
    assert label_count == 2 * root_count == 60_000_000 // length
    assert peak_bytes < 20_000_000


def test_small_graph_with_long_node_ids_is_split_across_tasks(spark, monkeypatch):
    def label_with_memory_limit(batches):
        batches = list(batches)
        if sum(batch.nbytes for batch in batches) > 5_000_000:
            raise MemoryError("one task holds too much of the graph")
        return label_components(batches)

    monkeypatch.setattr(
        "tagloom.operators.components.label_components", label_with_memory_limit
    )
    # Each node belongs to its own local component and to that of the first node in its group of three.
    local_df = spark.range(9000).selectExpr(
        "id", "explode(array(id, id - id % 3)) AS piece"
    )
    labels_df = merge_local_components(
        local_df.selectExpr(
            "lpad(id, 1000, '0') AS node", "lpad(piece, 1000, '0') AS component"
        )
    )
    actual = labels_df.selectExpr("bigint(node)", "bigint(component)").collect()
    assert sorted(actual) == [(node, node - node % 3) for node in range(9000)]

"""Connected components by iterative graph contraction.

A graph is a DataFrame with a ``members`` column of type ``array<string>``. Each row connects all of its nodes:
an edge is a row with two members, and an isolated node is a row with one.

Each iteration partitions the rows across tasks, which process them in chunks limited to roughly
``get_rows_per_task`` members and a few megabytes. Nodes connected within a chunk are merged into a local
component, labelled with its smallest node. A node that appears in several chunks connects their local
components, and these edges form the next, smaller graph. Small components are resolved in the first
iterations and even a chain shrinks by a third per iteration, so the work decreases geometrically. Hubs
(high-degree nodes) add no extra cost: their rows are split like any others, and each chunk emits a single
row per hub.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, first, row_number, when

from tagloom.operators.array_tasks import (
    fits_in_chunk,
    label_components,
    label_in_shares,
)
from tagloom.operators.skew import lookup_join
from tagloom.settings import get_rows_per_task
from tagloom.sources.scratch import materialize

LOCAL_COMPONENTS_SCHEMA = "node string, component string"


def _label_local_components(graph: DataFrame, seed: int) -> DataFrame:
    """Partition the graph and label the local components of each chunk."""
    # Partition by the smallest member hash to co-locate overlapping rows. Rebalancing splits partitions
    # skewed by a hub, and the total sort order ensures that a retried task produces the same chunks.
    partition_key = expr(
        f"array_min(transform(members, node -> xxhash64({seed}, node)))"
    )
    return (
        graph.select("members", partition_key.alias("anchor"))
        .hint("rebalance", "anchor")
        .sortWithinPartitions("anchor", "members")
        .mapInArrow(
            partial(label_in_shares, share_size=get_rows_per_task(graph.sparkSession)),
            LOCAL_COMPONENTS_SCHEMA,
        )
    )


def _contract(local_components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with its smallest local ``component``, and the graph of edges between local components."""
    # A node has at most one row per chunk, which bounds the size of each window partition.
    node_window = (
        Window.partitionBy("node")
        .orderBy("component")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = materialize(
        local_components.select(
            when(row_number().over(node_window) == 1, col("node")).alias("node"),
            first("component").over(node_window).alias("smallest"),
            "component",
        ).selectExpr("node", "smallest", "nullif(component, smallest) AS other")
    )
    return (
        ranked.filter("node IS NOT NULL").selectExpr("node", "smallest AS component"),
        ranked.filter("other IS NOT NULL").selectExpr(
            "array(smallest, other) AS members"
        ),
    )


def connected_components(graph: DataFrame) -> DataFrame:
    """Return a materialized table of each ``node`` and its ``component``, the smallest node connected to it.

    Duplicate rows don't affect the result but are still shuffled, so deduplicate first if there are many.
    """
    return merge_local_components(_label_local_components(graph, seed=0))


def merge_local_components(local_components: DataFrame) -> DataFrame:
    """Merge per-chunk labels with schema ``LOCAL_COMPONENTS_SCHEMA`` into the graph's ``connected_components``."""
    labels_by_iteration = []
    while True:
        node_labels, graph = _contract(local_components)
        labels_by_iteration.append(node_labels)
        edge_count, name_bytes = graph.selectExpr(
            "count(*)", "sum(octet_length(array_join(members, '')))"
        ).first()
        if fits_in_chunk(
            2 * edge_count, name_bytes or 0, get_rows_per_task(graph.sparkSession)
        ):
            break
        local_components = _label_local_components(
            graph.distinct(), seed=len(labels_by_iteration)
        )

    # The remaining graph now fits in a single chunk.
    labels = (
        materialize(
            graph.repartition(1).mapInArrow(label_components, LOCAL_COMPONENTS_SCHEMA)
        )
        if edge_count
        else labels_by_iteration.pop()
    )
    for node_labels in reversed(labels_by_iteration):
        label_updates = labels.filter("node != component").toDF("piece", "component")
        relabelled = lookup_join(
            node_labels.toDF("node", "piece"), label_updates, "piece", "left"
        )
        labels = materialize(
            relabelled.selectExpr("node", "coalesce(component, piece) AS component")
        )
    return labels


def vertex_components(
    vertices: DataFrame,
    edges: DataFrame,
    id_col: str = "id",
    src_col: str = "src",
    dst_col: str = "dst",
) -> DataFrame:
    """Add ``component`` to each vertex: the smallest connected vertex id, compared and returned as a string.

    Edges are undirected. Edges with an endpoint missing from ``vertices`` are ignored.
    """
    valid_edges = edges.selectExpr(
        f"string({src_col}) AS _source", f"string({dst_col}) AS _target"
    )
    for endpoint_col in valid_edges.columns:
        valid_edges = lookup_join(
            valid_edges,
            vertices.selectExpr(f"string({id_col}) AS {endpoint_col}"),
            endpoint_col,
            "left_semi",
        )
    labels = connected_components(
        valid_edges.selectExpr("sort_array(array(_source, _target)) AS members")
    )
    return (
        vertices.withColumn("_node", expr(f"string({id_col})"))
        .join(labels.toDF("_node", "_label"), "_node", "left")
        .select(*vertices.columns, expr("coalesce(_label, _node) AS component"))
    )

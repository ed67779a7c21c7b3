"""DataFrame-only connected components using randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration maps every node to a representative: whichever of itself and its neighbours has the smallest hash.
Edges between representatives form the next graph. An iteration removes a constant fraction of the nodes on
average, so even a path graph needs only O(log n) iterations. To limit skew, high-degree nodes are pre-aggregated
before every shuffle and salted in every join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components_by_contraction(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by one of the component's nodes.

    ``edges`` must have two columns of the same type. Edges are undirected; those with a null endpoint are ignored.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min(
            struct(xxhash64(lit(len(mappings)), "neighbour"), "neighbour")
        )["neighbour"]
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("joined"))
        )
        mappings.append(mapping)
        remapped_edges = lookup_join(edges, mapping.toDF("a", "new_a"), "a")
        remapped_edges = lookup_join(
            remapped_edges, mapping.toDF("b", "new_b"), "b", keys_like=edges
        )
        edges = _normalize_edges(remapped_edges.select("new_a", "new_b").toDF("a", "b"))

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        with_labels = lookup_join(
            mapping, labels.toDF("joined", "component"), "joined", "left"
        )
        labels = materialize(
            with_labels.selectExpr("node", "coalesce(component, joined) AS component")
        )
    return labels

"""Shortest distances from a set of source nodes, using the graph format described in ``components``.

A breadth-first search with one Spark job per hop would need hundreds of jobs on a long chain. However,
the first few hops cover the dense core, and removing it splits the graph into smaller components. Each
component that fits in a task is searched to completion locally, and only larger ones continue hop by hop.
"""

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tagloom.operators.array_tasks import search_from_sources
from tagloom.operators.components import connected_components
from tagloom.operators.skew import lookup_join
from tagloom.settings import get_rows_per_task
from tagloom.sources.scratch import materialize


def _remove_frontier(graph: DataFrame, frontier: DataFrame) -> DataFrame:
    """Remove frontier nodes from the graph, labelling each row with the smallest ``source`` of its removed nodes."""
    nodes = graph.selectExpr("members AS linked", "explode(members) AS node")
    remaining = (
        lookup_join(nodes, frontier, "node", "left")
        .groupBy("linked")
        .agg(
            expr("sort_array(collect_set(if(source IS NULL, node, NULL))) AS members"),
            expr("min(source) AS source"),
        )
    )
    return materialize(remaining.filter("size(members) > 0").drop("linked"))


def _search_small_components(
    graph: DataFrame, first_hop: int
) -> tuple[DataFrame, DataFrame]:
    """Fully search the components that fit in a task. Return their distances and the rows of larger components.

    Components that the search hasn't reached by now are unreachable and are excluded from both results.
    """
    spark = graph.sparkSession
    labels = connected_components(graph)
    labelled_rows = materialize(
        lookup_join(graph.withColumn("node", expr("members[0]")), labels, "node")
    )
    reachable_components = materialize(
        labelled_rows.groupBy("component")
        .agg(expr("sum(size(members)) AS size"), expr("count(source) AS touched_rows"))
        .filter("touched_rows > 0")
    )
    is_small = col("size") <= get_rows_per_task(spark)
    total_small_size = (
        reachable_components.filter(is_small)
        .selectExpr("coalesce(sum(size), 0)")
        .first()[0]
    )
    num_partitions = max(
        math.ceil(total_small_size / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    distances = (
        lookup_join(
            labelled_rows,
            reachable_components.filter(is_small),
            "component",
            "left_semi",
        )
        .repartition(num_partitions, "component")
        .select("members", "source")
        .mapInArrow(
            partial(search_from_sources, first_hop=first_hop),
            "node string, hops int, source string",
        )
    )
    return distances, lookup_join(
        labelled_rows, reachable_components.filter(~is_small), "component", "left_semi"
    )


def find_nearest_source(graph: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``hops`` to its nearest ``source``. Ties go to the smallest source.

    ``sources`` is a materialized table with a ``node`` column. Sources that aren't in the graph are ignored.
    """
    graph = materialize(graph.select("members").distinct())
    sources_in_graph = lookup_join(
        graph.selectExpr("explode(members) AS node"), sources, "node", "left_semi"
    )
    frontier = materialize(
        sources_in_graph.distinct().selectExpr("node", "node AS source")
    )
    distance_dfs = []
    for hop in count(1):
        distance_dfs.append(frontier.withColumn("hops", lit(hop - 1)))
        graph = _remove_frontier(graph, frontier)
        # Computing components costs more than a hop, so only do it when the hop number is a power of two.
        if hop.bit_count() == 1:
            small_component_distances, graph = _search_small_components(graph, hop)
            distance_dfs.append(small_component_distances)
        neighbours = graph.filter("source IS NOT NULL").selectExpr(
            "explode(members) AS node", "source"
        )
        frontier = materialize(
            neighbours.groupBy("node").agg(expr("min(source) AS source"))
        )
        if frontier.isEmpty():
            break
        graph = graph.filter("source IS NULL")
    return reduce(DataFrame.unionByName, distance_dfs).select("node", "hops", "source")

"""Connected components of a pairwise relation within groups, without materializing all pairs of a group.

Each group is split into blocks of bounded size, and a task compares one tile (a pair of blocks) at a time.
It skips pairs that are already connected and returns only the component labels.

The first pass compares every block with block 0, a random sample of its group. This takes linear time, fully
resolves small groups, and merges most of a large cluster of near duplicates. The second pass compares only
the nodes outside a large group's largest component with the group's other blocks.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    xxhash64,
)

from tagloom.operators.array_tasks import label_in_shares
from tagloom.operators.components import LOCAL_COMPONENTS_SCHEMA, merge_local_components
from tagloom.operators.skew import lookup_join
from tagloom.settings import get_rows_per_task
from tagloom.sources.scratch import materialize

# Takes a tile and returns a matcher, which maps a row index and candidate row indices to the matching candidates.
Relation = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# A node is replicated to one tile per block of its group, or to one per subgroup. It has about this many subgroups.
_MAX_ALL_PAIRS_BLOCKS = 32


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids, starts, sizes = np.unique(
                batch["tile"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(
                tile_ids.tolist(), map(batch.slice, starts.tolist(), sizes.tolist())
            )

    for _, tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
        first, *rest = (rows for _, rows in tile_slices)
        yield pa.concat_batches([first, *rest]) if rest else first


def _find_connected_groups(
    tile: pa.RecordBatch, relation: Relation
) -> Iterator[list[int]]:
    """Yield lists of component ids to merge, using each row's ``component`` as its initial label."""
    find_matches = relation(tile)
    components = tile["component"].to_numpy().copy()
    for row in range(len(components) - 1):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        if candidates.size and (matches := find_matches(row, candidates)).size:
            matched_components = {*components[matches].tolist()}
            for component in matched_components:
                components[components == component] = components[row]
            yield sorted([*matched_components, int(components[row])])


def _label_tile_components(
    assignments: DataFrame, nodes: DataFrame, relation: Relation
) -> DataFrame:
    """Compare each node's ``block`` with the blocks of its ``group`` in ``others``, and label local components."""
    rows_per_task = get_rows_per_task(assignments.sparkSession)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member_batches = batched(
            (
                members
                for tile in _iter_tiles(batches)
                for members in _find_connected_groups(tile, relation)
            ),
            4096,
        )
        graph = (
            pa.record_batch({"members": pa.array(batch).cast(pa.list_(pa.string()))})
            for batch in member_batches
        )
        return label_in_shares(graph, rows_per_task)

    # A hash collision is harmless: the two tiles are just compared as one.
    tile = xxhash64("group", least("block", "other"), greatest("block", "other")).alias(
        "tile"
    )
    rows = (
        assignments.join(nodes, "node")
        .withColumn("other", explode("others"))
        .filter("other != block")
    )
    tiles = rows.select(tile, "component", *nodes.columns).repartition("tile")
    return tiles.sortWithinPartitions("tile", "component", "node").mapInArrow(
        label_partition, LOCAL_COMPONENTS_SCHEMA
    )


def _cast_labels_to_bigint(labels: DataFrame) -> DataFrame:
    return labels.selectExpr("bigint(node) AS node", "bigint(component) AS component")


def _assign_remaining_blocks(members: DataFrame) -> DataFrame:
    """Assign each group's largest component to the last blocks, which are compared only with other nodes' blocks."""
    block_plans = materialize(
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("component", "weight").alias("largest"),
            greatest(ceil(F.sum("weight") - F.max("weight")), lit(1)).alias(
                "stray_blocks"
            ),
            ceil(F.max("weight")).alias("settled_blocks"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    block_expr = """if(component = largest,
                  stray_blocks + pmod(xxhash64(node), settled_blocks), pmod(xxhash64(node), stray_blocks))"""
    others_expr = (
        "sequence(0, stray_blocks + if(component = largest, 0, settled_blocks) - 1)"
    )
    with_plans = lookup_join(members, block_plans, "group")
    return with_plans.selectExpr(
        "group",
        "node",
        "component",
        f"{block_expr} AS block",
        f"{others_expr} AS others",
    )


def linked_components(
    groups: DataFrame,
    nodes: DataFrame,
    relation: Relation,
    subgroups: DataFrame | None = None,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge.

    ``groups`` has one row per ``group`` and ``node``, with a ``weight`` giving the fraction of a block that
    the node occupies. ``nodes`` has one row per ``node``, with the columns that the relation compares. If
    ``subgroups`` is given, every edge must also lie within a subgroup. The second pass then compares the nodes
    of very large groups only within subgroups, which avoids an all-pairs comparison on long chains. All three
    DataFrames should be materialized.
    """
    large_groups = materialize(
        groups.groupBy("group")
        .agg(ceil(F.sum("weight")).alias("blocks"))
        .filter("blocks > 2")
    )
    with_sizes = lookup_join(groups, large_groups, "group", "left")
    assignments = with_sizes.withColumn(
        "block", expr("coalesce(pmod(xxhash64(node), blocks), 1)")
    ).selectExpr(
        "group",
        "node",
        "node AS component",
        "block",
        "if(block = 0, sequence(1, blocks - 1), array(0)) AS others",
    )
    labels = merge_local_components(
        _label_tile_components(assignments, nodes, relation)
    )
    if large_groups.isEmpty():
        return _cast_labels_to_bigint(labels)

    members = with_sizes.filter("blocks IS NOT NULL").join(
        _cast_labels_to_bigint(labels), "node", "left"
    )
    members = members.selectExpr(
        "group", "node", "weight", "blocks", "coalesce(component, node) AS component"
    )
    if subgroups is not None:
        needs_split = col("blocks") > _MAX_ALL_PAIRS_BLOCKS
        split_members = members.filter(needs_split).join(
            subgroups.selectExpr("node", "group AS subgroup"), "node"
        )
        split_members = split_members.withColumn(
            "group", xxhash64("group", "subgroup")
        ).drop("subgroup")
        members = members.filter(~needs_split).unionByName(split_members)
    return _cast_labels_to_bigint(
        merge_local_components(
            labels.union(
                _label_tile_components(
                    _assign_remaining_blocks(materialize(members)), nodes, relation
                )
            )
        )
    )

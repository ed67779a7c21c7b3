"""Detect, diagnose and prevent false merges, where many people resolve to a single identity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, sort_array

from tagloom.functions.device_ids import id_values, main_id, strip_id_type_sql
from tagloom.operators.distances import find_nearest_source
from tagloom.operators.identity import (
    summarize_identities,
    build_id_graph,
    rows_without_id,
    with_denied,
)
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

MAX_PARTNERS = 20

_MAIN_ID_IS_EXCLUDED = "NOT array_contains(members, ids[0])"


def _count_pairs(log: DataFrame, with_itself: bool) -> DataFrame:
    """Return the ``row_count`` of each pair ``src`` <= ``dst`` that co-occurs in two id columns of a row.

    If ``with_itself`` is set, a value that appears in only one column is also paired with itself.
    Rows with the same ids are aggregated first, and a row has at most twelve ids, so the number of pairs
    doesn't grow with a value's traffic.
    """
    remaining_ids_sql = (
        f"slice(ids, int(array_position(ids, src)) + {int(not with_itself)}, size(ids))"
    )
    return (
        log.groupBy(sort_array(id_values(distinct=False)).alias("ids"))
        .count()
        .selectExpr("explode_outer(array_distinct(ids)) AS src", "ids", "count")
        .selectExpr(
            "src", f"explode(array_distinct({remaining_ids_sql})) AS dst", "count"
        )
        .groupBy("src", "dst")
        .agg(expr("sum(count) AS row_count"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    bidirectional = pairs.selectExpr(
        "stack(2, src, dst, true, dst, src, src != dst) AS (src, dst, is_new)",
        "row_count",
    )
    return bidirectional.filter("is_new").drop("is_new")


def pair_counts(log: DataFrame) -> DataFrame:
    """Count the rows containing each pair of id values with ``src`` <= ``dst``, as ``row_count``.

    Each value is also paired with itself, which gives its own row count.
    """
    return _count_pairs(log, with_itself=True)


def id_edges(log: DataFrame) -> DataFrame:
    """Return edges in both directions between values that co-occur in two id columns of a row, with row counts."""
    return _symmetrize_pairs(_count_pairs(log, with_itself=False))


def value_statistics(log: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return each id value's ``partner_count`` (other co-occurring values), ``row_count`` and ``denied`` flag."""
    value_stats = (
        _symmetrize_pairs(pair_counts(log))
        .groupBy(col("src").alias("id_value"))
        .agg(expr("count(*) - 1 AS partner_count"), expr("max(row_count) AS row_count"))
    )
    return with_denied(value_stats, denylist)


def hubs(
    log: DataFrame, denylist: DataFrame, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Return the id values with more than ``max_partners`` partners, too many for one person's devices."""
    return value_statistics(log, denylist).filter(f"partner_count > {max_partners}")


def find_excluded_values(
    log: DataFrame, denylist: DataFrame, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Return the id values to exclude from linking, with a ``reason`` of ``denied``, ``hub`` or ``denied_hub``."""
    is_hub = f"partner_count > {max_partners}"
    reason_sql = f"concat_ws('_', if(denied, 'denied', NULL), if({is_hub}, 'hub', NULL)) AS reason"
    excluded_ids = value_statistics(log, denylist).filter(f"denied OR {is_hub}")
    return excluded_ids.selectExpr("id_value", reason_sql, "partner_count", "row_count")


def build_pruned_graph(log: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return each distinct list of typed ``ids`` with its non-excluded ``members``, dropping lists that have none.

    ``excluded_ids`` must be materialized.
    """
    graph = materialize(build_id_graph(log, typed=True).distinct())
    nodes = graph.selectExpr("members AS ids", "explode(members) AS node")
    retained_nodes = lookup_join(
        nodes.withColumn("id_value", expr(strip_id_type_sql("node"))),
        excluded_ids,
        "id_value",
        "left_anti",
    )
    return retained_nodes.groupBy("ids").agg(
        expr("sort_array(collect_list(node)) AS members")
    )


def _with_ids(log: DataFrame) -> DataFrame:
    return log.select(
        "*", id_values(typed=True, distinct=False).alias("ids"), main_id()
    )


def _filter_by_excluded_main_id(
    log: DataFrame, id_tuples: DataFrame, excluded_ids: DataFrame, how: str
) -> DataFrame:
    """Add typed ``ids`` to the rows, then semi or anti join them to ``excluded_ids`` on their main id."""
    return lookup_join(
        _with_ids(log),
        excluded_ids.selectExpr("id_value AS main_id"),
        "main_id",
        how,
        _with_ids(id_tuples),
    )


def with_retained_id(
    log: DataFrame, id_tuples: DataFrame, graph: DataFrame, excluded_ids: DataFrame
) -> DataFrame:
    """Return the log rows that retain an id in ``graph``, adding one such id as ``node``.

    ``graph`` is the materialized output of ``build_pruned_graph``. ``node`` is the main id unless that was
    excluded. Only rows with an excluded main id are joined on their full list of ids.
    """
    main_id_rows = _filter_by_excluded_main_id(
        log, id_tuples, excluded_ids, "left_anti"
    ).filter("main_id IS NOT NULL")
    affected_rows, affected_tuples = (
        _filter_by_excluded_main_id(df, id_tuples, excluded_ids, "left_semi")
        for df in (log, id_tuples)
    )
    fallback_ids = graph.filter(_MAIN_ID_IS_EXCLUDED).selectExpr(
        "ids", "members[0] AS node"
    )
    fallback_rows = lookup_join(
        affected_rows, fallback_ids, "ids", keys_like=affected_tuples
    )
    return (
        main_id_rows.withColumn("node", get("ids", 0))
        .unionByName(fallback_rows)
        .select(*log.columns, "node")
    )


def with_pruned_identity(
    rows: DataFrame, identities: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Add ``identity_id`` to the output of ``with_retained_id`` by joining on ``node``."""
    identity_lookup = identities.selectExpr(
        "id_type || ':' || id_value AS node", "identity_id"
    )
    return lookup_join(rows, identity_lookup, "node", keys_like=keys_like)


def rows_left_out(
    log: DataFrame, id_tuples: DataFrame, graph: DataFrame, excluded_ids: DataFrame
) -> DataFrame:
    """Return the log rows that retain no id in the pruned graph of their ``distinct_id_tuples``, with a ``reason``."""
    affected_rows, affected_tuples = (
        _filter_by_excluded_main_id(df, id_tuples, excluded_ids, "left_semi")
        for df in (log, id_tuples)
    )
    fallback_tuples = graph.filter(_MAIN_ID_IS_EXCLUDED)
    fully_excluded_tuples = materialize(
        affected_tuples.select("ids")
        .distinct()
        .join(fallback_tuples, "ids", "left_anti")
    )
    fully_excluded_rows = lookup_join(
        affected_rows,
        fully_excluded_tuples,
        "ids",
        "left_semi",
        keys_like=affected_tuples,
    )
    no_id_rows = rows_without_id(log).selectExpr(*log.columns, "'no_id' AS reason")
    return no_id_rows.union(
        fully_excluded_rows.selectExpr(*log.columns, "'only_cut_ids'")
    )


def size_distribution(log: DataFrame, identities: DataFrame) -> DataFrame:
    """For each ``id_count``, return the number of identities and their share of the rows that have an id."""
    size_counts = (
        summarize_identities(log, identities)
        .groupBy("id_count")
        .agg(expr("count(*) AS identity_count"), expr("sum(row_count) AS row_count"))
    )
    # The window is small: identity sizes sum to the number of ids n, so there are under 2 * sqrt(n) distinct sizes.
    return size_counts.selectExpr(
        "*", "row_count / sum(row_count) OVER (PARTITION BY id_count > 0) AS row_share"
    )


def distances_to_denied_ids(log: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return each id value connected to a denylisted one, with the ``hops`` to its nearest ``denied_value``."""
    sources = denylist.selectExpr("id_value AS node").distinct()
    return find_nearest_source(build_id_graph(log), sources).toDF(
        "id_value", "hops", "denied_value"
    )

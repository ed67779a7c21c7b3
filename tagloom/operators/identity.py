"""Identity resolution: group the device ids that belong to the same person.

Id values that occur in the same log row are linked. An identity is a connected component of these values.
Its id is the smallest value in the component, so it doesn't depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tagloom.functions.device_ids import (
    ID_COLUMNS,
    PLAIN_ID_COLUMNS,
    id_count,
    id_type_for_priority,
    id_values,
    main_id,
    main_id_priority,
    id_type_priority,
    strip_id_type_sql,
)
from tagloom.functions.text import is_not_blank
from tagloom.operators.components import connected_components
from tagloom.operators.skew import SAMPLE_WEIGHT_COLUMN, lookup_join
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import ConstraintViolation


def explode_ids(log: DataFrame, *keep: str) -> DataFrame:
    """Unpivot the id columns to one row per non-blank id, with ``id_type``, ``priority`` and the raw ``id_value``."""
    stack_args = ", ".join(
        f"'{name}', {priority}, {name}" for priority, name in enumerate(ID_COLUMNS, 1)
    )
    stacked = log.selectExpr(
        *keep,
        f"stack({len(ID_COLUMNS)}, {stack_args}) AS (id_type, priority, id_value)",
    )
    return stacked.filter(is_not_blank("id_value"))


def main_ids(log: DataFrame) -> DataFrame:
    """Return each row's main id, its type, the id count and a ``rejected`` flag for rows without ids."""
    with_main_id = log.select(
        "log_id", main_id(), main_id_priority(), id_count().alias("id_count")
    )
    is_rejected = isnull("main_id").alias("rejected")
    return with_main_id.select(
        "log_id", "main_id", id_type_for_priority("priority"), "id_count", is_rejected
    )


def filter_device_rows(log: DataFrame) -> DataFrame:
    """Return the rows that have at least one id, with ``main_id`` added."""
    return log.select("*", main_id()).filter("main_id IS NOT NULL")


def rows_without_id(log: DataFrame) -> DataFrame:
    """Return the rows that have no id and so can't be matched to an identity."""
    return log.filter(id_count() == 0)


def distinct_id_tuples(log: DataFrame) -> DataFrame:
    """Materialize a summary of the log with one row per distinct combination of id column values.

    Functions that need only the ids accept this in place of the log, which avoids rescanning and checking
    the twelve id columns of every row. Each tuple includes its row count and the coordinates of one of
    its rows, so the summary can also be used to detect hot ids and geo cells.
    """
    sample_coordinates = (
        any_value(name).alias(name) for name in ("longitude", "latitude")
    )
    return materialize(
        log.groupBy(*ID_COLUMNS).agg(
            count("*").alias(SAMPLE_WEIGHT_COLUMN), *sample_coordinates
        )
    )


def build_id_graph(log: DataFrame, typed: bool = False) -> DataFrame:
    """Build a graph linking each log row's id values. If ``typed``, nodes are keyed by both type and value."""
    graph = log.select(id_values(typed, distinct=False).alias("members"))
    return graph if SAMPLE_WEIGHT_COLUMN in log.columns else graph.distinct()


def link_all_ids(graph: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``id_value`` in the graph to its ``identity_id``."""
    return connected_components(graph).toDF("id_value", "identity_id")


def link_main_ids(graph: DataFrame) -> DataFrame:
    """Resolve stricter identities, using only values that are the first member of some graph row.

    The graph is read more than once, so ``materialize`` it first if it is expensive to compute.
    """
    non_empty = graph.filter("size(members) > 0")
    main_id_nodes = materialize(non_empty.selectExpr("members[0] AS other").distinct())
    pairs = non_empty.selectExpr(
        "members[0] AS main_id", "explode(members) AS other"
    ).filter("other != main_id")
    links = lookup_join(pairs, main_id_nodes, "other", "left_semi").selectExpr(
        "array(main_id, other) AS members"
    )
    return link_all_ids(links.union(main_id_nodes.selectExpr("array(other)")))


def resolve_identities(log: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``id_value`` in the log to its ``identity_id``."""
    return link_all_ids(build_id_graph(log))


def resolve_by_main_ids(log: DataFrame) -> DataFrame:
    """Resolve stricter identities, linking only values that are the main id of some row."""
    return link_main_ids(materialize(build_id_graph(log)))


def require_main_ids(identities: DataFrame, log: DataFrame) -> DataFrame:
    """Return ``identities``, or raise if it lacks a main id of the log, whose rows would go unattributed."""
    missing = (
        filter_device_rows(log)
        .selectExpr("main_id AS id_value")
        .distinct()
        .join(identities, "id_value", "left_anti")
    )
    if examples := [row.id_value for row in missing.take(5)]:
        raise ConstraintViolation(
            f"the identities lack ids of the log, such as {examples}; publish them again"
        )
    return identities


def resolve_with_digests(log: DataFrame) -> DataFrame:
    """Resolve identities, also linking each plain id to its MD5 and SHA-1 digests anywhere in the log."""
    ids = materialize(explode_ids(log).select("id_type", "id_value").distinct())
    is_plain = col("id_type").isin(*PLAIN_ID_COLUMNS)
    computed_digests = ids.filter(is_plain).selectExpr(
        "id_value AS plain",
        "stack(2, id_type || 'md5', md5(id_value), id_type || 'sha1', sha1(id_value)) AS (digest_type, digest)",
    )
    observed_digests = ids.filter(~is_plain).selectExpr(
        "id_value", "id_type AS digest_type", "lower(id_value) AS digest"
    )
    links = computed_digests.join(
        observed_digests, ["digest_type", "digest"]
    ).selectExpr("array(plain, id_value) AS members")
    return connected_components(build_id_graph(log).unionByName(links)).toDF(
        "id_value", "identity_id"
    )


def resolve_typed_identities(graph: DataFrame) -> DataFrame:
    """Map each ``id_type`` and ``id_value`` to its ``identity_id``, given a graph of ``type:value`` nodes."""
    return connected_components(graph).selectExpr(
        "substring_index(node, ':', 1) AS id_type",
        f"{strip_id_type_sql('node')} AS id_value",
        "component AS identity_id",
    )


def join_identity(
    device_rows: DataFrame,
    identities: DataFrame,
    how: str = "inner",
    keys_like: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``identity_id`` and the ``keep`` columns of ``identities`` to rows that have a ``main_id``.

    All ids in a log row share an identity, so the main id is sufficient as the join key. See ``lookup_join``
    for the other arguments.
    """
    identity_lookup = identities.selectExpr("id_value AS main_id", "identity_id", *keep)
    return lookup_join(device_rows, identity_lookup, "main_id", how, keys_like)


def with_identity(
    log: DataFrame, identities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``main_id`` and ``identity_id`` to log rows. Rows without ids are kept only by a left join."""
    return join_identity(log.select("*", main_id()), identities, how)


def with_denied(df: DataFrame, denylist: DataFrame) -> DataFrame:
    """Add a ``denied`` flag that is true when ``id_value`` exactly matches a denylist entry."""
    denied_ids = denylist.selectExpr("id_value", "true AS denied").distinct()
    return lookup_join(df, denied_ids, "id_value", "left").withColumn(
        "denied", isnotnull("denied")
    )


def get_distinct_identities(identities: DataFrame) -> DataFrame:
    """Return one row per identity. An identity's id is one of its own values, so no shuffle is needed."""
    return identities.filter("id_value = identity_id").select("identity_id")


def summarize_identities(log: DataFrame, identities: DataFrame) -> DataFrame:
    """Return each identity's ``main_id`` (best priority, then smallest value), id count and row count."""
    row_weight = (
        col(SAMPLE_WEIGHT_COLUMN) if SAMPLE_WEIGHT_COLUMN in log.columns else lit(1)
    )
    main_id_stats = (
        log.select(main_id(), main_id_priority(), row_weight.alias("row_count"))
        .groupBy(col("main_id").alias("id_value"))
        .agg(expr("min(priority) AS priority"), expr("sum(row_count) AS row_count"))
    )
    return (
        identities.join(main_id_stats, "id_value", "left")
        .groupBy("identity_id")
        .agg(
            expr(
                "min(struct(priority, id_value AS main_id)) FILTER (WHERE priority IS NOT NULL) AS best"
            ),
            expr("count(*) AS id_count"),
            expr("coalesce(sum(row_count), 0) AS row_count"),
        )
        .select(
            "identity_id",
            "best.main_id",
            id_type_for_priority("best.priority"),
            "id_count",
            "row_count",
        )
    )


def summarize_typed_identities(identities: DataFrame) -> DataFrame:
    """Return the ``main_id`` and its ``id_type`` for each typed identity."""
    sort_key = struct(
        id_type_priority("id_type"), col("id_value").alias("main_id"), "id_type"
    )
    best_ids = identities.groupBy("identity_id").agg(F.min(sort_key).alias("best"))
    return best_ids.select("identity_id", "best.main_id", "best.id_type")


def identity_changes(log: DataFrame, old: DataFrame, current: DataFrame) -> DataFrame:
    """Map each old identity to the current identity that contains it, and list the new identities.

    ``status`` is ``new``, ``merged``, ``kept`` (still active in the log) or ``dormant``.
    """
    old_identity_ids = get_distinct_identities(old).selectExpr(
        "identity_id AS id_value", "identity_id AS old_identity_id"
    )
    active_ids = (
        log.select(main_id())
        .distinct()
        .selectExpr("main_id AS id_value", "true AS active")
    )
    flagged = materialize(
        current.join(
            old_identity_ids.unionByName(active_ids, allowMissingColumns=True),
            "id_value",
        )
    )
    status_sql = """
        CASE WHEN count(old_identity_id) = 0 THEN 'new' WHEN count(old_identity_id) > 1 THEN 'merged'
             WHEN bool_or(active) THEN 'kept' ELSE 'dormant' END AS status"""
    statuses = materialize(flagged.groupBy("identity_id").agg(expr(status_sql)))
    old_to_current = flagged.filter("old_identity_id IS NOT NULL").select(
        "identity_id", "old_identity_id"
    )
    return lookup_join(old_to_current, statuses, "identity_id").unionByName(
        statuses.filter("status = 'new'"), allowMissingColumns=True
    )

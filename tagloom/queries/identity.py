"""Queries for identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.components import vertex_components
from tagloom.operators.false_merges import (
    hubs,
    id_edges,
    size_distribution,
    distances_to_denied_ids,
)
from tagloom.operators.identity import (
    summarize_identities,
    build_id_graph,
    resolve_by_main_ids,
    resolve_typed_identities,
    resolve_with_digests,
)
from tagloom.plans.identity import (
    publish_guarded_identities,
    publish_identities,
    publish_identity_changes,
    publish_persons,
)
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import components, build_query
from tagloom.streaming.identity import read_current_identities, stream_identities


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id graph edges: pairs of co-occurring device ids with their row counts."""
    return id_edges(Inputs(spark, data_dir).log)


IDENTITY_EDGES_SQL = build_query(
    """
    SELECT a.id_value AS src, b.id_value AS dst, count(DISTINCT row_key) AS row_count
    FROM row_ids a JOIN row_ids b USING (row_key) WHERE a.id_type != b.id_type GROUP BY ALL"""
)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table of every id value and its identity."""
    return Inputs(spark, data_dir).result_of(publish_identities)


IDENTITY_COMPONENTS_SQL = build_query("SELECT * FROM identities")


def stream_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the id-to-identity mapping with each id's earliest arrival time."""
    return read_current_identities(
        spark, Inputs(spark, data_dir).run(stream_identities)
    )


STREAM_IDENTITY_COMPONENTS_SQL = build_query(
    """
    SELECT id_value, identity_id, min(received_at) AS first_seen
    FROM identities JOIN row_ids USING (id_value) JOIN log_rows USING (row_key) GROUP BY ALL"""
)


def identity_components_main_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by linking only on values that are the main id of at least one row."""
    return resolve_by_main_ids(Inputs(spark, data_dir).log).withColumnRenamed(
        "id_value", "main_id"
    )


IDENTITY_COMPONENTS_MAIN_IDS_SQL = build_query(
    f"""
    SELECT node AS main_id, component AS identity_id
    FROM {components("SELECT row_key, id_value FROM row_ids WHERE id_value IN (SELECT main_id FROM log_rows)")}"""
)


def identity_components_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by id type and value, so equal values in different id columns don't match."""
    return resolve_typed_identities(
        build_id_graph(Inputs(spark, data_dir).log, typed=True)
    )


IDENTITY_COMPONENTS_TYPED_SQL = build_query(
    f"""
    SELECT DISTINCT id_type, id_value, component AS identity_id
    FROM typed_ids JOIN {components("SELECT row_key, node FROM typed_ids")} USING (node)""",
    typed_ids="SELECT *, id_type || ':' || id_value AS node FROM row_ids",
)


def identity_components_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities from typed ids, excluding denylisted and hub ids to guard against false merges."""
    return Inputs(spark, data_dir).result_of(publish_guarded_identities)


ALLOWED_IDS_SQL = """
    SELECT *, id_type || ':' || id_value AS node
    FROM row_ids ANTI JOIN id_denylist USING (id_value) ANTI JOIN hubs USING (id_value)"""
IDENTITY_COMPONENTS_GUARDED_SQL = build_query(
    f"""
    SELECT DISTINCT id_type, id_value, component AS identity_id
    FROM kept JOIN {components("SELECT row_key, node FROM kept")} USING (node)""",
    kept=ALLOWED_IDS_SQL,
)


def identity_hash_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities, linking hashed ids to their matching plaintext ids."""
    return resolve_with_digests(Inputs(spark, data_dir).log)


IDENTITY_HASH_LINKING_SQL = build_query(
    f"SELECT node AS id_value, component AS identity_id FROM {components('SELECT * FROM with_digests')}",
    with_digests="""
        SELECT row_key, id_value FROM row_ids
        UNION
        SELECT hashed.row_key, plain.id_value FROM row_ids hashed JOIN (
            SELECT DISTINCT id_value, unnest([id_type || 'md5', id_type || 'sha1']) AS id_type,
                   unnest([md5(id_value), sha1(id_value)]) AS digest
            FROM row_ids) plain ON plain.id_type = hashed.id_type AND digest = lower(hashed.id_value)""",
)


def identity_main_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's stable main id, id count and row count."""
    inputs = Inputs(spark, data_dir)
    return summarize_identities(inputs.tuples, inputs.identities)


IDENTITY_MAIN_ID_SQL = build_query("SELECT * FROM described")


def identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mapping from historical to current identities."""
    return Inputs(spark, data_dir).result_of(publish_identity_changes)


IDENTITY_CHANGES_SQL = build_query(
    """
    SELECT identity_id, old_identity_id,
           CASE count(old_identity_id) OVER (PARTITION BY identity_id)
               WHEN 0 THEN 'new' WHEN 1 THEN if(active, 'kept', 'dormant') ELSE 'merged' END AS status
    FROM present LEFT JOIN contained USING (identity_id)""",
    present="""
        SELECT identity_id, bool_or(id_value IN (SELECT id_value FROM row_ids)) AS active
        FROM merged_identities GROUP BY ALL""",
    contained=f"""
        SELECT DISTINCT identity_id, component AS old_identity_id
        FROM merged_identities JOIN {components("SELECT * FROM profile_ids")} ON node = id_value""",
)


def identity_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub ids with more than 20 neighbours, which would merge many users into one identity."""
    inputs = Inputs(spark, data_dir)
    return hubs(inputs.log, inputs.denylist)


IDENTITY_HUBS_SQL = build_query("SELECT * FROM hubs")


def identity_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity count and traffic share for each identity size."""
    inputs = Inputs(spark, data_dir)
    return size_distribution(inputs.tuples, inputs.identities)


IDENTITY_SIZE_DISTRIBUTION_SQL = build_query("""
    SELECT id_count, count(*) AS identity_count, sum(d.row_count)::BIGINT AS row_count,
           sum(d.row_count) / (SELECT count(main_id) FROM log_rows) AS row_share
    FROM described d GROUP BY id_count""")


def denied_id_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids reachable from a denylisted placeholder id, with their hop counts."""
    inputs = Inputs(spark, data_dir)
    return distances_to_denied_ids(inputs.log, inputs.denylist)


DENIED_ID_SPREAD_SQL = build_query(
    "SELECT * FROM spread",
    neighbours="SELECT DISTINCT a.id_value, b.id_value AS other FROM row_ids a JOIN row_ids b USING (row_key)",
    spread="""
        WITH RECURSIVE reached(id_value, hops, denied_value) USING KEY (id_value) AS (
            SELECT DISTINCT id_value, 0, id_value FROM row_ids SEMI JOIN id_denylist USING (id_value)
            UNION ALL
            SELECT other, min(hops) + 1, min(denied_value) FROM reached JOIN neighbours USING (id_value)
            WHERE other NOT IN (SELECT id_value FROM recurring.reached) GROUP BY other)
        SELECT * FROM reached""",
)


def identity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id to its identity and to a person within it, inferred from links, tags and locations."""
    return Inputs(spark, data_dir).result_of(publish_persons)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex of the account graph with its connected component."""
    inputs = Inputs(spark, data_dir)
    return vertex_components(
        inputs.table("graph_vertices"), inputs.table("graph_edges")
    )


GRAPH_COMPONENTS_SQL = build_query(
    f"""
    SELECT id, nickname, age, coalesce(component, id) AS component
    FROM graph_vertices LEFT JOIN {components("SELECT ends, unnest(ends) FROM valid_edges")} ON node = id""",
    valid_edges="""
        SELECT [src, dst] AS ends FROM graph_edges
        WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)""",
)

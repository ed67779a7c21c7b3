"""Incremental identity resolution for the id-to-identity table.

Each id is stored once, with its identity's name at ingestion time. When identities merge, their members
aren't rewritten. Instead, <target>_aliases maps each previous name to the current one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tagloom.functions.device_ids import id_values
from tagloom.operators.components import connected_components
from tagloom.operators.skew import lookup_join
from tagloom.plans.job import job
from tagloom.sources.schemas import LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import Table, sibling_location
from tagloom.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_stream,
    filter_by_batch_keys,
    run,
    build_stream_writer,
)

_IDS = TableSpec(
    "id_value string, name string, first_seen timestamp_ntz",
    ("id_value",),
    verified=False,
    sort_by=("id_value",),
)
# Append-only. Names decrease monotonically, so the minimum later_name for a name is the current one.
_ALIASES = TableSpec("name string, later_name string", sort_by=("name",))


def _with_identity(ids: DataFrame, aliases: DataFrame) -> DataFrame:
    current_names = materialize(
        aliases.groupBy("name").agg(expr("min(later_name) AS present"))
    )
    joined = lookup_join(ids, current_names, "name", "left")
    return joined.selectExpr(
        "id_value", "coalesce(present, name) AS identity_id", "first_seen"
    )


def read_current_identities(spark: SparkSession, target: str) -> DataFrame:
    """Return each ``id_value`` seen by ``stream_identities``, with its current ``identity_id`` and ``first_seen``."""
    ids = Table(spark, target, _IDS).read()
    return _with_identity(
        ids, Table(spark, sibling_location(target, "aliases"), _ALIASES).read()
    )


def _merge_identities(batch: MicroBatch) -> None:
    """Merge identities by the batch's connected components, treating each affected existing identity as one node."""
    ids_table = batch.table(_IDS)
    aliases_table = batch.table(_ALIASES, "aliases")
    min_first_seen = expr("min(first_seen) AS first_seen")
    links = materialize(batch.rows.groupBy("members").agg(min_first_seen))
    incoming_ids = links.selectExpr("explode(members) AS id_value", "first_seen")
    incoming_ids = materialize(incoming_ids.groupBy("id_value").agg(min_first_seen))
    existing_ids = materialize(
        filter_by_batch_keys(ids_table.read(), incoming_ids, "id_value")
    )
    resolved_ids = _with_identity(
        existing_ids, filter_by_batch_keys(aliases_table.read(), existing_ids, "name")
    )

    graph = links.select("members").unionByName(
        resolved_ids.selectExpr("array(identity_id, id_value) AS members")
    )
    components = connected_components(graph).toDF("id_value", "name")
    existing_names = resolved_ids.selectExpr("identity_id AS id_value").distinct()
    renamed = materialize(
        components.filter("id_value != name")
        .join(existing_names, "id_value")
        .toDF("later_name", "present")
    )
    remapped_aliases = lookup_join(
        filter_by_batch_keys(aliases_table.read(), renamed, "later_name"),
        renamed,
        "later_name",
    )
    aliases_table.append(
        renamed.union(remapped_aliases.select("name", "present")).toDF(*_ALIASES.names)
    )

    candidates = incoming_ids.join(
        existing_ids.selectExpr("id_value", "first_seen AS known_since"),
        "id_value",
        "left",
    )
    ids_table.upsert(
        candidates.filter("known_since IS NULL OR first_seen < known_since").join(
            components, "id_value"
        )
    )


@job
def stream_identities(
    spark: SparkSession,
    log: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain the id-to-identity table, merging existing identities when a new row links them.

    Read it with ``read_current_identities``, which applies the merges recorded in <target>_aliases.
    """
    log_stream = read_stream(spark, log, LOG, files_per_batch)
    links = log_stream.select(
        id_values(distinct=False).alias("members"),
        col("received_at").alias("first_seen"),
    )
    run(
        build_stream_writer(links, target, _merge_identities), poll_seconds=poll_seconds
    )

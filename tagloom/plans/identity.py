"""Identity resolution jobs."""

from typing import Literal

from pyspark.sql import SparkSession

from tagloom.operators.false_merges import (
    MAX_PARTNERS,
    find_excluded_values,
    build_pruned_graph,
)
from tagloom.operators.identity import (
    build_id_graph,
    distinct_id_tuples,
    identity_changes,
    link_all_ids,
    resolve_by_main_ids,
    resolve_identities,
    resolve_typed_identities,
    resolve_with_digests,
)
from tagloom.operators.persons import MIN_LINK_SCORE, score_links, split_identities
from tagloom.plans.history import read_history
from tagloom.plans.job import load_or_resolve_identities, job, run_concurrently
from tagloom.sources.schemas import AREA_LIBRARY, ID_DENYLIST, IDENTITIES, LOG
from tagloom.sources.tables import Table, sibling_location, publish, require_table

Linking = Literal["all_ids", "main_ids", "digests"]
_RESOLVERS = {
    "all_ids": resolve_identities,
    "main_ids": resolve_by_main_ids,
    "digests": resolve_with_digests,
}


@job
def publish_identities(
    spark: SparkSession, log: str, target: str, link: Linking = "all_ids"
) -> None:
    """Publish the id-to-identity mapping, which other jobs can reuse to skip identity resolution.

    The link mode matches rows on any shared id, on main ids only, or additionally on digests of plaintext ids.
    """
    Table(spark, target, IDENTITIES).replace(
        _RESOLVERS[link](require_table(spark, log, LOG))
    )


@job
def publish_guarded_identities(
    spark: SparkSession,
    log: str,
    denylist: str,
    target: str,
    max_partners: int = MAX_PARTNERS,
) -> None:
    """Publish identities without linking on denylisted or widely shared ids, which are listed in <target>_cut."""
    log_df = require_table(spark, log, LOG)
    denylist_df = require_table(spark, denylist, ID_DENYLIST)
    excluded_values = publish(
        find_excluded_values(log_df, denylist_df, max_partners),
        sibling_location(target, "cut"),
    )
    publish(
        resolve_typed_identities(build_pruned_graph(log_df, excluded_values)), target
    )


@job
def publish_identity_changes(
    spark: SparkSession, log: str, history: str, target: str
) -> None:
    """Publish the mapping from historical to current identities, for re-keying other stores."""
    id_tuples = distinct_id_tuples(require_table(spark, log, LOG))
    history_graph = read_history(spark, history).graph()
    previous_identities, current_identities = run_concurrently(
        spark,
        lambda: link_all_ids(history_graph),
        lambda: link_all_ids(history_graph.union(build_id_graph(id_tuples))),
    )
    publish(
        identity_changes(id_tuples, previous_identities, current_identities), target
    )


@job
def publish_persons(
    spark: SparkSession,
    log: str,
    library: str,
    denylist: str,
    target: str,
    min_score: float = MIN_LINK_SCORE,
    identities: str | None = None,
) -> None:
    """Split identities into likely persons. Scores for all links, including pruned ones, go to <target>_links."""
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    denylist_df = require_table(spark, denylist, ID_DENYLIST)
    identities_df, link_scores = run_concurrently(
        spark,
        lambda: load_or_resolve_identities(spark, log_df, identities),
        lambda: score_links(log_df, areas, denylist_df),
    )
    links = publish(link_scores, sibling_location(target, "links"))
    publish(split_identities(identities_df, links, min_score), target)

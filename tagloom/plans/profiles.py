"""Tagging jobs that aggregate log rows into one weighted tag profile per identity."""

from pyspark.sql import SparkSession

from tagloom.operators.areas import with_area
from tagloom.operators.false_merges import (
    MAX_PARTNERS,
    find_excluded_values,
    build_pruned_graph,
    rows_left_out,
    with_pruned_identity,
    with_retained_id,
)
from tagloom.operators.identity import (
    summarize_identities,
    summarize_typed_identities,
    distinct_id_tuples,
    resolve_typed_identities,
)
from tagloom.operators.profiles import count_tags, format_profile_texts, tag_weights
from tagloom.operators.similarity import (
    BAND_WIDTH,
    find_similar_pairs,
    get_frequent_tags,
    with_row_counts,
)
from tagloom.plans.job import load_or_resolve_identities, job, run_concurrently
from tagloom.plans.log import quarantine_rows_without_id
from tagloom.sources.schemas import AREA_LIBRARY, ID_DENYLIST, LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import sibling_location, publish, require_table


@job
def publish_tag_weights(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    identities: str | None = None,
) -> None:
    """Publish the long-format profile table (one row per identity and tag) read by the audience jobs."""
    rows = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    id_tuples = distinct_id_tuples(rows)
    publish(
        tag_weights(
            rows,
            areas,
            load_or_resolve_identities(spark, id_tuples, identities),
            id_tuples,
        ),
        target,
    )


@job
def publish_tag_profiles(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    identities: str | None = None,
) -> dict:
    """Publish each identity's main ID and 'tag:weight' string. Rows without IDs go to <target>_rejected."""
    rows = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)

    def publish_profiles() -> None:
        id_tuples = distinct_id_tuples(rows)
        resolved = load_or_resolve_identities(spark, id_tuples, identities)
        main_ids = summarize_identities(id_tuples, resolved).select(
            "identity_id", "main_id"
        )
        publish(
            format_profile_texts(
                tag_weights(rows, areas, resolved, id_tuples), main_ids
            ),
            target,
        )

    return run_concurrently(
        spark,
        lambda: quarantine_rows_without_id(rows, sibling_location(target, "rejected")),
        publish_profiles,
    )[0]


@job
def publish_guarded_profiles(
    spark: SparkSession,
    log: str,
    library: str,
    denylist: str,
    target: str,
    max_partners: int = MAX_PARTNERS,
) -> dict:
    """Publish profiles keyed by main ID and ID type, preventing false merges caused by placeholder IDs.

    Rows with no IDs, or only denylisted or widely shared IDs, go to <target>_rejected with a rejection reason.
    """
    rows = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    denied_ids = require_table(spark, denylist, ID_DENYLIST)
    id_tuples = distinct_id_tuples(rows)
    excluded_ids = materialize(
        find_excluded_values(id_tuples, denied_ids, max_partners)
    )
    graph = materialize(build_pruned_graph(id_tuples, excluded_ids))

    def publish_profiles() -> None:
        identities = resolve_typed_identities(graph)
        keyed_rows, keyed_tuples = (
            with_retained_id(df, id_tuples, graph, excluded_ids)
            for df in (rows, id_tuples)
        )
        rows_with_identity = with_pruned_identity(
            with_area(keyed_rows, areas, id_tuples), identities, keys_like=keyed_tuples
        )
        publish(
            format_profile_texts(
                count_tags(rows_with_identity, ["identity_id"]),
                summarize_typed_identities(identities),
            ),
            target,
        )

    def quarantine_rejected_rows() -> dict:
        rejected = publish(
            rows_left_out(rows, id_tuples, graph, excluded_ids),
            sibling_location(target, "rejected"),
        )
        counts = dict(rejected.groupBy("reason").count().collect())
        return {
            "rows_without_id": counts.get("no_id", 0),
            "rows_with_only_cut_ids": counts.get("only_cut_ids", 0),
        }

    return run_concurrently(spark, quarantine_rejected_rows, publish_profiles)[0]


@job
def find_similar_profiles(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    min_jaccard: float = 0.6,
    band_width: int = BAND_WIDTH,
    identities: str | None = None,
) -> None:
    """Publish pairs of identities whose frequent tags meet the Jaccard similarity threshold.

    The false negative rate is at most 1 in 200 at any band width. Use about 8 for ten million identities, 11 for a billion.
    """
    rows = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    id_tuples = distinct_id_tuples(rows)
    resolved = load_or_resolve_identities(spark, id_tuples, identities)
    identities_with_counts = with_row_counts(
        resolved, summarize_identities(id_tuples, resolved)
    )
    tag_sets = get_frequent_tags(
        tag_weights(rows, areas, identities_with_counts, id_tuples, keep=["row_count"])
    )
    publish(find_similar_pairs(tag_sets, min_jaccard, band_width=band_width), target)

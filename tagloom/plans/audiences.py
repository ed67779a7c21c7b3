"""Jobs that select audiences and export them to the bidding platform."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.device_ids import ID_COLUMNS
from tagloom.functions.funnel import REQUEST
from tagloom.operators.history import Decay
from tagloom.operators.identity import (
    summarize_identities,
    explode_ids,
    distinct_id_tuples,
    get_distinct_identities,
)
from tagloom.operators.log_lines import parse_lines, rejected_lines, deduplicate_lines
from tagloom.operators.merging import HistoryMerge, sum_tag_weights
from tagloom.operators.profiles import tag_weights, compute_weights_for_kinds
from tagloom.operators.segments import (
    get_member_device_ids,
    compute_membership_changes,
    compute_segment_members,
    build_single_rule,
    match_requests_to_segments,
)
from tagloom.operators.skew import lookup_join
from tagloom.operators.tagging import TAG_KINDS
from tagloom.plans.history import read_history, require_profiles
from tagloom.plans.job import load_or_resolve_identities, job, run_concurrently
from tagloom.sources.exports import export
from tagloom.sources.schemas import (
    AREA_LIBRARY,
    AUDIENCE_RULES,
    ID_DENYLIST,
    LOG,
    LOG_LINES,
    SEGMENT_MEMBERS,
    TAG_WEIGHTS,
)
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import sibling_location, publish, require_table

EXPORTED_IDS = TableSpec(
    "segment_id bigint, id_type string, id_value string",
    partition_by=("segment_id", "id_type"),
)


class Tag(NamedTuple):
    """A tag referenced by an audience rule, such as ``Tag("KW", "KWfashion")``."""

    kind: str
    text: str

    @classmethod
    def parse(cls, raw_tag: str) -> "Tag":
        """Parse a tag in command-line format, such as ``KW=fashion``."""
        kind, value = raw_tag.split("=", 1)
        if kind not in TAG_KINDS:
            raise ValueError(f"{kind} is no kind of tag")
        return cls(kind, kind + value)


def _load_profile_inputs(
    spark: SparkSession,
    log: str,
    library: str,
    identities: str | None,
    weights: str | None,
    kinds: Collection[str] = TAG_KINDS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the log's ``distinct_id_tuples``, identities and tag weights.

    Identities and weights are read if a location is given, and computed otherwise. Weights for tag kinds
    outside ``kinds`` may be omitted.
    """
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    id_tuples = distinct_id_tuples(log_df)
    required_kinds = [kind for kind in TAG_KINDS if kind in kinds]
    identities_df = load_or_resolve_identities(spark, id_tuples, identities)
    if weights:
        return id_tuples, identities_df, require_table(spark, weights, TAG_WEIGHTS)
    if required_kinds and "A" not in required_kinds:
        return (
            id_tuples,
            identities_df,
            compute_weights_for_kinds(
                log_df, identities_df, *required_kinds, tuples=id_tuples
            ),
        )
    return (
        id_tuples,
        identities_df,
        tag_weights(log_df, areas, identities_df, id_tuples),
    )


@job
def select_audience(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    all_tags: Sequence[Tag] = (),
    any_tags: Sequence[Tag] = (),
    min_weight: int = 1,
    identities: str | None = None,
    weights: str | None = None,
) -> None:
    """Publish the identities that match all tags in one list and any tag in the other, with main id and score."""
    kinds = {kind for kind, _ in (*all_tags, *any_tags)}
    id_tuples, identities_df, weights_df = _load_profile_inputs(
        spark, log, library, identities, weights, kinds
    )
    rule = build_single_rule(spark, all_tags, any_tags, min_weight)
    all_identities = None if kinds else get_distinct_identities(identities_df)
    members = materialize(compute_segment_members(weights_df, rule, all_identities))
    member_ids = lookup_join(
        identities_df, members.select("identity_id"), "identity_id", "left_semi"
    )
    audience = members.join(summarize_identities(id_tuples, member_ids), "identity_id")
    publish(audience.select("identity_id", "main_id", "score"), target)


@job
def publish_segments(
    spark: SparkSession,
    log: str,
    library: str,
    rules: str,
    target: str,
    identities: str | None = None,
    weights: str | None = None,
) -> None:
    """Publish the members of every segment in the rule table."""
    rules_df = require_table(spark, rules, AUDIENCE_RULES)
    _, identities_df, weights_df = _load_profile_inputs(
        spark, log, library, identities, weights
    )
    publish(
        compute_segment_members(
            weights_df, rules_df, get_distinct_identities(identities_df)
        ),
        target,
    )


@job
def export_segment_ids(
    spark: SparkSession,
    log: str,
    library: str,
    rules: str,
    denylist: str,
    target: str,
    identities: str | None = None,
    weights: str | None = None,
) -> None:
    """Export the members' device ids as plain Parquet, partitioned by segment and id type."""
    rules_df = require_table(spark, rules, AUDIENCE_RULES)
    denylist_df = require_table(spark, denylist, ID_DENYLIST)
    id_tuples, identities_df, weights_df = _load_profile_inputs(
        spark, log, library, identities, weights
    )
    members = materialize(
        compute_segment_members(
            weights_df, rules_df, get_distinct_identities(identities_df)
        )
    )
    device_ids = (
        explode_ids(id_tuples)
        .select("id_type", "id_value")
        .distinct()
        .join(identities_df, "id_value")
    )
    export(
        get_member_device_ids(members, device_ids, denylist_df),
        target,
        *EXPORTED_IDS.partition_by,
    )


@job
def publish_history_segments(
    spark: SparkSession, profiles: str, rules: str, denylist: str, target: str
) -> None:
    """Publish segment members from the merged profiles and export their device ids to <target>_export.

    Merged profiles don't store tag kinds, so rules match on tag text only.
    """
    rules_df = require_table(spark, rules, AUDIENCE_RULES)
    denylist_df = require_table(spark, denylist, ID_DENYLIST)
    merged_profiles = require_profiles(spark, profiles)
    members = publish(
        compute_segment_members(
            merged_profiles.weights(), rules_df, merged_profiles.names()
        ),
        target,
    )
    export(
        get_member_device_ids(members, merged_profiles.ids, denylist_df),
        sibling_location(target, "export"),
        *EXPORTED_IDS.partition_by,
    )


@job
def answer_requests(
    spark: SparkSession,
    lines: str,
    profiles: str,
    members: str,
    denylist: str,
    target: str,
) -> None:
    """Publish the matching identity and segments for each ad request. Invalid lines go to <target>_rejected."""
    raw_lines = require_table(spark, lines, LOG_LINES)
    denylist_df = require_table(spark, denylist, ID_DENYLIST)
    merged_profiles = require_profiles(spark, profiles)
    members_df = require_table(spark, members, SEGMENT_MEMBERS)
    parsed = materialize(parse_lines(raw_lines))

    def publish_matches() -> None:
        requests = materialize(
            deduplicate_lines(parsed).filter(REQUEST).select("log_id", *ID_COLUMNS)
        )
        publish(
            match_requests_to_segments(
                requests, merged_profiles.ids, members_df, denylist_df
            ),
            target,
        )

    run_concurrently(
        spark,
        publish_matches,
        lambda: publish(rejected_lines(parsed), sibling_location(target, "rejected")),
    )


@job
def publish_segment_changes(
    spark: SparkSession,
    log: str,
    library: str,
    rules: str,
    history: str,
    target: str,
    last_export: date,
    run_date: date,
    factor: float = 0.95,
    threshold: float = 0.1,
) -> None:
    """Publish segment membership changes between the history as of the last export and after merging in the log."""
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    rules_df = require_table(spark, rules, AUDIENCE_RULES)
    previous_history = read_history(spark, history)
    decay = Decay(factor, threshold)
    merge = HistoryMerge(log_df, previous_history)
    previous_weights = sum_tag_weights(
        previous_history.remembered(merge.ownership, last_export, decay)
    )
    changes = compute_membership_changes(
        previous_weights, merge.weights(areas, run_date, decay), rules_df
    )
    publish(changes.sortWithinPartitions("movement", "segment_id"), target, "movement")

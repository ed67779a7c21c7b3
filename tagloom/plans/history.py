"""Jobs that parse, decay, merge and backfill the profile history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.history import (
    Decay,
    find_malformed_entries,
    apply_decay,
    merge_by_main_id,
    replay_daily_decay,
    sum_stored_weights,
    build_tag_maps,
)
from tagloom.operators.merging import (
    History,
    HistoryMerge,
    MergedProfiles,
    TextProfiles,
)
from tagloom.operators.ownership import LinkMode
from tagloom.operators.skew import repartition_for_parallelism
from tagloom.plans.job import load_or_resolve_identities, job, run_concurrently
from tagloom.sources.schemas import (
    AREA_LIBRARY,
    ID_DENYLIST,
    LOG,
    MERGED_PROFILES,
    TEXT_PROFILES,
)
from tagloom.sources.tables import (
    Table,
    sibling_location,
    publish,
    read_table,
    require_table,
)


def _require_text_profiles(spark: SparkSession, location: str) -> DataFrame:
    return repartition_for_parallelism(
        require_table(spark, location, TEXT_PROFILES), "profile_id"
    )


def require_profiles(spark: SparkSession, location: str) -> MergedProfiles:
    """Read the profiles written by ``merge_history`` or ``run_night``. The table must exist."""
    return MergedProfiles(require_table(spark, location, MERGED_PROFILES))


def read_history(spark: SparkSession, location: str | None) -> History:
    """Read stored profiles in text or ``merge_history`` format. Return an empty history if the table is missing."""
    history_df = read_table(spark, location) if location else None
    if history_df is not None and "item" in history_df.columns:
        return MergedProfiles(MERGED_PROFILES.conform(history_df))
    return TextProfiles(
        TEXT_PROFILES.empty(spark)
        if history_df is None
        else TEXT_PROFILES.conform(history_df)
    )


def read_previous_history(profiles: Table, initial_history: str | None) -> History:
    """Read the merged profiles from a previous run date, falling back to the initial history."""
    if profiles.exists or (initial_history or "").rstrip("/") == profiles.location:
        return MergedProfiles(profiles.read())
    return read_history(profiles.spark, initial_history)


@job
def parse_history(spark: SparkSession, history: str, target: str) -> None:
    """Publish stored profiles as one row per tag. Malformed entries go to <target>_rejected."""
    profiles = _require_text_profiles(spark, history)
    run_concurrently(
        spark,
        lambda: publish(
            find_malformed_entries(profiles), sibling_location(target, "rejected")
        ),
        lambda: publish(sum_stored_weights(profiles), target),
    )


@job
def merge_tag_maps(spark: SparkSession, history: str, target: str) -> None:
    """Sum the stored tag weights by main id, and publish one tag-to-weight map per main id to <target>_maps."""
    merged = publish(merge_by_main_id(_require_text_profiles(spark, history)), target)
    publish(build_tag_maps(merged, "main_id"), sibling_location(target, "maps"))


@job
def decay_history(
    spark: SparkSession,
    history: str,
    target: str,
    run_date: date,
    factor: float = 0.95,
    threshold: float = 0.1,
) -> None:
    """Publish the decayed weights as of the run date. The source history is not modified."""
    profiles = _require_text_profiles(spark, history)
    publish(
        apply_decay(profiles, run_date, Decay(factor, threshold), "main_id"), target
    )


@job
def merge_history(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    run_date: date,
    history: str | None = None,
    factor: float = 0.95,
    threshold: float = 0.1,
    link: LinkMode = "all_ids",
    denylist: str | None = None,
) -> dict:
    """Decay the profiles at the target and add the tags from a log that hasn't been merged yet.

    The first run bootstraps from the given history, if any. A rerun for the same date starts from the same
    profiles as the run it replaces. Denylisted ids are neither used for linking nor stored. Log rows left
    without an id go to <target>_rejected, and profiles left without one are listed in <target>_rejected_profiles.
    """
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    denylist_df = require_table(spark, denylist, ID_DENYLIST) if denylist else None
    decay = Decay(factor, threshold)
    profiles_table = Table(spark, target, MERGED_PROFILES, step=str(run_date))
    merge = HistoryMerge(
        log_df, read_previous_history(profiles_table, history), link, denylist_df
    )
    _, rejected_row_count, rejected_profile_count = run_concurrently(
        spark,
        lambda: profiles_table.replace(merge.profiles(areas, run_date, decay)),
        lambda: publish(
            merge.rows_left_out(), sibling_location(target, "rejected")
        ).count(),
        lambda: publish(
            merge.profiles_left_out(), sibling_location(target, "rejected_profiles")
        ).count(),
    )
    return {
        "rows_without_id": rejected_row_count,
        "profiles_without_id": rejected_profile_count,
    }


@job
def publish_profile_texts(spark: SparkSession, profiles: str, target: str) -> None:
    """Publish each merged profile as its main id and a 'tag:weight' string. Stored weights keep full precision."""
    publish(require_profiles(spark, profiles).texts(), target)


@job
def backfill_profiles(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    factor: float,
    threshold: float = 0.1,
    identities: str | None = None,
) -> None:
    """Rebuild the weights as if decay and merge had run with these settings on every day of the log."""
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    identities_df = load_or_resolve_identities(spark, log_df, identities)
    publish(
        replay_daily_decay(log_df, areas, identities_df, Decay(factor, threshold)),
        target,
    )

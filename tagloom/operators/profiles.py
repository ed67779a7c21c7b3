"""Identity tag profiles. Jobs use the long format, with one row per identity and tag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tagloom.operators.areas import with_area
from tagloom.operators.identity import (
    filter_device_rows,
    get_distinct_identities,
    join_identity,
)
from tagloom.operators.ordering import top_n_per_group
from tagloom.operators.skew import repartition_for_parallelism
from tagloom.operators.tagging import TAG_KINDS, explode_tags
from tagloom.sources.scratch import materialize


def with_area_and_identity(
    log: DataFrame,
    library: DataFrame,
    identities: DataFrame,
    tuples: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Enrich log rows that have a device id with their area and identity, ready for tagging.

    Pass the log's ``distinct_id_tuples`` as ``tuples`` to scan the log only once.

    Order matters for shuffle joins. Selecting the main id first drops the twelve id columns before the shuffle.
    Joining the identity last co-locates each device's rows, so their tags can be aggregated map-side.
    """
    device_rows = filter_device_rows(log)
    rows_with_area = with_area(
        repartition_for_parallelism(device_rows, "log_id"), library, tuples
    )
    return join_identity(
        rows_with_area,
        identities,
        keys_like=device_rows if tuples is None else filter_device_rows(tuples),
        keep=keep,
    )


def count_tags(
    rows: DataFrame, group_cols: Sequence[str], kinds: Sequence[str] = TAG_KINDS
) -> DataFrame:
    """Count rows per group, ``kind`` and ``tag``, returning the count as ``weight``."""
    return (
        explode_tags(rows, group_cols, kinds)
        .groupBy(*group_cols, "kind", "tag")
        .agg(expr("count(*) AS weight"))
    )


def tag_weights(
    log: DataFrame,
    library: DataFrame,
    identities: DataFrame,
    tuples: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build long-format profiles: ``identity_id``, ``kind``, ``tag``, ``weight`` and any identity columns in ``keep``."""
    return count_tags(
        with_area_and_identity(log, library, identities, tuples, keep),
        ["identity_id", *keep],
    )


def compute_weights_for_kinds(
    log: DataFrame, identities: DataFrame, *kinds: str, tuples: DataFrame | None = None
) -> DataFrame:
    """Compute ``tag_weights`` for the given non-area tag kinds, which don't need the area library."""
    device_rows = filter_device_rows(log)
    keys_like = device_rows if tuples is None else filter_device_rows(tuples)
    return count_tags(
        join_identity(
            repartition_for_parallelism(device_rows, "log_id"),
            identities,
            keys_like=keys_like,
        ),
        ["identity_id"],
        kinds,
    )


def format_profile_texts(weights: DataFrame, names: DataFrame) -> DataFrame:
    """Return each identity's columns from ``names`` with its ``tags`` formatted as ``tag:weight,tag:weight``.

    Entries are sorted by tag and kind. There is one per distinct tag, so the string length is bounded by
    the tag catalogue rather than by traffic volume.
    """
    entries_sql = "sort_array(collect_list(struct(tag, kind, weight)))"
    tags_sql = f"array_join(transform({entries_sql}, entry -> entry.tag || ':' || entry.weight), ',') AS tags"
    profile_texts = weights.groupBy("identity_id").agg(expr(tags_sql))
    return (
        names.join(profile_texts, "identity_id", "left")
        .fillna("", ["tags"])
        .drop("identity_id")
    )


def compute_tag_reach(weights: DataFrame, identities: DataFrame) -> DataFrame:
    """Compute each tag's identity count, total weight and share of all identities."""
    total_identities = get_distinct_identities(identities).count()
    return weights.groupBy("kind", "tag").agg(
        expr("count(*) AS identity_count"),
        expr("sum(weight) AS total_weight"),
        expr(f"try_divide(count(*), {total_identities}) AS reach_share"),
    )


def get_top_tags(weights: DataFrame, per_kind: int = 3) -> DataFrame:
    """Return the top tags by weight per identity and kind, with each tag's share of that group's total weight."""
    weights = materialize(weights)
    keys = ["identity_id", "kind"]
    totals = weights.groupBy(*keys).agg(expr("sum(weight) AS total"))
    top_tags = top_n_per_group(
        weights, keys, [desc("weight"), "tag"], per_kind, "tag_rank"
    )
    return top_tags.join(totals, keys).selectExpr(
        *keys, "tag_rank", "tag", "weight", "weight / total AS weight_share"
    )

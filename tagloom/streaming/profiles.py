"""Streaming updates to per-device tag weights and audience entries between the nightly runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.operators.areas import with_area
from tagloom.operators.history import Decay
from tagloom.operators.identity import filter_device_rows
from tagloom.operators.ordering import top_n_per_group
from tagloom.operators.profiles import count_tags
from tagloom.operators.segments import (
    MATCH_ALL_TAG_EXPRS,
    RULE_MATCH_CONDITION,
    explode_rule_conditions,
)
from tagloom.operators.skew import lookup_join
from tagloom.operators.tagging import TAGGED_COLUMNS, explode_tags
from tagloom.plans.job import job, run_concurrently
from tagloom.sources.schemas import AREA_LIBRARY, AUDIENCE_RULES, LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import require_table
from tagloom.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    deduplicate_batch,
    read_stream,
    filter_by_batch_keys,
    run,
    build_stream_writer,
)

_DEVICE_TAG_KEY = ("main_id", "kind", "tag")

DEVICE_WEIGHTS = TableSpec(
    "main_id string, kind string, tag string, weight double, last_seen date",
    _DEVICE_TAG_KEY,
    verified=False,
    sort_by=("main_id",),
)
AUDIENCE_ENTRIES = TableSpec(
    "segment_id bigint, main_id string, log_id bigint, entered_at timestamp_ntz",
    ("segment_id", "main_id"),
    verified=False,
)
_WEIGHT_THRESHOLD_CROSSINGS = TableSpec(
    "main_id string, kind string, tag string, weight int, received_at timestamp_ntz, log_id bigint, depth int",
    (*_DEVICE_TAG_KEY, "weight"),
    verified=False,
    sort_by=("main_id",),
)


@job
def stream_tag_weights(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    factor: float = 0.95,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain each device's tag weights, decayed to the date on which the tag was last seen.

    A weight and its date summarize all previous rows, so a late row is simply decayed by its age and added.
    """
    areas = require_table(spark, library, AREA_LIBRARY)
    decay = Decay(factor, threshold=0)
    decayed_weight_sql = decay.faded_sql("weight", "datediff(latest, last_seen)")

    def upsert_weights(batch: MicroBatch) -> None:
        daily_weights = count_tags(
            with_area(deduplicate_batch(batch.rows, batch), areas),
            ["main_id", "last_seen"],
        )
        weights_table = batch.table(DEVICE_WEIGHTS)
        if weights_table.exists:
            daily_weights = materialize(daily_weights)
            existing = filter_by_batch_keys(
                weights_table.read(), daily_weights, "main_id"
            )
            daily_weights = daily_weights.unionByName(
                lookup_join(
                    existing,
                    daily_weights.select(*_DEVICE_TAG_KEY),
                    _DEVICE_TAG_KEY,
                    "left_semi",
                )
            )
        weights_table.upsert(
            daily_weights.selectExpr(
                "*",
                f"max(last_seen) OVER (PARTITION BY {', '.join(_DEVICE_TAG_KEY)}) AS latest",
            )
            .groupBy(*_DEVICE_TAG_KEY)
            .agg(
                expr(f"sum({decayed_weight_sql}) AS weight"),
                expr("max(last_seen) AS last_seen"),
            )
        )

    device_rows = filter_device_rows(
        read_stream(spark, log, LOG, files_per_batch).filter("ts IS NOT NULL")
    )
    projected = device_rows.selectExpr(
        "log_id", "received_at", "main_id", "date(ts) AS last_seen", *TAGGED_COLUMNS
    )
    run(
        build_stream_writer(projected, target, upsert_weights),
        poll_seconds=poll_seconds,
    )


def _compute_audience_entries(crossings: DataFrame, conditions: DataFrame) -> DataFrame:
    """Find when each device enters a segment: once all required tags and the first optional tag reach min_weight."""
    sort_key_sql = "struct(received_at, log_id)"
    entry_sql = f"greatest(max({sort_key_sql}) FILTER (WHERE required), min({sort_key_sql}) FILTER (WHERE optional))"
    return (
        lookup_join(crossings, conditions, ["kind", "tag"])
        .filter("weight = greatest(min_weight, 1)")
        .groupBy("segment_id", "main_id")
        .agg(
            expr(f"{entry_sql} AS entry"), expr(f"{RULE_MATCH_CONDITION} AS is_member")
        )
        .filter("is_member")
        .selectExpr(
            "segment_id", "main_id", "entry.log_id", "entry.received_at AS entered_at"
        )
    )


@job
def stream_audience_entries(
    spark: SparkSession,
    log: str,
    library: str,
    rules: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Record the log row at which each device first satisfies each audience rule.

    For each tag in the rules, a device's earliest N rows are retained, where N is the tag's highest min_weight.
    This is enough state to backdate an entry when a late row arrives. Use a new target when the rules change.
    """
    areas = require_table(spark, library, AREA_LIBRARY)
    conditions = explode_rule_conditions(require_table(spark, rules, AUDIENCE_RULES))
    tag_thresholds = conditions.groupBy("kind", "tag").agg(
        expr("greatest(max(min_weight), 1) AS depth")
    )
    max_threshold = conditions.selectExpr("greatest(max(min_weight), 1)").first()[0]
    event_columns = ("main_id", "received_at", "log_id")

    def upsert_entries(batch: MicroBatch) -> None:
        rows = materialize(batch.rows.distinct())
        tags = explode_tags(with_area(rows, areas), event_columns).unionByName(
            rows.selectExpr(*event_columns, *MATCH_ALL_TAG_EXPRS)
        )
        matched_tags = lookup_join(tags, tag_thresholds, ["kind", "tag"])
        crossings_table = batch.table(_WEIGHT_THRESHOLD_CROSSINGS, "milestones")
        if crossings_table.exists:
            existing = filter_by_batch_keys(crossings_table.read(), rows, "main_id")
            matched_tags = matched_tags.unionByName(existing.drop("weight")).distinct()
        ranked = top_n_per_group(
            matched_tags,
            _DEVICE_TAG_KEY,
            ["received_at", "log_id"],
            max_threshold,
            "weight",
        )
        crossings = materialize(ranked.filter("weight <= depth"))
        run_concurrently(
            rows.sparkSession,
            lambda: crossings_table.upsert(crossings),
            lambda: batch.table(AUDIENCE_ENTRIES).upsert(
                _compute_audience_entries(crossings, conditions)
            ),
        )

    projected = filter_device_rows(
        read_stream(spark, log, LOG, files_per_batch)
    ).select(*event_columns, *TAGGED_COLUMNS)
    run(
        build_stream_writer(projected, target, upsert_entries),
        poll_seconds=poll_seconds,
    )

"""Queries for profile history, tag weight decay and the nightly merge."""

from functools import partial, reduce
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.ownership import LinkMode
from tagloom.plans.history import (
    backfill_profiles,
    decay_history,
    merge_history,
    merge_tag_maps,
    parse_history,
    publish_profile_texts,
    require_profiles,
)
from tagloom.plans.job import run_concurrently
from tagloom.plans.nightly import run_night
from tagloom.queries.areas import EXTENDED_LIBRARY_SQL
from tagloom.queries.inputs import RUN_DATE, Inputs
from tagloom.queries.shared_sql import (
    components,
    decayed_weights_sql,
    non_blank_sql,
    build_query,
)
from tagloom.sources.tables import require_table
from tagloom.streaming.profiles import stream_tag_weights


def parse_profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored 'tag:weight' strings into one row per profile and tag, dropping malformed entries."""
    return Inputs(spark, data_dir).result_of(parse_history)


PARSE_PROFILE_TAGS_SQL = build_query(
    "SELECT profile_id, tag, stored AS weight FROM profile_tags"
)


def tag_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored weights by main id and tag."""
    return Inputs(spark, data_dir).result_of(merge_tag_maps)


TAG_MAP_MERGE_SQL = build_query("""
    SELECT main_id, tag, sum(stored) AS weight, count(*) AS profile_count, max(profile_date) AS last_date
    FROM profile_tags GROUP BY ALL""")


def tag_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decay stored weights to the run date by a factor of 0.95 per day, dropping those below 0.1."""
    return Inputs(spark, data_dir).result_of(decay_history)


TAG_DECAY_SQL = build_query(f"SELECT * FROM {decayed_weights_sql(str(RUN_DATE))}")


def stream_tag_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return per-device tag weights, decayed to each tag's last-seen date."""
    return Inputs(spark, data_dir).result_of(stream_tag_weights)


STREAM_TAG_DECAY_SQL = build_query("""
    SELECT main_id, kind, tag, sum(pow(0.95::DOUBLE, last_seen - day)) AS weight, last_seen FROM (
        SELECT DISTINCT t.log_id, t.main_id, kind, tag, ts::DATE AS day,
               max(ts::DATE) OVER (PARTITION BY t.main_id, kind, tag) AS last_seen
        FROM row_tags t JOIN log_rows USING (row_key) WHERE ts IS NOT NULL AND t.main_id IS NOT NULL)
    GROUP BY ALL""")


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the decayed history with new tags from the log and return the saved weights."""
    return require_profiles(
        spark, Inputs(spark, data_dir).run(merge_history, denylist=None)
    ).weights()


HISTORY_MERGE_SQL = build_query("SELECT * FROM merged_weights")


def history_link_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged weights for each link mode (all ids and main ids only), excluding denylisted ids."""

    def compute_merged_weights(link: LinkMode) -> DataFrame:
        profiles = require_profiles(
            spark, Inputs(spark, data_dir).run(merge_history, link=link)
        )
        return profiles.weights().selectExpr(f"'{link}' AS link_mode", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(compute_merged_weights, link) for link in get_args(LinkMode)),
        ),
    )


HISTORY_LINK_MODES_SQL = build_query(
    """
    SELECT link_mode, component AS identity_id, tag, sum(weight) AS weight
    FROM record_weights JOIN record_main_ids USING (record) JOIN owners USING (node) GROUP BY ALL""",
    record_ids=f"""
        SELECT * FROM (
            SELECT 'row' || row_key AS record, priority AS place, id_value FROM row_ids
            UNION ALL SELECT 'profile' || profile_id, 0, main_id FROM profile_history
            UNION ALL
            SELECT 'profile' || profile_id, generate_subscripts(ids, 1), unnest(ids).id_value FROM profile_history
        ) ANTI JOIN id_denylist USING (id_value) WHERE {non_blank_sql("id_value")}""",
    record_main_ids="SELECT record, arg_min(id_value, place) AS node FROM record_ids GROUP BY record",
    main_links="SELECT record, id_value FROM record_ids WHERE id_value IN (SELECT node FROM record_main_ids)",
    owners=f"""
        SELECT 'all_ids' AS link_mode, * FROM {components("SELECT record, id_value FROM record_ids")}
        UNION ALL SELECT 'main_ids', * FROM {components("SELECT * FROM main_links")}""",
    record_weights=f"""
        SELECT 'row' || row_key AS record, tag, 1::DOUBLE AS weight FROM row_tags
        UNION ALL SELECT 'profile' || profile_id, tag, weight FROM {decayed_weights_sql(str(RUN_DATE))}""",
)


def history_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each merged profile as a main id and a 'tag:weight' string, and return the result."""
    inputs = Inputs(spark, data_dir)
    return inputs.result_of(
        publish_profile_texts, profiles=inputs.run(merge_history, denylist=None)
    )


HISTORY_PROFILE_TEXT_SQL = build_query("""
    SELECT identity_id, coalesce(main_id, identity_id) AS main_id,
           string_agg(tag || ':' || weight::VARCHAR::DECIMAL(38, 4), ',' ORDER BY tag) AS tags
    FROM merged_weights LEFT JOIN (
        SELECT identity_id, first(id_value ORDER BY priority, id_value) AS main_id FROM merged_typed_ids GROUP BY ALL
    ) USING (identity_id) GROUP BY ALL""")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill profiles from the log, decaying weights by a factor of 0.7 and dropping those below 0.1 each day."""
    return Inputs(spark, data_dir).result_of(
        backfill_profiles, factor=0.7, threshold=0.1
    )


HISTORY_BACKFILL_SQL = build_query(
    """
    SELECT identity_id, kind, tag,
           list_reduce([coalesce(counts[day::DATE], 0)::DOUBLE FOR day IN days],
                       lambda so_far, added: if(so_far * 0.7 < 0.1, 0, so_far * 0.7) + added) AS weight, last_seen
    FROM (SELECT identity_id, kind, tag, histogram(received_at::DATE) AS counts, max(received_at::DATE) AS last_seen
          FROM row_tags t JOIN log_rows USING (row_key) JOIN identities ON id_value = t.main_id GROUP BY ALL)
    CROSS JOIN calendar WHERE weight > 0""",
    calendar="""
        SELECT generate_series(min(received_at::DATE), max(received_at::DATE), INTERVAL 1 DAY) AS days FROM ad_log""",
)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly pipeline and return the summary of the published profiles."""
    warehouse = Inputs(spark, data_dir).run(run_night, denylist=None)
    return require_table(spark, f"{warehouse}/profile_summary")


NIGHTLY_RUN_SQL = build_query(
    """
    SELECT * FROM (
        SELECT identity_id, count(DISTINCT id_value) AS id_count, count(row_key) AS log_rows
        FROM merged_identities LEFT JOIN log_rows ON main_id = id_value GROUP BY ALL
    ) JOIN (
        SELECT identity_id, count(*) AS tag_count, sum(weight) AS total_weight FROM merged_weights GROUP BY ALL
    ) USING (identity_id)""",
    source_log="SELECT * FROM ad_log UNION ALL BY NAME SELECT * FROM loaded_lines ANTI JOIN ad_log USING (log_id)",
    library=EXTENDED_LIBRARY_SQL,
)

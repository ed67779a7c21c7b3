"""Parse daily profiles stored as text and apply time decay to their weights."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.functions.text import is_not_blank_sql, is_not_blank
from tagloom.operators.profiles import count_tags, with_area_and_identity

_WEIGHT_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class Decay:
    """Exponential decay: weights are multiplied by ``factor`` each day and dropped once below ``threshold``."""

    factor: float = 0.95
    threshold: float = 0.1

    def __post_init__(self):
        if not (0 <= self.factor <= 1 and self.threshold >= 0):
            raise ValueError(
                f"the factor must be from 0 to 1 and the threshold at least 0: {self}"
            )

    def faded_sql(self, weight: str, days: str) -> str:
        return f"{weight} * pow({self.factor}D, {days})"

    def survives_sql(self, weight: str) -> str:
        return f"{weight} >= {self.threshold}D"


def parse_tag_entries(history: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``tags`` into one row per non-blank ``entry``, with its ``tag`` and ``weight`` (null if malformed).

    ``tags`` has the form ``tag:weight,tag:weight``. Entries are split on the last colon, so tags may contain colons.
    """
    is_valid = f"{is_not_blank_sql('tag')} AND digits RLIKE r'{_WEIGHT_PATTERN}'"
    return (
        history.selectExpr(*passthrough_cols, "explode(split(tags, ',')) AS entry")
        .filter(is_not_blank("entry"))
        .selectExpr("*", "substring_index(entry, ':', -1) AS digits")
        .selectExpr("*", "left(entry, length(entry) - length(digits) - 1) AS tag")
        .selectExpr(
            *passthrough_cols,
            "tag",
            f"if({is_valid}, try_cast(digits AS double), NULL) AS weight",
            "entry",
        )
    )


def find_malformed_entries(history: DataFrame) -> DataFrame:
    return (
        parse_tag_entries(history, "profile_id")
        .filter("weight IS NULL")
        .select("profile_id", "entry")
    )


def sum_stored_weights(history: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Sum the weights of valid entries per ``profile_id`` and ``tag``, keeping the profile's ``passthrough_cols``."""
    valid_entries = parse_tag_entries(history, "profile_id", *passthrough_cols).filter(
        "weight IS NOT NULL"
    )
    return valid_entries.groupBy("profile_id", *passthrough_cols, "tag").agg(
        expr("sum(weight) AS weight")
    )


def merge_by_main_id(history: DataFrame) -> DataFrame:
    """Sum tag weights across profiles with the same main id, without decay."""
    return (
        sum_stored_weights(history, "main_id", "profile_date")
        .groupBy("main_id", "tag")
        .agg(
            expr("sum(weight) AS weight"),
            expr("count(*) AS profile_count"),
            expr("max(profile_date) AS last_date"),
        )
    )


def build_tag_maps(weights: DataFrame, key_col: str) -> DataFrame:
    """Build one tag-to-weight map per key. Map size is bounded by the tag catalogue, regardless of traffic."""
    return weights.groupBy(key_col).agg(
        expr("map_from_entries(sort_array(collect_list(struct(tag, weight)))) AS tags")
    )


def apply_decay(
    history: DataFrame, run_date: date, decay: Decay, *passthrough_cols: str
) -> DataFrame:
    """Decay each profile's weights to ``run_date``, add ``age_days`` and drop weights below the threshold.

    Age is clamped at zero, so weights never increase.
    """
    history_with_age = history.withColumn(
        "age_days", expr(f"greatest(datediff(DATE '{run_date}', profile_date), 0)")
    )
    return (
        sum_stored_weights(history_with_age, *passthrough_cols, "age_days")
        .selectExpr(
            "profile_id",
            *passthrough_cols,
            "tag",
            "age_days",
            f"{decay.faded_sql('weight', 'age_days')} AS weight",
        )
        .filter(decay.survives_sql("weight"))
    )


def replay_daily_decay(
    log: DataFrame, library: DataFrame, identities: DataFrame, decay: Decay
) -> DataFrame:
    """Compute the weights that would result from decaying, pruning and adding weights on each day of the log.

    Tags are independent, so each tag is folded over its own days instead of running one job per day.
    The size of each fold is bounded by the number of days in the log.
    """
    last_day = log.selectExpr("date(max(received_at))").first()[0] or date.min
    enriched_log = with_area_and_identity(log, library, identities).withColumn(
        "day", expr("date(received_at)")
    )

    def carry_forward_sql(state: str, day: str) -> str:
        decayed_sql = decay.faded_sql(
            f"{state}.weight", f"datediff({day}, {state}.day)"
        )
        return f"if({state}.day = {day} OR {decay.survives_sql(decayed_sql)}, {decayed_sql}, NULL)"

    fold_sql = f"""
        aggregate(
            sort_array(collect_list(struct(day, weight))),
            struct(date(NULL) AS day, 0D AS weight),
            (so_far, next) -> struct(
                next.day AS day, coalesce({carry_forward_sql("so_far", "next.day")}, 0) + next.weight AS weight))"""
    group_keys = ["identity_id", "kind", "tag"]
    final_weight_sql = carry_forward_sql("latest", f"DATE '{last_day}'")
    return (
        count_tags(enriched_log, ["identity_id", "day"])
        .groupBy(*group_keys)
        .agg(expr(fold_sql).alias("latest"))
        .selectExpr(
            *group_keys, f"{final_weight_sql} AS weight", "latest.day AS last_seen"
        )
        .filter("weight IS NOT NULL")
    )

"""Aggregate events over time ranges without a range join."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.functions.clock import MICROSECOND


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Return a column's distinct dates, sorted. Dates have low cardinality, so collecting them is safe."""
    return sorted(row[0] for row in rows.select(column).dropna().distinct().collect())


def time_block_sql(time_expr: str, width_micros: int) -> str:
    """Return SQL for the index of the fixed-width time block that contains ``time_expr``."""
    return f"({time_expr} - pmod({time_expr}, {width_micros})) DIV {width_micros}"


def aggregate_events_in_range(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """For each probe row, aggregate the events with matching keys in ``[start, start + duration]``, inclusive.

    ``probes.start`` and ``events.time`` are in microseconds, and events must have an ``event_id``. Adds
    ``event_count`` and the structs ``first_event`` and ``last_event`` (time, event_id), which are null
    if no events match. Probes with a null key or start match nothing.

    A range join would pair every probe of a hot key with all nearby events. Instead, time is bucketed into
    blocks of length ``duration``, so each range covers the remainder of one block and the start of the next,
    and both parts are running aggregates. Rows are pre-aggregated by key and timestamp, so a window holds
    at most two rows per clock tick regardless of key skew.
    """
    width_micros = duration // MICROSECOND
    probe_times = probes.selectExpr(*keys, "start AS time", "bigint(NULL) AS event_id")
    timestamp_stats = (
        events.select(*keys, "time", "event_id")
        .unionByName(probe_times)
        .dropna(subset=[*keys, "time"])
        .groupBy(*keys, "time")
        .agg(
            expr("count(event_id) AS event_count"),
            expr("min(event_id) AS first_id"),
            expr("max(event_id) AS last_id"),
            expr("bool_or(event_id IS NULL) AS asked"),
        )
    )
    # Assign each event to its own block (ahead = 0) and replicate it into the previous block (ahead = 1).
    bucketed = timestamp_stats.selectExpr(
        "*", "explode(if(event_count > 0, array(0, 1), array(0))) AS ahead"
    ).selectExpr(
        *keys,
        "time",
        "event_count",
        "ahead",
        "asked AND ahead = 0 AS asked",
        f"{time_block_sql('time', width_micros)} - ahead AS block",
        f"pmod(time, {width_micros}) AS offset",
        "if(event_count > 0, struct(time, first_id AS event_id), NULL) AS first_event",
        "if(event_count > 0, struct(time, last_id AS event_id), NULL) AS last_event",
    )

    def build_window_exprs(agg_func: str, column: str, neutral_value: str) -> str:
        partition_by = f"PARTITION BY {', '.join(keys)}, block"
        current_block = f"{agg_func}(if(ahead = 0, {column}, {neutral_value})) OVER ({partition_by} ORDER BY offset DESC)"
        next_block = f"{agg_func}(if(ahead = 1, {column}, {neutral_value})) OVER ({partition_by} ORDER BY offset)"
        return f"{current_block}, {next_block}"

    range_stats = bucketed.selectExpr(
        *keys,
        "time AS start",
        "asked",
        f"try_add({build_window_exprs('sum', 'event_count', '0')}) AS event_count",
        f"least({build_window_exprs('min', 'first_event', 'NULL')}) AS first_event",
        f"greatest({build_window_exprs('max', 'last_event', 'NULL')}) AS last_event",
    )
    matched = range_stats.filter("asked AND event_count > 0").drop("asked")
    return probes.join(matched, [*keys, "start"], "left").fillna(0, ["event_count"])

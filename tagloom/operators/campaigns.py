"""Spend, reach and click metrics for ad orders.

Redelivered rows are counted once. Rows with the same ``log_id`` are exact duplicates, so it is enough to
deduplicate on the few columns that each metric needs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tagloom.functions.clock import EVENT_DATE, MICROSECOND, epoch_micros
from tagloom.functions.funnel import (
    CLICK,
    MONEY,
    PAID_WIN,
    SHOW,
    SHOW_OR_CLICK,
    money_sql,
    sum_measures,
    cast_money_to_bigint,
)
from tagloom.operators.identity import filter_device_rows, with_identity
from tagloom.operators.time_ranges import aggregate_events_in_range
from tagloom.sources.scratch import materialize

# Attribution window: the maximum delay between a show (impression) and a click attributed to it.
CLICK_WINDOW = timedelta(minutes=30)


def spend_by_day(log: DataFrame) -> DataFrame:
    """Return the amounts paid and charged for paid wins, the margin and the cumulative cost per order and day."""
    money_exprs = [
        f"coalesce({money_sql(price)}, 0) AS {name}" for name, price in MONEY.items()
    ]
    daily_spend = (
        log.filter(PAID_WIN)
        .selectExpr("log_id", "adorderid", f"{EVENT_DATE} AS event_date", *money_exprs)
        .distinct()
        .groupBy("adorderid", "event_date")
        .agg(expr("count(*) AS paid_wins"), *sum_measures(*MONEY))
        .selectExpr(
            "*",
            "dsp_cost_money - dsp_pay_money AS margin",
            "sum(dsp_cost_money) OVER (PARTITION BY adorderid ORDER BY event_date) AS cost_to_date",
        )
    )
    return cast_money_to_bigint(daily_spend, "margin", "cost_to_date")


def reach_and_frequency(log: DataFrame, identities: DataFrame) -> DataFrame:
    """For each order and frequency, count the identities with exactly that many shows and with at least that many."""
    return (
        with_identity(log.filter(f"{SHOW} AND adorderid != 0"), identities)
        .groupBy("adorderid", "identity_id")
        .agg(expr("count(DISTINCT log_id) AS frequency"))
        .groupBy("adorderid", "frequency")
        .agg(expr("count(*) AS identity_count"))
        .selectExpr(
            "*",
            "sum(identity_count) OVER (PARTITION BY adorderid ORDER BY frequency DESC) AS reach_at_least",
        )
    )


def attribute_clicks(
    log: DataFrame, identities: DataFrame, window: timedelta = CLICK_WINDOW
) -> DataFrame:
    """Attribute each click to the latest show with the same identity and order within the window, if any."""
    shows = with_identity(log.filter(f"{SHOW} AND adorderid != 0"), identities).select(
        "identity_id",
        "adorderid",
        epoch_micros("ts").alias("time"),
        col("log_id").alias("event_id"),
    )
    clicks = with_identity(log.filter(CLICK), identities, "left").select(
        "log_id", "identity_id", "adorderid", epoch_micros("ts").alias("time")
    )
    click_ranges = materialize(
        clicks.distinct().selectExpr("*", f"time - {window // MICROSECOND} AS start")
    )
    return aggregate_events_in_range(
        click_ranges, shows, ["identity_id", "adorderid"], window
    ).selectExpr(
        "log_id AS click_id",
        "identity_id",
        "last_event.event_id AS show_id",
        "(time - last_event.time) DIV 1000000 AS delay_seconds",
    )


def filter_matchable_rows(log: DataFrame) -> DataFrame:
    """Add ``main_id`` and keep the shows and clicks that have a timestamp, a creative and a main id."""
    return filter_device_rows(
        log.filter(f"{SHOW_OR_CLICK} AND ts IS NOT NULL AND adcreativeid IS NOT NULL")
    )


def ad_events(log: DataFrame) -> DataFrame:
    """Return the matchable rows with only the columns needed to match clicks to shows."""
    columns = ("log_id", "main_id", "adcreativeid", "ts", "requestmode = 3 AS is_click")
    return filter_matchable_rows(log).selectExpr(*columns)


def clicks_after_shows(
    shows: DataFrame, clicks: DataFrame, window: timedelta = CLICK_WINDOW
) -> DataFrame:
    """For each show, count the clicks with the same device and creative within the window and identify the first.

    Both inputs must be deduplicated rows from ``ad_events``.
    """
    join_keys = ["main_id", "adcreativeid"]
    show_ranges = shows.select("log_id", *join_keys, epoch_micros("ts").alias("start"))
    click_events = clicks.select(
        *join_keys, epoch_micros("ts").alias("time"), col("log_id").alias("event_id")
    )
    return aggregate_events_in_range(
        show_ranges, click_events, join_keys, window
    ).selectExpr(
        "log_id AS show_id",
        "event_count AS click_count",
        "first_event.event_id AS first_click_id",
    )

"""Jobs that build compact sketches of the log, and jobs that compute estimates from the sketches alone."""

from datetime import date

from pyspark.sql import SparkSession

from tagloom.functions.clock import is_on_or_after
from tagloom.operators.sketches import (
    estimate_segment_sizes,
    build_audience_sketches,
    build_daily_tag_sketches,
    estimate_reach_between,
)
from tagloom.plans.job import job
from tagloom.sources.schemas import AREA_LIBRARY, AUDIENCE_RULES, LOG
from tagloom.sources.tables import Table, publish, read_table, require_table


@job
def summarize_daily_reach(
    spark: SparkSession, log: str, library: str, target: str, since: date | None = None
) -> None:
    """Publish one sketch of distinct devices per tag and day."""
    rows = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    sketches = build_daily_tag_sketches(rows.filter(is_on_or_after("ts", since)), areas)
    if since and (stored := read_table(spark, target)) is not None:
        sketches = stored.filter(f"event_date < DATE '{since}'").unionByName(sketches)
    publish(sketches, target)


@job
def estimate_tag_reach(
    spark: SparkSession, summaries: str, target: str, first_date: date, last_date: date
) -> None:
    """Estimate distinct devices per tag over a date range from the summarize-daily-reach sketches."""
    publish(
        estimate_reach_between(require_table(spark, summaries), first_date, last_date),
        target,
    )


@job
def summarize_tag_holders(
    spark: SparkSession, log: str, library: str, target: str, max_weight: int = 10
) -> None:
    """Publish device sketches per tag, supporting minimum weight thresholds up to max_weight."""
    rows = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    publish(
        build_audience_sketches(rows, areas, max_weight), target, max_weight=max_weight
    )


@job
def estimate_audience_sizes(
    spark: SparkSession, summaries: str, rules: str, target: str
) -> None:
    """Estimate the number of devices matching each rule from the summarize-tag-holders sketches."""
    sketches = require_table(spark, summaries)
    segment_rules = require_table(spark, rules, AUDIENCE_RULES)
    max_weight = Table(spark, summaries).notes["max_weight"]
    if not segment_rules.filter(f"min_weight > {max_weight}").isEmpty():
        raise ValueError(
            f"the summaries only tell weights up to {max_weight} apart; build them with a larger limit"
        )
    publish(estimate_segment_sizes(sketches, segment_rules), target)

"""Traffic and ad funnel reports. Each scans the log once and shuffles it once, after partial aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from tagloom.functions.funnel import (
    COUNTS,
    MEASURES,
    RATES,
    funnel_measures,
    funnel_rates,
    sum_measures,
    cast_money_to_bigint,
)
from tagloom.functions.geohash import with_geohash
from tagloom.functions.text import split_comma_list

PLACE_KEYS = ("region", "city")


def aggregate_funnel(log: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the eleven funnel measures per group.

    Null keys form their own groups, rows are not deduplicated, and monetary values are decimals.
    """
    return log.groupBy(*group_cols).agg(*funnel_measures())


def with_rates(measures: DataFrame) -> DataFrame:
    return measures.select("*", *funnel_rates())


def aggregate_active_funnel(log: DataFrame, *group_cols: str) -> DataFrame:
    """Return measures and rates for groups where every count used in a rate is nonzero."""
    active_condition = " AND ".join(
        f"{count_col} != 0" for count_cols in RATES.values() for count_col in count_cols
    )
    return with_rates(aggregate_funnel(log, *group_cols).filter(active_condition))


def rollup_by_place(cities: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up city rows to regions and a grand total; ``rollup_level`` distinguishes subtotals from null keys."""
    level = expr("if(grouping(city) = 0, 'city', 'region') AS rollup_level")
    subtotals = cities.groupingSets([PLACE_KEYS, ["region"]], *PLACE_KEYS).agg(
        *aggregates, level
    )
    # Unlike rollup(), a global aggregate returns a total row even for an empty log. It reuses the city-level shuffle.
    total = cities.agg(*aggregates, expr("'total' AS rollup_level"))
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "rollup_level", *subtotals.columns[:-1]
    )


def funnel_with_subtotals(log: DataFrame) -> DataFrame:
    """Return funnel measures and rates per city, per region and overall."""
    rolled_up = rollup_by_place(
        aggregate_funnel(log, *PLACE_KEYS), *sum_measures(*MEASURES)
    )
    return with_rates(cast_money_to_bigint(rolled_up).fillna(0, list(COUNTS)))


def aggregate_funnel_by_area(log: DataFrame, library: DataFrame) -> DataFrame:
    """Aggregate funnel measures per business area. A row counts in full towards every area mapped to its cell."""
    cell_measures = (
        with_geohash(log)
        .groupBy("geohash")
        .agg(expr("count(*) AS row_count"), *funnel_measures())
    )
    return cast_money_to_bigint(
        cell_measures.join(library, "geohash")
        .withColumn("area_name", explode(split_comma_list("area")))
        .groupBy("area_name")
        .agg(*sum_measures("row_count", *MEASURES))
    )


def count_rows_by_arrival(log: DataFrame) -> DataFrame:
    """Per event date and city, count rows received by the end of that date and all rows including late arrivals."""
    return (
        log.dropna(subset=["ts", *PLACE_KEYS])
        .groupBy(expr("date(ts) AS event_date"), *PLACE_KEYS)
        .agg(
            expr("count_if(date(received_at) <= date(ts)) AS first_count"),
            expr("count(*) AS final_count"),
            expr("date(max(received_at)) AS last_received"),
        )
    )

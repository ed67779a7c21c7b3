"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

MICROSECOND = timedelta(microseconds=1)

# Event date from the device timestamp, falling back to the collector's receive time when it is null.
EVENT_DATE = "date(coalesce(ts, received_at))"


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = f"{timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"bigint(CAST({elapsed} AS DECIMAL(19, 6)) * 1000000)")


def is_on_or_after(timestamp_col: str, start_date: date | None) -> Column:
    """Check whether a timestamp is on or after ``start_date``. Always true if ``start_date`` is None."""
    return expr(
        f"{timestamp_col} >= TIMESTAMP_NTZ '{start_date}'" if start_date else "true"
    )


def is_on_dates(timestamp_col: str, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the given dates.

    The range predicate is added because it can be pushed down to the Parquet scan, unlike the date predicate.
    """
    if not dates:
        return lit(False)
    start = f"TIMESTAMP_NTZ '{min(dates)}'"
    end = f"TIMESTAMP_NTZ '{max(dates)} 23:59:59.999999'"
    in_range = expr(f"{timestamp_col} >= {start} AND {timestamp_col} <= {end}")
    return in_range & is_in_dates(f"date({timestamp_col})", dates)


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Check whether a date column matches one of the given dates."""
    date_literals = ", ".join(f"DATE '{value}'" for value in sorted(dates))
    return expr(f"{date_col} IN ({date_literals})" if dates else "false")

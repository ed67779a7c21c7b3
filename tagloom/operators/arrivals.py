"""Detect unprocessed rows in a growing log.

Rows arrive out of order and their files may be compacted or moved, so neither timestamps nor file names
can track progress. Rows with the same ``log_id`` are exact duplicates, so counting rows per ``log_id`` is enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

_COPIES_PER_ROW = 10_000


def date_digests(log: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``digest`` per ``received_date``. If neither changes, the date has no new rows."""
    return log.groupBy(expr("date(received_at) AS received_date")).agg(
        expr("count(*) AS row_count"), expr("bit_xor(xxhash64(log_id)) AS digest")
    )


def find_unprocessed_rows(log: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the log rows, removing one copy for each occurrence of their ``log_id`` in ``processed``."""
    pending_counts = materialize(
        log.selectExpr("log_id", "1 AS change")
        .union(processed.selectExpr("log_id", "-1 AS change"))
        .groupBy("log_id")
        .agg(expr("sum(change) AS _copies"), expr("min(change) > 0 AS _unseen"))
        .filter("_copies > 0")
    )
    new_rows = lookup_join(
        log, pending_counts.filter("_unseen").select("log_id"), "log_id", "left_semi"
    )
    if pending_counts.filter("NOT _unseen").isEmpty():
        return new_rows
    redelivered_rows = (
        lookup_join(log, pending_counts.filter("NOT _unseen"), "log_id")
        .distinct()
        .withColumn("_first", expr(f"explode(sequence(1, _copies, {_COPIES_PER_ROW}))"))
        .withColumn(
            "_copy",
            expr(
                f"explode(sequence(_first, least(_first + {_COPIES_PER_ROW - 1}, _copies)))"
            ),
        )
    )
    return new_rows.unionByName(redelivered_rows.select(*log.columns))

"""Data quality metrics for the log: missing and invalid values, and traffic that can't be profiled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr, when

from tagloom.functions.device_ids import PLAIN_ID_COLUMNS, id_count, id_values, main_id
from tagloom.functions.funnel import is_finite_sql
from tagloom.functions.text import is_not_blank_sql
from tagloom.operators.identity import with_denied

# Predicates that non-null values must satisfy. NaN fails all of them.
VALIDATION_RULES = {
    "longitude": "abs(longitude) <= 180",
    "latitude": "abs(latitude) <= 90",
    **{name: f"{name} IN (1, 2, 3)" for name in ("requestmode", "processnode")},
    **{
        name: f"{name} IN (0, 1)"
        for name in ("iseffective", "isbilling", "isbid", "iswin")
    },
    **{
        name: f"{name} >= 0 AND {is_finite_sql(name)}"
        for name in ("winprice", "adpayment")
    },
}


def compute_column_quality(log: DataFrame) -> DataFrame:
    """Count null, blank and invalid values per column in a single scan."""

    def build_counts_sql(name: str, column_type: str) -> str:
        blank_sql = (
            f"count_if(NOT {is_not_blank_sql(name)})"
            if column_type == "string"
            else "0L"
        )
        invalid_sql = (
            f"count_if(NOT ({VALIDATION_RULES[name]}))"
            if name in VALIDATION_RULES
            else "0L"
        )
        return f"""struct(
            '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
            {blank_sql} AS blank_count, {invalid_sql} AS invalid_count)"""

    counts_sql = ", ".join(
        build_counts_sql(name, column_type) for name, column_type in log.dtypes
    )
    return log.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline_outer(counts)"
    )


def compute_id_coverage(
    log: DataFrame, denylist: DataFrame, group_by: str = "channelid"
) -> DataFrame:
    """Count the rows with no ids, only hashed ids and only denied ids for each value of ``group_by``."""
    flagged = with_denied(
        log.select("*", main_id()).withColumn("id_value", col("main_id")), denylist
    )
    # The full id list only needs to be shuffled for rows whose main id is denied.
    ids = when(col("denied"), id_values()).alias("ids")
    row_counts = flagged.groupBy(
        group_by, "main_id", ids, (id_count(PLAIN_ID_COLUMNS) == 0).alias("no_plain_id")
    ).count()
    classified = (
        with_denied(row_counts.withColumn("id_value", explode_outer("ids")), denylist)
        .groupBy(*row_counts.columns)
        .agg(expr("bool_and(denied) AS all_denied"))
    )
    return classified.groupBy(group_by).agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(main_id IS NULL, count, 0)) AS rows_without_id"),
        expr(
            "sum(if(main_id IS NOT NULL AND no_plain_id, count, 0)) AS hashed_only_rows"
        ),
        expr("sum(if(all_denied, count, 0)) AS denied_only_rows"),
        expr("count(DISTINCT main_id) AS main_id_count"),
    )

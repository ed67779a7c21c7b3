"""Helpers for blank strings and comma-separated lists. Values are never trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_not_blank_sql(text_col: str) -> str:
    """Build a SQL predicate that checks for a non-whitespace character. Null input yields null."""
    return rf"({text_col} RLIKE r'\P{{javaWhitespace}}')"


def is_not_blank(text_col: str) -> Column:
    """Check whether a string contains a non-whitespace character. Null input yields null."""
    return expr(is_not_blank_sql(text_col))


def split_comma_list(text_col: str) -> Column:
    """Split a comma-separated string into distinct non-blank items, in order. Null input yields an empty array."""
    return expr(
        f"filter(array_distinct(split(coalesce({text_col}, ''), ',')), item -> {is_not_blank_sql('item')})"
    )

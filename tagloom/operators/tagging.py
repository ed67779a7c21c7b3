"""Derive audience tags from log rows. A tag is a kind prefix followed by a value, such as ``KWfashion``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    expr,
    lit,
    sort_array,
    transform,
)

from tagloom.functions.text import is_not_blank, split_comma_list

# Source column for each tag kind: scalar columns first, then comma-separated lists.
VALUE_KINDS = {
    "AD": "adspacetype",
    "CH": "channelid",
    "PN": "region",
    "CN": "city",
    "GD": "sex",
    "AG": "age",
}
LIST_KINDS = {"KW": "keywords", "A": "area"}
TAG_KINDS = (*VALUE_KINDS, *LIST_KINDS)

# Log columns required for tagging. The coordinates are used to look up the area.
TAGGED_COLUMNS = (*VALUE_KINDS.values(), "keywords", "longitude", "latitude")


def explode_tags(
    rows: DataFrame, keep_columns: Sequence[str], kinds: Sequence[str] = TAG_KINDS
) -> DataFrame:
    """Explode each input row into one row per distinct (``kind``, ``tag``), retaining ``keep_columns``.

    Blank values produce no tag. Area tags require the output of ``with_area``. The kind is a separate
    column because prefixes are ambiguous: area ``D1`` and ad space 1 both produce ``AD1``.
    """
    value_exprs = {
        kind: f"array(coalesce(string({column}), ''))"
        for kind, column in VALUE_KINDS.items()
    }
    value_exprs |= {
        kind: f"array_distinct(split({column}, ','))"
        for kind, column in LIST_KINDS.items()
    }
    stack_args = ", ".join(f"'{kind}', {value_exprs[kind]}" for kind in kinds)
    return (
        rows.selectExpr(
            *keep_columns, f"stack({len(kinds)}, {stack_args}) AS (kind, _values)"
        )
        .selectExpr(*keep_columns, "kind", "explode(_values) AS _value")
        .filter(is_not_blank("_value"))
        .selectExpr(*keep_columns, "kind", "concat(kind, _value) AS tag")
    )


def tag_texts_with_nulls() -> Column:
    """Return a row's sorted tags in the legacy format, where a null value produces a tag such as ``GDnull``."""

    def build_list_tags(kind: str, column: str) -> Column:
        return transform(split_comma_list(column), lambda item: concat(lit(kind), item))

    scalar_tags = [
        expr(f"concat('{kind}', coalesce(string({column}), 'null'))")
        for kind, column in VALUE_KINDS.items()
    ]
    list_tags = [build_list_tags(kind, column) for kind, column in LIST_KINDS.items()]
    return sort_array(array_distinct(concat(array(*scalar_tags), *list_tags)))

"""Column expressions for the device ids in the request log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.text import is_not_blank_sql

# Device id columns, highest priority first. Each id has a plain, an MD5 and a SHA-1 variant.
ID_COLUMNS = (
    "imei",
    "imeimd5",
    "imeisha1",
    "mac",
    "macmd5",
    "macsha1",
    "openudid",
    "openudidmd5",
    "openudidsha1",
    "idfa",
    "idfamd5",
    "idfasha1",
)
PLAIN_ID_COLUMNS = ID_COLUMNS[::3]


def main_id() -> Column:
    """Return the row's highest-priority non-blank id, or null if there is none."""
    cases = " ".join(
        f"WHEN {is_not_blank_sql(name)} THEN {name}" for name in ID_COLUMNS
    )
    return F.expr(f"CASE {cases} END AS main_id")


def main_id_priority() -> Column:
    """Return the priority of the row's main id, from 1 (highest) to 12."""
    cases = " ".join(
        f"WHEN {is_not_blank_sql(name)} THEN {rank}"
        for rank, name in enumerate(ID_COLUMNS, 1)
    )
    return F.expr(f"CASE {cases} END AS priority")


def id_type_for_priority(priority_col: str) -> Column:
    """Return the name of the id column with the given priority."""
    return F.expr(f"get(array{ID_COLUMNS}, {priority_col} - 1) AS id_type")


def id_type_priority(id_type_col: str) -> Column:
    """Return the priority of an id type. Unknown types rank last."""
    return F.expr(
        f"coalesce(nullif(array_position(array{ID_COLUMNS}, {id_type_col}), 0), {len(ID_COLUMNS) + 1})"
    )


def id_count(columns: tuple[str, ...] = ID_COLUMNS) -> Column:
    """Count the row's non-blank id columns."""
    return F.expr(" + ".join(f"if({is_not_blank_sql(name)}, 1, 0)" for name in columns))


def id_values(typed: bool = False, distinct: bool = True) -> Column:
    """Return the row's non-blank id values in priority order, formatted as ``type:value`` if ``typed`` is set."""
    value_exprs = {
        name: f"concat('{name}:', {name})" if typed else name for name in ID_COLUMNS
    }
    elements_sql = ", ".join(
        f"if({is_not_blank_sql(name)}, {expr}, '')"
        for name, expr in value_exprs.items()
    )
    non_blank_ids = f"array_remove(array({elements_sql}), '')"
    return F.expr(f"array_distinct({non_blank_ids})" if distinct else non_blank_ids)


def strip_id_type_sql(typed_id: str) -> str:
    """Build SQL that extracts the value from a ``type:value`` id."""
    return f"substring({typed_id}, instr({typed_id}, ':') + 1)"


def profile_id_values() -> Column:
    """Return a stored profile's distinct non-blank id values: the main id first, then the rest in stored order."""
    values = "array_prepend(coalesce(ids.id_value, array()), main_id)"
    return F.expr(
        f"array_distinct(filter({values}, value -> {is_not_blank_sql('value')}))"
    )

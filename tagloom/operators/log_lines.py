"""Parse the collectors' raw JSON lines into typed log rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tagloom.functions.json_text import STRICT_JSON_OPTIONS, parse_json_fields
from tagloom.operators.ordering import top_n_per_group
from tagloom.operators.skew import repartition_for_parallelism
from tagloom.sources.schemas import LOG

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"


def _cast_field_sql(name: str, column_type: str) -> str:
    """Return SQL that reads a field as its column type, yielding null for nulls and invalid numbers or timestamps."""
    if column_type == "timestamp_ntz":
        return f"if(typed.{name} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(typed.{name} AS timestamp_ntz), NULL) AS {name}"
    return f"typed.{name}"


def _type_mismatch_sql(name: str, column_type: str) -> str:
    """Return a SQL predicate that is true when the field's value doesn't match its column type."""
    if column_type == "string":
        return f"{name} IS NOT NULL AND schema_of_variant(fields.{name}) != 'STRING'"
    return f"{name} IS NULL AND fields.{name} IS NOT NULL AND NOT is_variant_null(fields.{name})"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the log columns and a rejection ``reason``, which is null for accepted lines.

    Unknown fields are ignored. A value's JSON type must match its column: ``"12"`` is not a number and
    ``12`` is not a string. Only rejected lines keep their ``payload``.

    Each line is parsed twice, once for its JSON types and once for its values. This is faster than
    casting each field from a variant.
    """
    column_types = {
        column.name: column.dataType.simpleString() for column in LOG.schema
    }
    json_schema = ", ".join(
        f"{name} {dtype.replace('timestamp_ntz', 'string')}"
        for name, dtype in column_types.items()
    )
    rejection_rules = {
        "no_payload": "payload IS NULL",
        "not_a_json_object": "fields IS NULL",
        **{
            f"bad_value:{name}": _type_mismatch_sql(name, dtype)
            for name, dtype in column_types.items()
        },
        **{
            f"missing:{column.name}": f"{column.name} IS NULL"
            for column in LOG.schema
            if not column.nullable
        },
    }
    # A single CASE with all these branches would generate a method too large for the JIT.
    checks_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in rejection_rules.items()
    )
    reason_sql = f"get(array_compact(array({checks_sql})), 0)"
    parsed_columns = {
        "fields": parse_json_fields("payload", dict.fromkeys(column_types, "variant")),
        "typed": expr(f"from_json(payload, '{json_schema}', {STRICT_JSON_OPTIONS})"),
    }
    return (
        repartition_for_parallelism(lines, "line_id")
        .withColumns(parsed_columns)
        .selectExpr(
            "*", *(_cast_field_sql(name, dtype) for name, dtype in column_types.items())
        )
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            "line_id",
            "source_file",
            "reason",
            "if(reason IS NULL, NULL, payload) AS payload",
            *column_types,
        )
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "source_file", "payload", "reason"
    )


def deduplicate_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by ``log_id``, keeping the most recently ingested one."""
    accepted = parsed.filter("reason IS NULL").drop("reason", "payload")
    return top_n_per_group(accepted, ["log_id"], [desc("line_id")], 1, "_rank").drop(
        "_rank"
    )

"""Strict parsing of JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, transform, when, xxhash64

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_fields(json_col: str, field_types: Mapping[str, str]) -> Column:
    """Parse the given fields into a struct, or return null unless the input is exactly one JSON object.

    Fields that don't match their declared type are null. The ``variant`` type preserves a value's JSON type,
    so callers can distinguish ``"12"`` from ``12``. Spark's parser stops after the first value and ignores
    trailing content. To detect it, the input is wrapped in an array ending with the input's checksum, which
    is the second element only if there is no trailing content.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    wrapped = (
        f"""concat('[', {json_col}, ',{{"_checksum":', xxhash64({json_col}), '}}]')"""
    )
    parsed = expr(
        f"from_json({wrapped}, 'array<struct<{fields_ddl}, _checksum: variant>>', {STRICT_JSON_OPTIONS})"
    )

    def extract_single_object(values: Column) -> Column:
        return when(
            get(values, 1)["_checksum"].try_cast("bigint") == xxhash64(json_col),
            get(values, 0),
        )

    # Transform a one-element array so the JSON is parsed once even though the result is referenced twice.
    return transform(array(parsed), extract_single_object)[0]

"""Table specs and validation: columns, types, nullability and unique keys."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Declared columns are missing or have the wrong type."""


class ConstraintViolation(ValueError):
    """Rows violate a unique key or ``NOT NULL`` constraint."""


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage layout of a table.

    ``columns`` is DDL and may mark columns ``NOT NULL``; ``key`` must be unique. If ``verified`` is set,
    both constraints are checked on every write, at the cost of an extra shuffle of the keys. Disable it
    for large tables produced directly by a ``groupBy`` on the key. Each file is sorted by ``sort_by``,
    so that selective filters can skip most of its data.
    """

    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    verified: bool = True
    sort_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def null_key(self) -> str:
        """SQL predicate matching rows with a null in a non-nullable key column."""
        return (
            " OR ".join(
                f"`{name}` IS NULL"
                for name in self.key
                if not self.schema[name].nullable
            )
            or "false"
        )

    def plus(self, columns: str, **overrides) -> "TableSpec":
        """Return a copy of this spec with additional columns and optional field overrides."""
        return replace(self, columns=f"{self.columns}, {columns}", **overrides)

    def empty(self, spark: SparkSession) -> DataFrame:
        return create_empty_df(spark, self.schema)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order. Raises ``SchemaMismatch`` listing all missing or mistyped columns."""
        actual_types = dict(rows.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))
        return (
            rows
            if rows.columns == self.names
            else rows.selectExpr(*(f"`{name}`" for name in self.names))
        )

    def verify(self, rows: DataFrame) -> None:
        """Raise ``ConstraintViolation``, with examples, on duplicate keys or nulls in ``NOT NULL`` columns."""
        required_cols = [field.name for field in self.schema if not field.nullable]
        if not required_cols and not self.key:
            return
        any_null = " OR ".join(f"`{name}` IS NULL" for name in required_cols) or "false"
        sample_violations = (
            rows.groupBy(*self.key)
            .agg(
                expr("count(*) AS _rows"),
                expr(f"count_if({any_null}) AS _rows_with_null"),
            )
            .filter(
                "_rows_with_null > 0 OR _rows > 1"
                if self.key
                else "_rows_with_null > 0"
            )
            .take(5)
        )
        if sample_violations:
            raise ConstraintViolation(
                f"{list(self.key)} must be unique and {required_cols} not null; "
                f"see {[row.asDict() for row in sample_violations]}"
            )

    def key_violations(self, rows: DataFrame, **trace_cols: str | Column) -> DataFrame:
        """Return one row per invalid key, with its ``violation`` type and ``row_count``.

        The type is ``null_key``, ``repeated_key`` (duplicates that match in all declared columns) or
        ``conflicting_key``. Each keyword argument adds the minimum of a column, to help trace the source rows.
        """
        self.conform(rows)
        distinct_df = rows.groupBy(*self.names).agg(
            expr("count(*) AS row_count"),
            *(F.min(column).alias(name) for name, column in trace_cols.items()),
        )
        violation_sql = f"""
            CASE WHEN {self.null_key} THEN 'null_key'
                 WHEN count(*) > 1 THEN 'conflicting_key'
                 WHEN sum(row_count) > 1 THEN 'repeated_key' END AS violation"""
        return (
            distinct_df.groupBy(*self.key)
            .agg(
                expr(violation_sql),
                expr("sum(row_count) AS row_count"),
                *(F.min(name).alias(name) for name in trace_cols),
            )
            .filter("violation IS NOT NULL")
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")

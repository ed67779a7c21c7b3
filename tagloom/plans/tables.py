"""Table inspection and maintenance jobs."""

from pyspark.sql import SparkSession

from tagloom.plans.job import job
from tagloom.sources.tables import Table, require_table


@job
def show_table(spark: SparkSession, table: str, rows: int = 20) -> None:
    """Print a table's schema and first rows."""
    df = require_table(spark, table)
    df.printSchema()
    df.show(rows)


@job
def list_table_folders(spark: SparkSession, table: str) -> dict:
    """List the folders that a published table reads from, and the earlier ones that may be removed."""
    require_table(spark, table)
    published = Table(spark, table)
    return {"in_use": published.folders(), "unused": published.unused_folders()}

"""Settings that select execution strategies. They never affect results."""

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tagloom.rowsPerTask"
BROADCAST_BYTES = "spark.tagloom.broadcastBytes"

# Spark configuration for sessions created by the CLI.
SESSION_DEFAULTS = {
    # A job runs many short queries, whose generated classes overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session(job_name: str, enable_ui: bool = False) -> SparkSession:
    """Return the active session, or create one for a job run from the CLI."""
    builder = SparkSession.builder.appName(f"tagloom {job_name}").config(
        map=SESSION_DEFAULTS
    )
    return (
        SparkSession.getActiveSession()
        or builder.config("spark.ui.enabled", enable_ui).getOrCreate()
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return how many rows of a single join key, or graph members, one task should process."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast table in bytes, or -1 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(16 * 1024 * 1024)))


def get_table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, otherwise zstd. Spark's default can't compress hexadecimal IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")

"""Helpers for writing streams to tables with exactly-once semantics.

Late and duplicate rows must be handled however late they arrive, which rules out watermarks. State that fits a
built-in aggregate lives in Spark's state store. Other state lives in tables sorted by key: a micro-batch reads
only the rows it affects and writes only its changes. Each write is versioned by micro-batch id, so a batch that
is retried after a restart overwrites its first attempt.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.clock import is_in_dates
from tagloom.operators.skew import lookup_join
from tagloom.operators.time_ranges import collect_distinct_dates
from tagloom.sources.files import HadoopFileSystem
from tagloom.sources.scratch import materialize, scratch_scope
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import MissingTable, Table, sibling_location

FILES_PER_BATCH = 1000

_SEEN_LOG_IDS = TableSpec(
    "log_id bigint, received_date date",
    partition_by=("received_date",),
    sort_by=("log_id",),
)

# Maximum number of keys to push down as a scan filter. With more, most pages of a file would be read anyway.
_MAX_PUSHDOWN_KEYS = 200


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream that writes to ``target``."""

    rows: DataFrame
    number: int
    target: str

    def table(self, spec: TableSpec, suffix: str | None = None) -> Table:
        """Return the target table, or its sibling <target>_<suffix>, as it was before this batch."""
        location = sibling_location(self.target, suffix) if suffix else self.target
        return Table(self.rows.sparkSession, location, spec, step=self.number)


def read_stream(
    spark: SparkSession, location: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the schema of ``spec``."""
    fs = HadoopFileSystem(spark, location)
    if not fs.exists(location):
        raise MissingTable(location)
    if Table(spark, location).managed:
        raise ValueError(
            f"{location} is a published table, whose files repeat rows; stream the folder that feeds it"
        )
    if fs.is_file(location):
        # The file source requires a directory or a glob, so convert the file name to a glob pattern.
        directory, separator, filename = location.rpartition("/")
        location = f"{directory}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(spec.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


def build_stream_writer(
    stream: DataFrame, target: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler`` and checkpoints to <target>_checkpoint.

    Columns that ``handler`` doesn't use are not pruned from a micro-batch, so select the required ones beforehand.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(rows.sparkSession):
            handler(MicroBatch(rows, batch_id, target))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", sibling_location(target, "checkpoint")
    )
    return writer.foreachBatch(process_batch)


def run(*writers: DataStreamWriter, poll_seconds: int | None) -> None:
    """Process all available files and return, or keep polling for new files if ``poll_seconds`` is set."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    active_queries = []
    try:
        active_queries.extend(writer.trigger(**trigger).start() for writer in writers)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(5)
            ]
    finally:
        for query in active_queries:
            query.stop()


def filter_by_batch_keys(
    state_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``state_df`` whose key occurs in ``batch_df``, which should also be materialized.

    Small key sets are pushed down to the scan, enabling page skipping on a sorted table. Larger ones are
    broadcast if they fit. Either way, the state is filtered before any shuffle.
    """
    keys = batch_df.select(key).dropna().distinct()
    if len(collected_keys := keys.take(_MAX_PUSHDOWN_KEYS + 1)) > _MAX_PUSHDOWN_KEYS:
        return lookup_join(state_df, keys, key, "left_semi")
    # Use OR-ed equality predicates, as Parquet only checks a long IN list by its min and max values.
    return state_df.filter(
        reduce(or_, (col(key) == value for (value,) in collected_keys), lit(False))
    )


def deduplicate_batch(rows: DataFrame, batch: MicroBatch) -> DataFrame:
    """Deduplicate log rows within the batch and against earlier batches, returning a materialized result.

    <target>_delivered tracks the log ids seen so far. Duplicates share the same ``received_at``, so only
    this batch's date partitions are scanned, however long the stream has been running.
    """
    seen_ids_table = batch.table(_SEEN_LOG_IDS, "delivered")
    new_rows = materialize(
        rows.selectExpr("*", "date(received_at) AS received_date").distinct()
    )
    if seen_ids_table.exists:
        seen_ids = seen_ids_table.read().filter(
            is_in_dates(
                "received_date", collect_distinct_dates(new_rows, "received_date")
            )
        )
        new_rows = materialize(
            new_rows.join(
                filter_by_batch_keys(seen_ids, new_rows, "log_id"),
                "log_id",
                "left_anti",
            )
        )
    seen_ids_table.append(
        new_rows.select("log_id", "received_date").hint("rebalance", "received_date")
    )
    return new_rows.drop("received_date")

"""Versioned Parquet tables with atomic commits.

Writing Parquet in place leaves a partially written table if a job fails, and can't overwrite a
table that the same job reads. Instead, every write goes to a new folder and is committed by
creating a small manifest that lists the folders that make up the table::

    <location>/table_version=0000000002-1f3a9c0e/report_date=2025-03-17/part-*.parquet
    <location>/_published/0000000002.json

Published files are never modified or deleted; ``unused_folders`` lists those that are safe to remove.
A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tagloom.settings import get_table_codec
from tagloom.sources.files import HadoopFileSystem
from tagloom.sources.spec import TableSpec, create_empty_df

# Compact after this many consecutive small writes, so that streams don't accumulate folders.
WRITES_PER_COMPACTION = 8

_VERSION = "table_version"
_UNPARTITIONED = ""
_CATALOG_PREFIX = "table:"


class MissingTable(FileNotFoundError):
    """A required table doesn't exist."""


@dataclass
class _Manifest:
    """A table snapshot. ``partitions`` maps each partition to its versions (oldest first) and compaction levels."""

    number: int = 0
    schema: dict | None = None
    partitions: dict[str, dict[str, int]] = field(default_factory=dict)
    upsert_key: list[str] = field(default_factory=list)
    step: int | str | None = None
    notes: dict = field(default_factory=dict)


class Table:
    """A published table at a location. Writing needs a ``spec``; reading doesn't.

    ``step`` names the unit of work that is about to write, such as a run date or the number of a
    micro-batch. The table then shows, and builds on, its rows from before that step, so repeating
    a step never applies it twice. ``done`` tells whether the step has been published already.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec | None = None,
        step: int | str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.spec = spec
        self.step = step
        self._files = HadoopFileSystem(spark, location)
        self.managed = self._files.exists(self._manifest_folder)
        self._last_number = self._count_manifests() if self.managed else 0
        self._manifest = self._load(self._last_number)
        last_step = self._manifest.step
        if step is not None and type(last_step) is type(step) and last_step > step:
            raise ValueError(
                f"{self.location} has moved on to {last_step}, so {step} can't be applied to it"
            )
        self.done = step is not None and last_step == step
        while self.done and self._manifest.step == step:
            self._manifest = self._load(self._manifest.number - 1)

    @property
    def exists(self) -> bool:
        return self._manifest.schema is not None

    @property
    def last_step(self) -> int | str | None:
        """The step that published this snapshot."""
        return self._manifest.step

    @property
    def notes(self) -> dict:
        """Commit metadata that the writer stored with this snapshot."""
        return self._manifest.notes

    def partition_values(self) -> set[str]:
        """Return the published values of the first partition column, including empty partitions."""
        return {name.partition("=")[2] for name in self._manifest.partitions}

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with the spec's schema if nothing is published yet."""
        return (
            self._read(self._manifest) if self.exists else self.spec.empty(self.spark)
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the entire table with the given rows."""
        self._publish(rows, {}, notes=notes)

    def replace_partitions(self, rows: DataFrame, values: Iterable, **notes) -> None:
        """Truncate the partitions with the given values and append the rows in a single commit."""
        truncated = {f"{self.spec.partition_by[0]}={value}": {} for value in values}
        self._publish(
            rows,
            self._manifest.partitions | truncated,
            self._manifest.upsert_key,
            notes=notes,
        )
        self._merge_small_writes()

    def append(self, rows: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self.replace_partitions(rows, ())

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by key using merge-on-read. Only the given rows are written."""
        self._publish(rows, self._manifest.partitions, self.spec.key)
        self._merge_small_writes()

    def folders(self) -> list[str]:
        """List the version folders referenced by this snapshot."""
        versions = {
            version
            for versions in self._manifest.partitions.values()
            for version in versions
        }
        return sorted(f"{self.location}/{version}" for version in versions)

    def unused_folders(self) -> list[str]:
        """List version folders not needed by this snapshot, a rerun of its last step or an in-progress write."""
        if not self.managed:
            return []
        referenced = {
            *self.folders(),
            *Table(self.spark, self.location, step=self.last_step).folders(),
        }
        next_version = f"{_VERSION}={self._last_number + 1:010d}"
        versions = (
            name
            for name in self._files.names(self.location)
            if f"{_VERSION}=" < name < next_version
        )
        return sorted(
            {f"{self.location}/{version}" for version in versions} - referenced
        )

    @property
    def _manifest_folder(self) -> str:
        return f"{self.location}/_published"

    def _manifest_file(self, number: int) -> str:
        return f"{self._manifest_folder}/{number:010d}.json"

    def _count_manifests(self) -> int:
        """Count manifests by exponential search. They are numbered from 1 without gaps, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._manifest_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self, number: int) -> _Manifest:
        if number == 0:
            return _Manifest()
        return _Manifest(
            **json.loads(self._files.read_text(self._manifest_file(number)))
        )

    def _read(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        folders = [
            f"{self.location}/{version}/{partition}"
            for partition, versions in manifest.partitions.items()
            for version in versions
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        columns = [f"`{name}`" for name in schema.fieldNames()]
        reader = self.spark.read.schema(schema.add(_VERSION, "string")).option(
            "basePath", self.location
        )
        df = reader.parquet(*folders)
        key_cols = manifest.upsert_key
        if key_cols and any(
            len(versions) > 1 for versions in manifest.partitions.values()
        ):
            values = struct(*(name for name in df.columns if name not in key_cols))
            df = (
                df.groupBy(*key_cols)
                .agg(max_by(values, _VERSION).alias("_last"))
                .select(*key_cols, "_last.*")
            )
        return df.selectExpr(*columns)

    def _publish(
        self,
        rows: DataFrame,
        retained: dict[str, dict[str, int]],
        upsert_key: Iterable[str] = (),
        compaction_levels: dict[str, int] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Write and validate a new version, then commit a manifest listing it and the ``retained`` versions."""
        rows = self.spec.conform(rows)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(
                *self.spec.partition_by, *self.spec.sort_by
            )
        self._claim_location()
        number = self._last_number + 1
        version = f"{_VERSION}={number:010d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.location}/{version}"
        rows.write.partitionBy(*self.spec.partition_by).parquet(
            folder, compression=get_table_codec(self.spark)
        )

        partition_names = [_UNPARTITIONED]
        if self.spec.partition_by:
            partition_names = [
                name for name in self._files.names(folder) if "=" in name
            ]
        written = {
            name: {version: (compaction_levels or {}).get(name, 0)}
            for name in partition_names
        }
        schema = self.spec.schema.jsonValue()
        if self.spec.verified and not compaction_levels:
            self.spec.verify(self._read(_Manifest(schema=schema, partitions=written)))

        partitions = {
            name: retained.get(name, {}) | written.get(name, {})
            for name in sorted({*retained, *written})
        }
        manifest = _Manifest(
            number, schema, partitions, list(upsert_key), self.step, notes or {}
        )
        self._files.create_text(
            self._manifest_file(number), json.dumps(asdict(manifest))
        )
        self._manifest, self._last_number = manifest, number

    def _claim_location(self) -> None:
        if self.managed or self._files.exists(self._manifest_folder):
            return
        if self._files.has_content(self.location):
            raise FileExistsError(
                f"{self.location} holds other files; publish to a location of its own"
            )
        self._files.make_folder(self._manifest_folder)
        self.managed = True

    def _merge_small_writes(self) -> None:
        """Compact the latest versions of a partition once enough of them share a compaction level.

        Tiered compaction rewrites each row only a logarithmic number of times, however long a stream runs.
        """
        current = self._manifest
        retained = dict(current.partitions)
        to_compact = {}
        levels = {}
        for name, versions in current.partitions.items():
            entries = list(versions.items())
            older = dict(entries[:-WRITES_PER_COMPACTION])
            latest = dict(entries[-WRITES_PER_COMPACTION:])
            if len(latest) == WRITES_PER_COMPACTION and len(set(latest.values())) == 1:
                retained[name], to_compact[name], levels[name] = (
                    older,
                    latest,
                    max(latest.values()) + 1,
                )
        if to_compact:
            df = self._read(
                _Manifest(
                    schema=current.schema,
                    partitions=to_compact,
                    upsert_key=current.upsert_key,
                )
            )
            df = df.hint("rebalance", *self.spec.partition_by)
            self._publish(df, retained, current.upsert_key, levels, current.notes)
            self._merge_small_writes()


def publish(rows: DataFrame, location: str, *partition_by: str, **notes) -> DataFrame:
    """Overwrite a table without enforcing constraints, and return the rows read back from storage."""
    spec = TableSpec(rows.schema.toNullable().toDDL(), partition_by=partition_by)
    table = Table(rows.sparkSession, location, spec)
    table.replace(rows, **notes)
    return table.read()


def read_table(
    spark: SparkSession, location: str, spec: TableSpec | None = None
) -> DataFrame | None:
    """Read the table at a location, or return ``None`` if it doesn't exist.

    A location is the path of a published table or of plain Parquet files, or ``table:NAME`` for a table
    or view in the session's catalog. With a ``spec``, only its columns are returned, and an incompatible
    schema raises ``SchemaMismatch``.
    """
    if location.startswith(_CATALOG_PREFIX):
        name = location.removeprefix(_CATALOG_PREFIX)
        df = spark.table(name) if spark.catalog.tableExists(name) else None
    elif (table := Table(spark, location)).managed:
        df = table.read() if table.exists else None
    else:
        df = (
            spark.read.parquet(location)
            if HadoopFileSystem(spark, location).has_content(location)
            else None
        )
    return spec.conform(df) if spec and df is not None else df


def require_table(
    spark: SparkSession, location: str, spec: TableSpec | None = None
) -> DataFrame:
    """Like ``read_table``, but raises ``MissingTable`` if the table doesn't exist."""
    df = read_table(spark, location, spec)
    if df is None:
        raise MissingTable(location)
    return df


def resolve_table_location(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve a table's location within a folder: ``name.parquet`` if it exists, otherwise ``name``.

    A folder of the form ``table:DATABASE`` refers to a database in the session's catalog.
    """
    if folder.startswith(_CATALOG_PREFIX):
        return f"{folder}.{name}"
    location = f"{folder.rstrip('/')}/{name}"
    return (
        f"{location}.parquet"
        if HadoopFileSystem(spark, folder).exists(f"{location}.parquet")
        else location
    )


def sibling_location(location: str, suffix: str) -> str:
    """Return the location of a sibling table, such as ``<location>_rejected``."""
    return f"{location.rstrip('/')}_{suffix}"

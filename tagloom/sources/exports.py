"""Folders of plain Parquet files for other systems, which know nothing of published tables and their versions."""

import uuid

from pyspark.sql import DataFrame

from tagloom.settings import get_table_codec
from tagloom.sources.files import HadoopFileSystem
from tagloom.sources.tables import sibling_location

_EXPORT_MARKER = "_TAGLOOM_EXPORT"


def export(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the folder at ``path`` so that any Parquet reader sees only the given rows.

    Data is written to a sibling staging folder and then moved into place, so an interrupted write leaves
    the previous export intact. The previous export is archived in ``<path>_replaced`` rather than deleted.
    Raises ``FileExistsError`` if the folder is non-empty and isn't an export.
    The rows aren't shuffled: each task writes one file to every output partition that it has rows for.
    """
    fs = HadoopFileSystem(rows.sparkSession, path)
    export_id = uuid.uuid4().hex
    path = path.rstrip("/")
    if fs.has_content(path) and not fs.exists(f"{path}/{_EXPORT_MARKER}"):
        raise FileExistsError(
            f"{path} holds other files; export to a folder of its own"
        )
    staging_path = f"{sibling_location(path, 'drafts')}/{export_id}"
    rows.write.partitionBy(*partition_by).parquet(
        staging_path, compression=get_table_codec(rows.sparkSession)
    )
    fs.create_text(f"{staging_path}/{_EXPORT_MARKER}", "")
    if fs.exists(path):
        fs.move(path, f"{sibling_location(path, 'replaced')}/{export_id}")
    fs.move(staging_path, path)

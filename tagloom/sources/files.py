"""Basic file operations for any file system that Spark can access."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def has_content(self, path: str) -> bool:
        """Return whether the path is a file or a non-empty folder."""
        return self.exists(path) and len(self._system.listStatus(self._path(path))) > 0

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Rename a folder. The destination must not exist."""
        self._system.mkdirs(self._path(destination).getParent())
        if self.exists(destination) or not self._system.rename(
            self._path(source), self._path(destination)
        ):
            raise OSError(f"{source} couldn't be moved to {destination}")

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/tagloom-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        folder = self._new_folder(parent)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


def iter_file_sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield the size in bytes of each file from ``DataFrame.inputFiles``. The URIs may span file systems."""
    fs_by_folder: dict[str, HadoopFileSystem] = {}
    for path in map(unquote, uris):
        folder = path.rpartition("/")[0]
        if folder not in fs_by_folder:
            fs_by_folder[folder] = HadoopFileSystem(spark, folder)
        yield fs_by_folder[folder].size(path)

"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Matches a top-level field in a Parquet schema string: repetition, type, name, optional logical type and field ID.
_PARQUET_COLUMN_PATTERN = re.compile(
    r"^  \w+ \S+ (.+?)(?: \([A-Z].*\))?(?: = \d+)?(?:;| \{)$", re.MULTILINE
)


@dataclass(frozen=True)
class FileEntry:
    """A file or directory."""

    name: str
    path: str
    is_folder: bool


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a location, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for a path."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List entries sorted by name, skipping hidden ones as Spark does. Return ``[]`` for a missing directory."""
        if not self.exists(directory):
            return []
        visible_entries = []
        for status in self._system.listStatus(self._path(directory)):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.startswith(("_", ".")):
                visible_entries.append(FileEntry(name, path, status.isDirectory()))
        return sorted(visible_entries, key=lambda entry: entry.name)

    def read(self, path: str, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or the first ``max_bytes`` bytes of a large one."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def parquet_columns(self, uri: str) -> list[str]:
        """Read the top-level column names from a Parquet footer. ``uri`` is percent-encoded, as Spark lists it."""
        parquet = self._jvm.org.apache.parquet
        metadata_filter = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        path = self._path(self._jvm.java.net.URI(uri))
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._settings, path, metadata_filter
        )
        return _PARQUET_COLUMN_PATTERN.findall(
            footer.getFileMetaData().getSchema().toString()
        )

    def create(self, path: str, content: bytes) -> None:
        """Create a new small file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by the caller."""
        self._system.delete(self._path(directory), True)

"""Helpers for tasks to read and write custom file formats on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from pledgelens.errors import InvalidInput


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory, which must be new or empty, and return its qualified path on the session's filesystem."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise InvalidInput(f"{folder} is not empty")
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def part_file_name(suffix: str) -> str:
    """Return the current task's file name, which is stable across attempts and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``name`` on success.

    A failed task leaves at most a temporary file, and a retried task overwrites its own output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_input_file(location: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, pyarrow.fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, with the ``s3a`` scheme for S3) to an Arrow filesystem and path."""
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

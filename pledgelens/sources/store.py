"""Versioned table storage with atomic multi-table commits.

Plain files do not support multi-table transactions, so every write goes to a new directory and a version
becomes visible only when its manifest, a single small file, is created::

    <root>/data/<table>-<random>/      immutable once written
    <root>/published/00000007.json     readers use the highest version
    <root>/built/00000009.json         every completed run, published or not

A failed or rejected run does not affect readers, and no cleanup is needed before a restart.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgelens.errors import MissingInput
from pledgelens.session import run_concurrently
from pledgelens.sources.files import HadoopFileSystem

PUBLISHED = "published"
BUILT = "built"
DEFAULT_PART = "whole"

# Every version retains its own files, so use stronger compression than Spark's default.
_CODEC = "zstd"


@dataclass
class Version:
    """A single version of a store. Each table consists of named parts that can be replaced independently."""

    store: "Store"
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given parts."""
        schema = self.schema(name)
        paths = [
            self.path(name, part)
            for part in (self.parts(name) if parts is None else parts)
        ]
        reader = self.store.spark.read.schema(schema)
        if self.tables[name]["partitioned"] and paths:
            return reduce(DataFrame.union, map(reader.parquet, paths)).selectExpr(
                *schema.names
            )
        return reader.parquet(*paths)

    def write(
        self,
        name: str,
        rows: DataFrame,
        part: str = DEFAULT_PART,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Add or replace one part of a table. The write is not visible to readers until it is committed."""
        path = self.reserve(name, rows.schema, part, bool(partition_by))
        rows.write.parquet(path, partitionBy=list(partition_by), compression=_CODEC)

    def write_all(
        self, tables: Mapping[str, DataFrame], **partition_by: Sequence[str]
    ) -> None:
        """Write independent tables concurrently. ``partition_by`` optionally maps table names to partition columns."""
        write_actions = [
            partial(self.write, name, df, DEFAULT_PART, partition_by.get(name, ()))
            for name, df in tables.items()
        ]
        run_concurrently(self.store.spark, write_actions)

    def write_divided(
        self, rows: DataFrame, table_name_col: str, part_by_table: Mapping[str, str]
    ) -> None:
        """Write one part for each of several tables in a single pass, routing rows by ``table_name_col``."""
        relative_dir = f"data/{'-'.join(part_by_table)}-{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.store.root}/{relative_dir}",
            partitionBy=table_name_col,
            compression=_CODEC,
        )
        written_partitions = {
            entry.name
            for entry in self.store.files.entries(f"{self.store.root}/{relative_dir}")
        }
        schema = rows.drop(table_name_col).schema
        for name, part in part_by_table.items():
            part_paths = self._declare(name, schema, partitioned=False)
            part_paths.pop(part, None)
            if f"{table_name_col}={name}" in written_partitions:
                part_paths[part] = f"{relative_dir}/{table_name_col}={name}"

    def reserve(
        self,
        name: str,
        schema: StructType,
        part: str = DEFAULT_PART,
        partitioned: bool = False,
    ) -> str:
        """Allocate and return a new path for a part, so the caller can write it in any format."""
        self._declare(name, schema, partitioned)[
            part
        ] = f"data/{name}-{uuid.uuid4().hex}"
        return self.path(name, part)

    def schema(self, name: str) -> StructType:
        if name not in self.tables:
            raise MissingInput(
                f"{self.store.root} holds no table {name}; run {self.store.writer} first"
            )
        return StructType.fromJson(self.tables[name]["schema"])

    def parts(self, name: str) -> list[str]:
        return list(self.tables[name]["parts"]) if name in self.tables else []

    def path(self, name: str, part: str = DEFAULT_PART) -> str:
        return f"{self.store.root}/{self.tables[name]['parts'][part]}"

    def forget(self, name: str, parts: Iterable[str]) -> None:
        """Remove the given parts of a table from this version. Their files are retained for earlier versions."""
        for part in parts:
            del self.tables[name]["parts"][part]

    def successor(self) -> "Version":
        """Return a draft of the next version, initialised with this version's tables and notes."""
        return Version(
            self.store,
            self.number + 1,
            copy.deepcopy(self.tables),
            copy.deepcopy(self.notes),
        )

    def _declare(
        self, name: str, schema: StructType, partitioned: bool
    ) -> dict[str, str]:
        """Register a table's schema and partitioning, and return its mutable part-to-path mapping."""
        table_metadata = self.tables.setdefault(name, {"parts": {}})
        table_metadata.update(schema=schema.jsonValue(), partitioned=partitioned)
        return table_metadata["parts"]


class Store:
    """A directory of versioned tables. ``writer`` names the upstream job in missing-table error messages."""

    def __init__(
        self, spark: SparkSession, root: str, writer: str = "the job that writes it"
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writer = writer
        self.files = HadoopFileSystem(spark, root)
        self._last_seen: dict[str, int] = {}

    def latest(self, channel: str = PUBLISHED) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit.

        The version number is cached to avoid relisting manifests, since streaming jobs call this every micro-batch.
        """
        version_number = self._last_seen.get(channel)
        if not version_number:
            manifests = self.files.entries(f"{self.root}/{channel}")
            version_number = max(
                (int(entry.name.removesuffix(".json")) for entry in manifests),
                default=0,
            )
        while self.files.exists(self._manifest(channel, version_number + 1)):
            version_number += 1
        self._last_seen[channel] = version_number
        return (
            self.version(version_number, channel) if version_number else Version(self)
        )

    def version(self, version_number: int, channel: str = PUBLISHED) -> Version:
        """Load a committed version. Version numbers start at 1."""
        if not self.files.exists(self._manifest(channel, version_number)):
            raise MissingInput(
                f"{self.root} holds no {channel} version {version_number}"
            )
        return Version(
            self, **json.loads(self.files.read(self._manifest(channel, version_number)))
        )

    def draft(self) -> Version:
        """Return an empty draft version for a full rebuild."""
        return Version(self)

    def commit(self, version: Version, channel: str = PUBLISHED) -> None:
        """Make a version visible. A successor is rejected if another run has committed from the same base version."""
        version_number = version.number or self.latest(channel).number + 1
        manifest = {
            "number": version_number,
            "tables": version.tables,
            "notes": version.notes,
        }
        self.files.create(
            self._manifest(channel, version_number), json.dumps(manifest).encode()
        )

    def unused_folders(self) -> list[str]:
        """List data directories no current version references. The owner may delete them when no run or reader is active."""
        referenced_dirs = {
            part_path.split("/")[1]
            for channel in (PUBLISHED, BUILT)
            for table_metadata in self.latest(channel).tables.values()
            for part_path in table_metadata["parts"].values()
        }
        return [
            entry.path
            for entry in self.files.entries(f"{self.root}/data")
            if entry.name not in referenced_dirs
        ]

    def _manifest(self, channel: str, version_number: int) -> str:
        return f"{self.root}/{channel}/{version_number:08d}.json"

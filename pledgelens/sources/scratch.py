"""Materialise intermediate results so they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. If it is unset, only a local
session, where all tasks share a disk, falls back to a temporary directory.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pledgelens.errors import MissingInput
from pledgelens.sources.files import HadoopFileSystem


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def spooled(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame like ``checkpoint``, but as Parquet, so the planner has accurate size statistics.

    Iterative jobs need this: a checkpoint inherits its plan's size estimate, which grows without bound.
    """
    return Spool().write(rows)


class Spool:
    """Context manager that writes tables like ``spooled`` and deletes them on exit, so loops don't accumulate them."""

    def __init__(self):
        self._written: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._written:
            spark, path = self._written.pop()
            HadoopFileSystem(spark, path).remove(path)

    def write(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, "table")
        rows.write.parquet(path)
        self._written.append((spark, path))
        return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise MissingInput(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pledgelens-"))
    return configured_dir or sc.getCheckpointDir()

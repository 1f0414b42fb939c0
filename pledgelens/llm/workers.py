"""Utilities for running Python code on executors over size-bounded Arrow batches."""

import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

TARGET_BATCH_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = weakref.WeakSet()
_stage_cache = SimpleNamespace(stage=None, values={})


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors and set the Arrow batch byte limit if it is not already configured."""
    _distribute_package(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * TARGET_BATCH_BYTES)


def get_or_create_for_stage[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached on the worker until it runs a task from a different stage.

    Spark reuses Python workers, so a longer-lived cache would keep growing across the stages of a pipeline.
    Nothing is cached outside a task.
    """
    if TaskContext.get() is None:
        return factory(*args)
    key = (factory, *args)
    if key not in _stage_cache.values:
        _stage_cache.values[key] = factory(*args)
    return _stage_cache.values[key]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors first."""
    prepare_workers(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        _evict_stale_cache()
        return func(batches)

    return df.mapInArrow(apply, schema)


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, max_rows: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded text batches. Only the text column leaves the JVM."""
    prepare_workers(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        _evict_stale_cache()
        return pa.concat_arrays(
            [
                func(decode_strings(texts[row_slice]))
                for row_slice in _iter_batch_slices(texts, max_rows)
            ]
        )

    return arrow_udf(apply, return_type)


def split_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches to about ``TARGET_BATCH_BYTES`` of ``column`` each. An oversized value gets its own batch."""
    for batch in batches:
        for row_slice in _iter_batch_slices(batch.column(column), batch.num_rows):
            yield batch[row_slice]


def decode_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode("utf-8", "replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _distribute_package(sc: SparkContext) -> None:
    """Make this package importable on executors where it is not installed, including executors added later."""
    if sc in _prepared_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        zip_path = Path(
            SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        sc.addPyFile(str(zip_path))
    _prepared_contexts.add(sc)


def _evict_stale_cache() -> None:
    if (stage_id := TaskContext.get().stageId()) != _stage_cache.stage:
        _stage_cache.stage, _stage_cache.values = stage_id, {}
        pa.default_memory_pool().release_unused()


def _iter_batch_slices(texts: pa.Array, max_rows: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        stop_by_size = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + TARGET_BATCH_BYTES,
                side="right",
            )
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop

"""Sources, triggers and an exactly-once sink for the streaming jobs."""

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pledgelens.functions.sql import with_columns, is_one_of
from pledgelens.schemas import TABLE_SCHEMAS
from pledgelens.sources.parquet_files import stream_parquet
from pledgelens.sources.store import Store, Version

MAX_PARTS = 16

_BUCKETS = 1 << 16
_MAX_GAPS = 128
_MIN_GAP_WIDTH = 64
_ROWS_PER_PAGE = 1024


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return stream_parquet(
        spark.readStream.options(**options), folder, TABLE_SCHEMAS[table], table
    )


def start(writer: DataStreamWriter, root: str, every: str | None) -> StreamingQuery:
    """Start a query checkpointed under ``root``. Trigger at interval ``every`` if set, otherwise ``availableNow``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{root}/progress").start()


def make_batch_committer(
    store: Store, process_batch: Callable[[DataFrame, Version], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that runs ``process_batch`` on a draft and commits it with the batch id.

    Spark replays the last batch after a restart. An already committed batch is written to the ``noop`` sink,
    because a stateful query must consume the batch in order to save its state.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = store.latest()
        if batch_id <= latest_version.notes.get("batch_id", -1):
            batch_df.write.format("noop").mode("append").save()
            return
        draft = latest_version.successor()
        draft.notes["batch_id"] = batch_id
        process_batch(batch_df, draft)
        store.commit(draft)

    return commit_batch


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows to one per key, and must give the same result however they are pre-aggregated.
    Writes merge within a batch, and reads merge across batches. When a generation reaches ``MAX_PARTS`` parts,
    they are compacted into one part of the next generation, which keeps write amplification logarithmic.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, draft: Version, rows: DataFrame) -> DataFrame:
        """Upsert a batch and return its merged rows, read back from storage."""
        batch_id = draft.notes["batch_id"]
        for generation in count():
            parts = [
                part
                for part in draft.parts(self.name)
                if part.startswith(f"{generation}-")
            ]
            if len(parts) < MAX_PARTS:
                break
            self._write(
                draft,
                self.merge(draft.read(self.name, parts)),
                f"{generation + 1}-{batch_id}",
            )
            draft.forget(self.name, parts)
        self._write(draft, self.merge(rows), f"0-{batch_id}")
        return draft.read(self.name, [f"0-{batch_id}"])

    def read(self, version: Version) -> DataFrame:
        return self.merge(version.read(self.name))

    def _write(self, draft: Version, rows: DataFrame, part: str) -> None:
        draft.write(self.name, rows, part)


@dataclass(frozen=True)
class BucketedUpsertTable(UpsertTable):
    """An upsert table that supports key lookups without a full scan.

    ``key`` starts with the snapshot. Files are sorted by snapshot and key hash bucket and written in small pages, so
    a bucket filter lets Parquet skip nearly all pages. Page skipping becomes less effective as more keys are requested.
    """

    key: Sequence[str]

    def find(self, version: Version, keys_df: DataFrame) -> DataFrame:
        """Return the merged rows matching the keys in ``keys_df``, which is evaluated twice."""
        snapshots, buckets = keys_df.selectExpr(
            "collect_set(snapshot)", f"collect_set({self._bucket})"
        ).first()
        candidates = (
            version.read(self.name)
            .filter(is_one_of("snapshot", snapshots))
            .filter(_build_bucket_filter(buckets))
        )
        return self.merge(candidates.join(keys_df, list(self.key), "left_semi"))

    @property
    def _bucket(self) -> str:
        return f"pmod(hash({', '.join(self.key)}), {_BUCKETS})"

    def _write(self, draft: Version, rows: DataFrame, part: str) -> None:
        sorted_df = with_columns(rows, bucket=self._bucket).sortWithinPartitions(
            "snapshot", "bucket"
        )
        path = draft.reserve(self.name, sorted_df.schema, part)
        sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            path
        )


def _build_bucket_filter(buckets: list[int]) -> str:
    """Build a bounded-length predicate that keeps the given buckets and excludes the widest gaps between them."""
    gaps = [
        (upper - lower, lower, upper)
        for lower, upper in pairwise([-1, *sorted(buckets), _BUCKETS])
    ]
    widest_gaps = [
        gap for gap in heapq.nlargest(_MAX_GAPS, gaps) if gap[0] > _MIN_GAP_WIDTH
    ]
    return (
        " AND ".join(
            f"(bucket <= {lower} OR bucket >= {upper})"
            for _, lower, upper in widest_gaps
        )
        or "true"
    )

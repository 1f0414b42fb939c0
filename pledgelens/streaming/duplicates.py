"""Streaming detection of duplicate ids within a snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pledgelens.functions.sql import project, summarise
from pledgelens.schemas import ID_KEY
from pledgelens.sources.store import Store
from pledgelens.streaming.batches import UpsertTable, make_batch_committer, start
from pledgelens.validation.peers import HAS_ID

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# An id's aggregates never decrease, so the maximum is also the latest value.
_DUPLICATES = UpsertTable(
    "duplicates",
    lambda df: summarise(
        df,
        ID_KEY,
        row_count="max(row_count)",
        several_parcels="bool_or(several_parcels)",
    ),
)


def watch_duplicates(
    appraisals: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks duplicate ids. State per id is fixed at a row count and the min and max parcel id.

    There is no watermark, because duplicates count however late they arrive. State therefore grows with the number
    of ids, so unless the session configures a state store, it is set to RocksDB to keep state on disk and off-heap.
    """
    if store.spark.conf.get(_STATE_STORE_CONF, None) is None:
        store.spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    parcel_expr = "coalesce(concat('=', parcel_id), '')"
    id_stats = summarise(
        appraisals.filter(HAS_ID),
        ID_KEY,
        row_count="count(*)",
        low=f"min({parcel_expr})",
        high=f"max({parcel_expr})",
    )
    duplicates = project(
        id_stats.filter("row_count > 1"),
        *ID_KEY,
        "row_count",
        several_parcels="low != high",
    )
    sink = make_batch_committer(
        store, lambda batch_df, draft: _DUPLICATES.upsert(draft, batch_df)
    )
    return start(
        duplicates.writeStream.outputMode("update").foreachBatch(sink),
        store.root,
        trigger_interval,
    )


def read_duplicates(store: Store) -> DataFrame:
    """Return the duplicate ids seen so far, with their row counts and whether they span multiple parcels."""
    return _DUPLICATES.read(store.latest())

"""A register of each appraisal's latest state. Late rows from older snapshots never overwrite newer state."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pledgelens.functions.sql import only_if, project, summarise
from pledgelens.schemas import APPRAISAL_TYPES
from pledgelens.session import run_concurrently
from pledgelens.sources.store import Store, Version
from pledgelens.streaming.batches import UpsertTable, make_batch_committer, start
from pledgelens.validation.peers import HAS_ID
from pledgelens.validation.staging import cast_columns

_STATE_COLUMNS = ("parcel_id", "currency", "value_date", "total_value")


def _get_latest_records(entries: DataFrame) -> DataFrame:
    """Return the latest record per id. Duplicates in its latest snapshot are ambiguous, so their state is null."""
    per_snapshot = summarise(
        entries,
        ["appraisal_id", "last_snapshot"],
        first_snapshot="min(first_snapshot)",
        rows_in_last="sum(rows_in_last)",
        **{
            name: only_if("sum(rows_in_last) = 1", f"max({name})")
            for name in _STATE_COLUMNS
        },
    )
    latest_expr = f"max_by(struct(last_snapshot, rows_in_last, {', '.join(_STATE_COLUMNS)}), last_snapshot)"
    per_id = summarise(
        per_snapshot,
        ["appraisal_id"],
        first_snapshot="min(first_snapshot)",
        newest=latest_expr,
    )
    return per_id.selectExpr("appraisal_id", "first_snapshot", "newest.*")


_REGISTER = UpsertTable("register", _get_latest_records)
_QUARANTINE = UpsertTable("set_aside", lambda df: df)


def maintain_register(
    appraisals: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the register and quarantine rows without an id, in a single commit."""

    def process_batch(batch_df: DataFrame, draft: Version) -> None:
        typed_df = cast_columns(
            batch_df.filter(HAS_ID),
            {name: APPRAISAL_TYPES[name] for name in ("value_date", "total_value")},
        )
        entries = project(
            typed_df,
            "appraisal_id",
            *_STATE_COLUMNS,
            first_snapshot="snapshot",
            last_snapshot="snapshot",
            rows_in_last="1L",
        )
        write_quarantine = partial(
            _QUARANTINE.upsert, draft, batch_df.filter(f"NOT ({HAS_ID})")
        )
        run_concurrently(
            store.spark, [partial(_REGISTER.upsert, draft, entries), write_quarantine]
        )

    return start(
        appraisals.writeStream.foreachBatch(make_batch_committer(store, process_batch)),
        store.root,
        trigger_interval,
    )


def read_register(store: Store) -> DataFrame:
    """Return one row per id seen so far, including ids that have left the portfolio."""
    return _REGISTER.read(store.latest())


def read_quarantine(store: Store) -> DataFrame:
    """Return the rows quarantined for having no id."""
    return _QUARANTINE.read(store.latest())

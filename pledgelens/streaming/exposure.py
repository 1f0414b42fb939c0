"""Incrementally aggregate exposure by reliability level from the appraisal and loan streams.

A stream-stream join cannot do this: a duplicate id regrades the first row and retracts its balance, however late
it arrives. The job therefore maintains state tables, and each batch regrades only the existing rows it can
affect: those with a previously unique id that appears in the batch, and those at a point that gains a second parcel.
An id or point that is already shared cannot change again, so a placeholder value costs one state row per batch.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pledgelens.errors import InvalidInput
from pledgelens.functions.geo import rounded_point_key
from pledgelens.functions.numeric import cast_money, total
from pledgelens.functions.sql import with_columns, only_if, project, summarise
from pledgelens.operators.reshape import union_by_name
from pledgelens.schemas import ID_KEY
from pledgelens.session import run_concurrently
from pledgelens.sources.scratch import Spool
from pledgelens.sources.store import Store, Version
from pledgelens.streaming.batches import (
    BucketedUpsertTable,
    make_batch_committer,
    start,
)
from pledgelens.validation.peers import NON_NULL_PARCEL_ID, HAS_ID, HAS_POINT, POINT_KEY
from pledgelens.validation.validator import Validator, reliability_level_expr
from pledgelens.warehouse.loans import active_loans

_GROUP_KEY = ("snapshot", "currency", "level")
_GRADE_COLUMNS = ("point", "currency", "n_block", "n_review")
# Rows sharing this key get the same grade, so they are aggregated into one cell with a ``row_count``.
_CELL_KEY = (*ID_KEY, *_GRADE_COLUMNS)
_PARCEL_AGGREGATES = {"low": "min(low)", "high": "max(high)"}
_ID_AGGREGATES = {
    "id_rows": "sum(id_rows)",
    "owed": total("owed"),
    **{name: f"max({name})" for name in _GRADE_COLUMNS},
}

_IDS_TABLE = BucketedUpsertTable(
    "ids", lambda df: summarise(df, ID_KEY, **_ID_AGGREGATES), ID_KEY
)
_POINTS_TABLE = BucketedUpsertTable(
    "points", lambda df: summarise(df, POINT_KEY, **_PARCEL_AGGREGATES), POINT_KEY
)
_CELLS_BY_POINT_TABLE = BucketedUpsertTable(
    "residents",
    lambda df: summarise(df, _CELL_KEY, row_count="sum(row_count)"),
    POINT_KEY,
)


@dataclass(frozen=True)
class _ExposureState:
    """A set of cells with their id aggregates at a given time, plus point aggregates if the location rule is active."""

    cells: DataFrame
    ids: DataFrame
    points: DataFrame | None = None


def track_exposure(
    appraisals: DataFrame,
    loans: DataFrame,
    validator: Validator,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Update the stored totals after each batch of either stream. State tables and totals are committed atomically."""
    if any("parcels_at_point" not in rule.logic for rule in validator.peer_rules):
        raise InvalidInput(
            "the stream can compare rows only by their id and by their point"
        )
    point_expr = rounded_point_key(
        "latitude", "longitude", validator.portfolio.policy.point_digits
    )
    graded_appraisals = project(
        validator.judge_rows(appraisals),
        *ID_KEY,
        "currency",
        n_block="least(n_block, 1)",
        n_review="least(n_review, 1)",
        point=point_expr if validator.peer_rules else "string(NULL)",
        **dict.fromkeys(_PARCEL_AGGREGATES, NON_NULL_PARCEL_ID),
        row_count="1L",
    )
    loan_balances = project(
        active_loans(loans),
        *ID_KEY,
        row_count="0L",
        owed=only_if("balance > 0", "balance"),
    )

    def process_batch(batch_df: DataFrame, draft: Version) -> None:
        previous_version = store.latest()
        with Spool() as spool:
            batch_state = _upsert_batch(
                spool.write(batch_df), draft, bool(validator.peer_rules)
            )
            if previous_version.tables:
                totals = _updated(
                    previous_version.read("totals"),
                    _load_affected_state(batch_state, previous_version, spool),
                    batch_state,
                    validator,
                )
            else:
                totals = _compute_totals(batch_state, validator)
            draft.write("totals", totals)

    return start(
        union_by_name([graded_appraisals, loan_balances]).writeStream.foreachBatch(
            make_batch_committer(store, process_batch)
        ),
        store.root,
        every,
    )


def read_exposure(store: Store) -> DataFrame:
    """Return the latest row count, count of rows with a loan, and balance per snapshot, currency and level."""
    return store.latest().read("totals")


def _upsert_batch(
    entries: DataFrame, draft: Version, track_points: bool
) -> _ExposureState:
    """Upsert a batch into the state tables and return the state of that batch alone."""
    cells = entries.filter("row_count > 0").select(*_CELL_KEY, "row_count")
    upserts = [
        partial(
            _IDS_TABLE.upsert,
            draft,
            with_columns(entries.filter(HAS_ID), id_rows="row_count"),
        )
    ]
    if track_points:
        upserts += [
            partial(table.upsert, draft, entries.filter(HAS_POINT))
            for table in (_POINTS_TABLE, _CELLS_BY_POINT_TABLE)
        ]
    return _ExposureState(cells, *run_concurrently(entries.sparkSession, upserts)[:2])


def _load_affected_state(
    arrived: _ExposureState, earlier: Version, spool: Spool
) -> _ExposureState:
    """Load the previous state of the cells whose level or balance the batch can change."""
    ids = spool.write(_IDS_TABLE.find(earlier, arrived.ids))
    cells = project(ids.filter("id_rows = 1"), *_CELL_KEY, row_count="1L")
    if arrived.points is None:
        return _ExposureState(cells, ids)
    points = spool.write(
        _POINTS_TABLE.find(earlier, union_by_name([arrived.points, cells]))
    )
    candidate_points = union_by_name(
        [with_columns(points.filter("low = high"), was_single="true"), arrived.points]
    )
    newly_shared_points = summarise(
        candidate_points,
        POINT_KEY,
        turns="bool_or(was_single) AND min(low) != max(high)",
    ).filter("turns")
    point_cells = spool.write(_CELLS_BY_POINT_TABLE.find(earlier, newly_shared_points))
    additional_ids = _IDS_TABLE.find(earlier, point_cells)
    return _ExposureState(
        union_by_name([cells, point_cells]).distinct(),
        spool.write(union_by_name([ids, additional_ids]).distinct()),
        points,
    )


def _updated(
    totals: DataFrame,
    before: _ExposureState,
    arrived: _ExposureState,
    validator: Validator,
) -> DataFrame:
    """Retract the affected cells' previous contribution to the totals, then add it recomputed with the new batch."""
    after = _ExposureState(
        union_by_name([before.cells, arrived.cells]),
        _IDS_TABLE.merge(union_by_name([before.ids, arrived.ids])),
        (
            None
            if arrived.points is None
            else _POINTS_TABLE.merge(union_by_name([before.points, arrived.points]))
        ),
    )
    retractions = with_columns(
        _compute_totals(before, validator),
        row_count="-row_count",
        with_loan="-with_loan",
        balance="-balance",
    )
    updated_totals = summarise(
        union_by_name([totals, retractions, _compute_totals(after, validator)]),
        _GROUP_KEY,
        row_count="sum(row_count)",
        with_loan="sum(with_loan)",
        balance=cast_money(only_if("sum(with_loan) > 0", "sum(balance)")),
    )
    return updated_totals.filter("row_count > 0")


def _compute_totals(state: _ExposureState, validator: Validator) -> DataFrame:
    """Grade cells using the cross-row rules and aggregate them by snapshot, currency and level.

    Cells are pre-aggregated by id and grade to avoid hot keys in the join on id.
    """
    cells = state.cells
    if state.points is not None:
        parcel_counts = project(
            state.points, *POINT_KEY, parcels_at_point="if(low = high, 1, 2)"
        )
        cells = validator.judge(
            cells.join(parcel_counts, list(POINT_KEY), "left"), validator.peer_rules
        )
    cells = summarise(
        cells,
        [name for name in _CELL_KEY if name != "point"],
        row_count="sum(row_count)",
    )
    cells = cells.join(
        state.ids.select(*ID_KEY, "id_rows", "owed"), list(ID_KEY), "left"
    )
    return summarise(
        with_columns(
            validator.judge(cells, validator.id_rules),
            level=reliability_level_expr(),
            balance=only_if("id_rows = 1", "owed"),
        ),
        _GROUP_KEY,
        row_count="sum(row_count)",
        with_loan="count(balance)",
        balance=total("balance"),
    )

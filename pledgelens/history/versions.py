"""Slowly changing dimension (SCD Type 2) history of appraisals, loaded one snapshot at a time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelens.errors import InvalidInput
from pledgelens.functions.sql import literal, only_if, project
from pledgelens.functions.text import concat_matching_names
from pledgelens.operators.reshape import create_literal_df, union_by_name
from pledgelens.operators.skew import (
    ROUTING_KEY_COLUMN,
    get_hot_key_sizes,
    routing_key_expr,
    with_group_size,
)
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_FIELDS
from pledgelens.sources.store import DEFAULT_PART, Store
from pledgelens.validation.peers import HAS_ID

_TRACKED_FIELDS = tuple(name for name in APPRAISAL_FIELDS if name != "appraisal_id")
_VERSION_SCHEMA = {
    **dict.fromkeys(APPRAISAL_FIELDS, "STRING"),
    "version_no": "INT",
    **dict.fromkeys(["first_snapshot", "last_snapshot", "changed_fields"], "STRING"),
}


class VersionHistory:
    """Stores every version of every appraisal, with all its fields.

    One table holds the latest version of each id and is the only one a merge rewrites. Superseded versions and
    rows with a missing or duplicate id are appended to separate tables. A merge commits all three atomically.
    """

    def __init__(self, store: Store):
        self.store = store

    def merge(self, portfolio: Portfolio, snapshot: str) -> None:
        """Merge one snapshot. Already merged snapshots are a no-op; out-of-order ones raise ``InvalidInput``."""
        latest_version = self.store.latest()
        merged_snapshots = latest_version.notes.get("snapshots", [])
        if snapshot in merged_snapshots:
            return
        previous_snapshot = max(merged_snapshots, default=None)
        if previous_snapshot and snapshot < previous_snapshot:
            raise InvalidInput(
                f"cannot merge {snapshot} into a history that already reaches {previous_snapshot}"
            )

        snapshot_df = portfolio.only([snapshot]).appraisals
        hot_key_sizes = get_hot_key_sizes(snapshot_df, ["appraisal_id"], HAS_ID)
        counted_df = with_group_size(
            snapshot_df, hot_key_sizes, ["appraisal_id"], HAS_ID, "id_rows"
        )
        incoming_df = project(
            counted_df, ROUTING_KEY_COLUMN, *APPRAISAL_FIELDS, alone="id_rows <=> 1"
        )
        existing_df = (
            latest_version.read("newest")
            if previous_snapshot
            else create_literal_df(portfolio.spark, _VERSION_SCHEMA, [])
        )

        next_version = latest_version.successor()
        parts = {"newest": DEFAULT_PART, "replaced": snapshot, "set_aside": snapshot}
        next_version.write_divided(
            _merge_snapshot(existing_df, incoming_df, snapshot, previous_snapshot),
            "destination",
            parts,
        )
        next_version.notes["snapshots"] = [*merged_snapshots, snapshot]
        self.store.commit(next_version)

    def versions(self) -> DataFrame:
        """Return all versions, with ``is_current`` marking those present in the latest snapshot."""
        latest_version = self.store.latest()
        versions_df = union_by_name(
            [latest_version.read("newest"), latest_version.read("replaced")]
        )
        return project(
            versions_df,
            "*",
            is_current=f"last_snapshot = {literal(latest_version.notes['snapshots'][-1])}",
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, which cannot be tracked because their id is missing or duplicated."""
        return (
            self.store.latest()
            .read("set_aside")
            .selectExpr("first_snapshot AS snapshot", *APPRAISAL_FIELDS)
        )


def _merge_snapshot(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    snapshot: str,
    previous_snapshot: str | None,
) -> DataFrame:
    """Compute all output rows of a merge with a single join, tagging each with its ``destination`` table.

    An id's latest version is left unchanged, extended, or superseded by a new version after a change or a gap.
    """
    old_df = project(
        existing_df, "*", **{ROUTING_KEY_COLUMN: routing_key_expr(["appraisal_id"])}
    ).alias("old")
    join_condition = expr(
        f"old.{ROUTING_KEY_COLUMN} = new.{ROUTING_KEY_COLUMN} AND old.appraisal_id = new.appraisal_id AND alone"
    )
    compared_df = project(
        old_df.join(incoming_df.alias("new"), join_condition, "full"),
        "*",
        arrived="alone IS NOT NULL",
        seen_before="old.version_no IS NOT NULL",
        differences=concat_matching_names(
            {name: f"NOT old.{name} <=> new.{name}" for name in _TRACKED_FIELDS}, "; "
        ),
        renewed=f"arrived AND NOT (seen_before AND old.last_snapshot = {literal(previous_snapshot)} AND differences = '')",
    )
    destinations = """CASE
        WHEN NOT alone THEN array('set_aside')
        WHEN renewed AND seen_before THEN array('newest', 'replaced')
        ELSE array('newest')
    END"""
    routed_df = project(compared_df, "*", destination=f"explode({destinations})")
    return project(
        project(routed_df, "*", fresh="renewed AND destination != 'replaced'"),
        "destination",
        **{name: f"if(fresh, new.{name}, old.{name})" for name in APPRAISAL_FIELDS},
        version_no="coalesce(old.version_no, 0) + int(fresh)",
        first_snapshot=f"if(fresh, {literal(snapshot)}, old.first_snapshot)",
        last_snapshot=f"if(arrived AND destination != 'replaced', {literal(snapshot)}, old.last_snapshot)",
        changed_fields=f"if(fresh, {only_if('seen_before', 'differences')}, old.changed_fields)",
    )

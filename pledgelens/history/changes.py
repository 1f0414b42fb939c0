"""Track level and defect changes per id across consecutive snapshots.

Rows are first aggregated to one per id and month. This bounds each id's window partition by the number of
snapshots, regardless of how many rows share that id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import snapshot_ordinal, snapshot_at
from pledgelens.functions.numeric import total
from pledgelens.functions.sql import (
    with_columns,
    literal,
    map_lookup,
    only_if,
    project,
    named_struct,
    summarise,
)
from pledgelens.functions.text import is_missing, concat_matching_names
from pledgelens.operators.reshape import explode_records, unpivot
from pledgelens.policy import FAIL, LEVELS, PASS
from pledgelens.schemas import APPRAISAL_FIELDS
from pledgelens.validation.peers import HAS_ID
from pledgelens.validation.validator import Validator, failed
from pledgelens.warehouse.dimensions import LEVEL_KEY
from pledgelens.warehouse.marts import (
    TRANSITIONS,
    classify_transitions,
    sum_by_currency,
)
from pledgelens.warehouse.views import FLAGGED

_HISTORY_WINDOW = "OVER (PARTITION BY appraisal_id ORDER BY ordinal)"


def aggregate_by_id_and_snapshot(
    rows: DataFrame, snapshots: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate to one row per non-missing id and snapshot, and add the snapshot ``ordinal``."""
    monthly_df = summarise(rows, ["appraisal_id", "snapshot"], **aggregates).filter(
        HAS_ID
    )
    return with_columns(monthly_df, ordinal=snapshot_ordinal(snapshots))


def previous_snapshot_value(value: str) -> str:
    """Return the id's value in the previous snapshot; null if the id is not in that snapshot."""
    return only_if(
        f"lag(ordinal) {_HISTORY_WINDOW} = ordinal - 1",
        f"lag({value}) {_HISTORY_WINDOW}",
    )


def next_snapshot_value(value: str) -> str:
    """Return the id's value in the next snapshot; null if the id is not in that snapshot."""
    return only_if(
        f"lead(ordinal) {_HISTORY_WINDOW} = ordinal + 1",
        f"lead({value}) {_HISTORY_WINDOW}",
    )


def level_migration(collateral_df: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Count ids and sum balances per level transition between consecutive snapshots. Absent ids have level MISSING."""
    balances = sum_by_currency("balance", "balance")
    monthly_df = aggregate_by_id_and_snapshot(
        collateral_df, snapshots, worst=f"max({LEVEL_KEY})", **balances
    )
    monthly_df = project(
        monthly_df,
        "*",
        worst_before=previous_snapshot_value("worst"),
        leaves=f"{next_snapshot_value('worst')} IS NULL",
    )
    incoming_transition = {
        "step": "ordinal",
        "source": "worst_before",
        "target": "worst",
    }
    exit_transition = {
        "step": only_if("leaves", "ordinal + 1"),
        "source": "worst",
        "target": "int(NULL)",
    }
    transitions_df = explode_records(
        monthly_df, list(balances), [incoming_transition, exit_transition]
    ).filter(f"step BETWEEN 2 AND {len(snapshots)}")
    counts_df = summarise(
        transitions_df,
        ["step", "source", "target"],
        ids="count(*)",
        **{name: total(name) for name in balances},
    )
    level_names = dict(enumerate(LEVELS, 1))
    return counts_df.selectExpr(
        f"{snapshot_at(snapshots, 'step')} AS snapshot",
        f"{map_lookup('source', level_names, 'MISSING')} AS level_before",
        f"{map_lookup('target', level_names, 'MISSING')} AS level_after",
        "ids",
        *balances,
    )


def defect_spells(validator: Validator) -> DataFrame:
    """Return each run of consecutive snapshots in which an id fails a rule, with its outcome.

    A single window per id finds the runs for all rules. Each run is emitted from the row of its last month.
    """
    snapshots = validator.portfolio.snapshots
    fail_rank, pass_rank = 2, 1
    status_ranks = {FAIL: fail_rank, PASS: pass_rank}
    worst_rank_exprs = {
        rule.column: f"max({map_lookup(rule.column, status_ranks, 0)})"
        for rule in validator.active
    }
    monthly_df = aggregate_by_id_and_snapshot(
        validator.validate(), snapshots, row_count="count(*)", **worst_rank_exprs
    )
    onset_exprs = {
        f"{column}_onset": only_if(
            f"{column} = {fail_rank} AND NOT {previous_snapshot_value(column)} <=> {fail_rank}",
            "ordinal",
        )
        for column in worst_rank_exprs
    }
    monthly_df = project(
        monthly_df,
        "*",
        **onset_exprs,
        **{
            f"{column}_next": next_snapshot_value(column) for column in worst_rank_exprs
        },
    )
    monthly_df = project(
        monthly_df,
        "*",
        **{
            f"{column}_since": f"max({column}_onset) {_HISTORY_WINDOW}"
            for column in worst_rank_exprs
        },
    )

    def build_spell_expr(column: str) -> str:
        outcome = (
            f"CASE WHEN ordinal = {len(snapshots)} THEN 'OPEN' WHEN {column}_next IS NULL THEN 'EXITED'"
            f" WHEN {column}_next = {pass_rank} THEN 'FIXED' ELSE 'UNCHECKED' END"
        )
        is_spell_end = f"{column} = {fail_rank} AND NOT {column}_next <=> {fail_rank}"
        return only_if(
            is_spell_end, named_struct(since=f"{column}_since", outcome=outcome)
        )

    spell_exprs = {
        rule.rule_id: build_spell_expr(rule.column) for rule in validator.active
    }
    spell_type = "STRUCT<since: INT, outcome: STRING>"
    spells_df = unpivot(
        monthly_df,
        ["appraisal_id", "ordinal"],
        spell_exprs,
        "rule_id",
        "spell",
        spell_type,
    )
    return project(
        spells_df.filter("spell IS NOT NULL"),
        "appraisal_id",
        "rule_id",
        first_snapshot=snapshot_at(snapshots, "spell.since"),
        last_snapshot=snapshot_at(snapshots, "ordinal"),
        spell_length="ordinal - spell.since + 1",
        outcome="spell.outcome",
    )


def new_failure_causes(validator: Validator) -> DataFrame:
    """Classify the cause for each flagged id that was not flagged in the previous snapshot.

    Rows are compared by a SHA-256 hash of the raw fields to avoid shuffling the fields themselves.
    """
    fingerprint = f"unhex(sha2(to_json(array({', '.join(APPRAISAL_FIELDS)})), 256))"
    monthly_df = aggregate_by_id_and_snapshot(
        validator.validate(fingerprint=fingerprint),
        validator.portfolio.snapshots,
        flagged=f"max({FLAGGED})",
        shared="count(*) > 1",
        fingerprint="max(fingerprint)",
        **{rule.column: f"max({failed(rule)})" for rule in validator.active},
    )
    lag_columns = ("flagged", "shared", "fingerprint")
    monthly_df = project(
        monthly_df,
        "*",
        **{f"{name}_before": previous_snapshot_value(name) for name in lag_columns},
    )
    return project(
        monthly_df.filter("ordinal > 1 AND flagged AND NOT flagged_before <=> true"),
        "snapshot",
        "appraisal_id",
        cause="CASE WHEN flagged_before IS NULL THEN 'ENTERED' WHEN shared OR shared_before THEN 'SHARED_ID'"
        " WHEN fingerprint = fingerprint_before THEN 'UNTOUCHED' ELSE 'EDITED' END",
        failed_rules=concat_matching_names(
            {rule.rule_id: rule.column for rule in validator.active}, ", "
        ),
    )


def identity_gap(validated_df: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Compare transition counts keyed by appraisal id and by parcel. ``gap`` measures the effect of unreliable ids."""
    identities = {"by_id": "appraisal_id", "by_parcel": "parcel_id"}
    unpivoted_df = unpivot(
        validated_df, ["snapshot", "level"], identities, "identity", "key", "STRING"
    )
    transitions_df = classify_transitions(
        unpivoted_df, ["identity", "key"], snapshots
    ).filter(f"NOT {is_missing('key')}")
    count_exprs = {
        f"{identity}_{category}": f"count_if(identity = '{identity}' AND category = '{category}')"
        for identity in identities
        for category in TRANSITIONS
    }
    category_records = [
        {
            "category": literal(category),
            **{identity: f"{identity}_{category}" for identity in identities},
        }
        for category in TRANSITIONS
    ]
    return project(
        explode_records(
            summarise(transitions_df, [], **count_exprs), [], category_records
        ),
        "*",
        gap="by_id - by_parcel",
    )

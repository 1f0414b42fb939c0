"""The eleven reconciliation checks that a warehouse must pass before it is published.

Each compares two independently computed values that should be equal, to detect dropped or duplicated rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pledgelens.functions.sql import is_one_of, literal, project, summarise
from pledgelens.operators.constraints import repeated_keys
from pledgelens.operators.key_filter import KeyFilter
from pledgelens.operators.reshape import (
    explode_records,
    combine_single_rows,
    union_by_name,
)
from pledgelens.schemas import ID_KEY, ROW_KEY
from pledgelens.validation.peers import HAS_ID
from pledgelens.warehouse.dimensions import UNKNOWN_KEY
from pledgelens.warehouse.loans import attributable_balances, doubtful_ids
from pledgelens.warehouse.views import UNRELIABLE

# (name, expected expression, actual expression) for each check, ordered by check number.
CHECKS = (
    ("every validated row is in the fact", "processed", "fact_rows"),
    ("snapshot, id and parcel identify a row", "fact_rows", "fact_keys"),
    ("every incident is in its fact", "incidents", "fact_incidents"),
    (
        "unreliable rows agree with validation",
        "validated_unreliable",
        "fact_unreliable",
    ),
    ("rows for review agree with validation", "validated_review", "fact_review"),
    ("every place is a listed district", "0", "unknown_places"),
    ("every property type is listed", "0", "unknown_types"),
    ("attributable balance is counted once", "attributable_balance", "fact_balance"),
    ("every row met every active rule", "fact_rows * active_rules", "evaluations"),
    ("every id has one transition", "followed_ids", "transitions"),
    ("blocking failures agree with incidents", "fact_blocks", "block_incidents"),
)


def reconcile(
    read_validation: Callable[[str], DataFrame],
    read_warehouse: Callable[[str], DataFrame],
    loans: DataFrame,
    snapshots: Sequence[str],
    active_rule_count: int,
    doubtful_id_filter: KeyFilter | None = None,
) -> DataFrame:
    """Build the control table, given functions that read the stored validation and warehouse tables by name.

    A null metric, such as a sum over no rows, fails its check. The balance is a checksum across currencies,
    not a reportable amount. Pass ``doubtful_id_filter``, if available, to avoid recomputing ``doubtful_ids``.
    """
    fact_df = read_warehouse("fact_collateral")
    validated_df = read_validation("validated")
    attributable_df = attributable_balances(
        loans, validated_df, doubtful_id_filter or doubtful_ids(loans, validated_df)
    )
    tracked_df = fact_df.filter(
        f"{is_one_of('snapshot', [*snapshots[:1], *snapshots[-1:]])} AND {HAS_ID}"
    )
    metrics = [
        summarise(
            read_validation("control"),
            [],
            processed="sum(processed)",
            validated_unreliable="sum(unreliable)",
            validated_review="sum(review)",
            active_rules=str(active_rule_count),
        ),
        summarise(read_validation("incidents"), [], incidents="count(*)"),
        summarise(
            fact_df,
            [],
            fact_rows="count(*)",
            fact_unreliable=f"count_if({UNRELIABLE})",
            fact_review="count_if(level = 'REVIEW')",
            unknown_places=f"count_if(geography_key = {UNKNOWN_KEY})",
            unknown_types=f"count_if(type_key = {UNKNOWN_KEY})",
            fact_balance="round(sum(balance))",
            fact_blocks="sum(n_block)",
        ),
        summarise(_distinct_keys(fact_df), [], fact_keys="count(*)"),
        summarise(tracked_df, [], followed_ids="count(DISTINCT appraisal_id)"),
        summarise(
            read_warehouse("fact_incident"),
            [],
            fact_incidents="count(*)",
            block_incidents="count_if(severity = 'BLOCK')",
        ),
        summarise(attributable_df, [], attributable_balance="round(sum(balance))"),
        summarise(
            read_warehouse("fact_rule_coverage"), [], evaluations="sum(row_count)"
        ),
        summarise(read_warehouse("snapshot_transitions"), [], transitions="count(*)"),
    ]
    checks = [
        {
            "check_no": str(check_no),
            "check_name": literal(name),
            "expected": f"CAST({expected} AS DECIMAL(38, 0))",
            "actual": f"CAST({actual} AS DECIMAL(38, 0))",
        }
        for check_no, (name, expected, actual) in enumerate(CHECKS, 1)
    ]
    return project(
        explode_records(combine_single_rows(metrics), [], checks),
        "*",
        difference="expected - actual",
        verdict="if(expected = actual, 'OK', 'FAILED')",
    )


def summarize_checks(control_df: DataFrame) -> DataFrame:
    """Return a single row with the check count, failure count and overall verdict."""
    counts = summarise(
        control_df, [], checks="count(*)", failed_checks="count_if(verdict != 'OK')"
    )
    return project(
        counts, "*", verdict="if(checks > 0 AND failed_checks = 0, 'OK', 'FAILED')"
    )


def _distinct_keys(fact_df: DataFrame) -> DataFrame:
    """Deduplicate (snapshot, id, parcel) keys. Only rows that share an id can repeat, so the rest skip that shuffle."""
    keys_df = fact_df.selectExpr(*ROW_KEY)
    duplicate_id_filter = KeyFilter.of(repeated_keys(keys_df, ID_KEY), ID_KEY)
    return union_by_name(
        [
            duplicate_id_filter.others(keys_df),
            duplicate_id_filter.candidates(keys_df).distinct(),
        ]
    )

"""Attribute loan balances to appraisal ids and report unattributed loans separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pledgelens.functions.numeric import cast_money, total
from pledgelens.functions.sql import only_if, project, summarise
from pledgelens.operators.key_filter import KeyFilter
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.skew import salted_join
from pledgelens.schemas import ID_KEY, LOAN_TYPES
from pledgelens.validation.peers import HAS_ID, count_rows_per_id
from pledgelens.validation.staging import cast_columns

_IS_ACTIVE = "status = 'ACTIVE'"
_POSITIVE_BALANCE = only_if("balance > 0", "balance")
_BALANCE_TYPE = {"balance": LOAN_TYPES["balance"]}


def active_loans(loans: DataFrame) -> DataFrame:
    """Filter to active loans and cast ``balance`` to its schema type."""
    return cast_columns(loans.filter(_IS_ACTIVE), _BALANCE_TYPE)


def active_balance(loans: DataFrame, group_keys: Sequence[str] = ID_KEY) -> DataFrame:
    """Sum the outstanding balance per appraisal id. Aggregating before any join prevents fan-out."""
    balances_df = project(active_loans(loans), *group_keys, owed=_POSITIVE_BALANCE)
    return summarise(
        balances_df, group_keys, balance=total("owed"), loan_rows="count(owed)"
    ).filter("loan_rows > 0")


def doubtful_ids(loans: DataFrame, appraisals: DataFrame) -> KeyFilter:
    """Build a key filter for ids on active loans that match zero or multiple appraisals. Only ids are shuffled."""
    appraisal_ids_df = project(appraisals.filter(HAS_ID), *ID_KEY, is_loan="false")
    all_ids_df = union_by_name(
        [appraisal_ids_df, project(loans.filter(_IS_ACTIVE), *ID_KEY, is_loan="true")]
    )
    id_flags_df = summarise(
        all_ids_df, ID_KEY, doubtful="bool_or(is_loan) AND count_if(NOT is_loan) != 1"
    )
    return KeyFilter.of(id_flags_df.filter("doubtful"), ID_KEY)


def attributable_balances(
    loans: DataFrame, appraisals: DataFrame, unattributed_filter: KeyFilter
) -> DataFrame:
    """Return rows whose ``balance`` sums to the active balance of ids with exactly one appraisal.

    Only loans that are candidates of ``unattributed_filter`` (see ``doubtful_ids``) are joined.
    """
    unique_ids_df = count_rows_per_id(
        unattributed_filter.candidates(appraisals)
    ).filter("row_count = 1")
    matched_candidates_df = active_balance(unattributed_filter.candidates(loans)).join(
        unique_ids_df, list(ID_KEY), "left_semi"
    )
    non_candidates_df = project(
        active_loans(unattributed_filter.others(loans)), balance=_POSITIVE_BALANCE
    )
    return union_by_name([matched_candidates_df.select("balance"), non_candidates_df])


def unattributed_loans(loans: DataFrame, appraisals: DataFrame) -> DataFrame:
    """Aggregate active loans that match zero or multiple appraisals, by snapshot, currency and reason."""
    active_df = loans.filter(_IS_ACTIVE).selectExpr(
        *ID_KEY, "loan_id", "currency", "balance"
    )
    joined_df = salted_join(active_df, count_rows_per_id(appraisals), ID_KEY)
    reason_expr = "if(row_count IS NULL, 'NO_APPRAISAL', 'SHARED_ID')"
    return summarise(
        project(
            cast_columns(joined_df.filter("NOT row_count <=> 1"), _BALANCE_TYPE),
            "*",
            reason=reason_expr,
        ),
        ["snapshot", "currency", "reason"],
        loan_count="count(DISTINCT loan_id)",
        balance=total("balance"),
    )


def balance_tie_out(loans: DataFrame, appraisals: DataFrame) -> DataFrame:
    """Break down the active balance per snapshot and currency into components that reconcile to the total.

    Loans are pre-aggregated by id and currency before the join, so a placeholder id yields one row per currency.
    """
    balances_df = summarise(
        active_loans(loans),
        [*ID_KEY, "currency"],
        loan_rows="count(*)",
        unreadable_rows="count_if(balance IS NULL)",
        balance=total("balance"),
        positive=total("balance", "balance > 0"),
        non_positive=total("balance", "balance <= 0"),
    )
    id_counts_df = summarise(
        appraisals.filter(HAS_ID),
        ID_KEY,
        id_rows="count(*)",
        appraised_in="max(currency)",
    )
    balance_exprs = {
        "total_balance": total("balance"),
        "attributed": total("positive", "id_rows = 1"),
        "shared_id": total("balance", "id_rows > 1"),
        "no_appraisal": total("balance", "id_rows IS NULL"),
        "non_positive": total("non_positive", "id_rows = 1"),
        "other_currency": total(
            "positive", "id_rows = 1 AND NOT currency <=> appraised_in"
        ),
    }
    return summarise(
        balances_df.join(id_counts_df, list(ID_KEY), "left"),
        ["snapshot", "currency"],
        loan_rows="sum(loan_rows)",
        unreadable_rows="sum(unreadable_rows)",
        **{
            name: cast_money(f"coalesce({amount_expr}, 0)")
            for name, amount_expr in balance_exprs.items()
        },
    )

"""Build the three fact tables.

Collateral and incidents are separate facts with conformed dimensions. They are never joined, because the join would
fan out: an appraisal that fails three rules would have its amounts counted three times.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import age_in_days, snapshot_ordinal
from pledgelens.functions.numeric import rounded_ratio
from pledgelens.functions.sql import with_columns, literal, only_if, project, summarise
from pledgelens.operators.reshape import (
    create_literal_df,
    explode_records,
    union_by_name,
)
from pledgelens.operators.skew import ROUTING_KEY_COLUMN, routing_key_expr
from pledgelens.policy import FAIL, NOT_APPLICABLE, PASS
from pledgelens.schemas import ID_KEY, PLACE_KEY, ROW_KEY
from pledgelens.validation.validator import INCIDENT_COLUMNS, Validator
from pledgelens.warehouse.dimensions import FACT_KEYS, Dimensions
from pledgelens.warehouse.loans import active_balance

COLLATERAL_COLUMNS = (
    "appraisal_id",
    "parcel_id",
    "snapshot",
    "currency",
    "purpose",
    "value_date",
    "level",
    "attributable",
    "has_loan",
    "collateral_value",
    "balance",
    "ltv",
    "age_days",
    "n_block",
    "n_review",
    "ranking_balance",
    "unreliable_exposure",
)

# Columns copied from the failing row to each incident, so its dimension keys resolve without joining back.
INCIDENT_CONTEXT_COLUMNS = (
    *ROW_KEY,
    *PLACE_KEY,
    "property_type",
    "appraiser_id",
    "typed_value_date",
    "level",
)

_HAS_UNIQUE_ID = "id_rows <=> 1"
_OUTCOMES = {"passed": PASS, "failed": FAIL, "not_applicable": NOT_APPLICABLE}


def with_appraisal_measures(validated_df: DataFrame) -> DataFrame:
    """Add the value date, collateral value (even if invalid), age and whether a loan can be attributed to the row."""
    return with_columns(
        validated_df,
        value_date="typed_value_date",
        collateral_value="typed_total_value",
        age_days=age_in_days("typed_value_date"),
        attributable=_HAS_UNIQUE_ID,
    )


def with_balance(df: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the attributed ``balance`` and its derived measures. Loans on a duplicate appraisal id stay unattributed.

    Only rows with a unique id are matched to loans, so the join has no hot key. Rows that come directly from
    the validator are already partitioned for this join.
    """
    return _with_loan_measures(_join_loan_balances(df, loans))


def _join_loan_balances(df: DataFrame, loans: DataFrame) -> DataFrame:
    def join_balances(
        appraisals_df: DataFrame, loans_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        return appraisals_df.join(
            project(active_balance(loans_df, join_keys), *join_keys, _owed="balance"),
            list(join_keys),
            "left",
        )

    if ROUTING_KEY_COLUMN in df.columns:
        return join_balances(
            df,
            project(loans, "*", **{ROUTING_KEY_COLUMN: routing_key_expr(ID_KEY)}),
            ROUTING_KEY_COLUMN,
            *ID_KEY,
        )
    return union_by_name(
        [
            join_balances(df.filter(_HAS_UNIQUE_ID), loans, *ID_KEY),
            df.filter(f"NOT {_HAS_UNIQUE_ID}"),
        ]
    )


def _with_loan_measures(df: DataFrame) -> DataFrame:
    return project(
        project(df, "*", balance=only_if("attributable", "_owed")),
        "*",
        has_loan="balance IS NOT NULL",
        ltv=only_if(
            "collateral_value > 0", rounded_ratio("balance", "collateral_value", 24, 4)
        ),
        unreliable_exposure=only_if("level = 'UNRELIABLE'", "balance"),
    )


def with_ranking_balance(df: DataFrame, fx_rate: Decimal) -> DataFrame:
    """Add the balance converted to a common currency. It is used only for ranking and never reported as exposure."""
    rate_expr = f"CAST(if(currency <=> 'USD', {fx_rate:f}, 1) AS DECIMAL(12, 2))"
    return project(
        df, "*", ranking_balance=f"CAST(balance * {rate_expr} AS DECIMAL(38, 4))"
    )


def fact_collateral(validated_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per appraisal and snapshot, with dimension keys, reliability and attributed balance.

    To minimize shuffle size, loans are joined after the surrogate key lookups and before measures are derived.
    """
    portfolio = dimensions.portfolio
    df = _join_loan_balances(dimensions.with_member_keys(validated_df), portfolio.loans)
    df = with_ranking_balance(
        _with_loan_measures(with_appraisal_measures(df)), portfolio.ranking_fx_rate
    )
    return dimensions.with_computed_keys(df).selectExpr(*FACT_KEYS, *COLLATERAL_COLUMNS)


def fact_incident(incidents_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per incident, with its dimension keys. The input must include ``INCIDENT_CONTEXT_COLUMNS``."""
    rule_key_expr = dimensions.portfolio.catalog.rule_key
    return project(
        dimensions.keyed(incidents_df),
        *FACT_KEYS,
        f"{rule_key_expr} AS rule_key",
        *INCIDENT_COLUMNS,
        incidents="1",
    )


def count_rule_outcomes(validated_df: DataFrame, validator: Validator) -> DataFrame:
    """Count passed, failed and not-applicable rows per snapshot and active rule.

    Statuses are aggregated first, so only one row per snapshot is unpivoted rather than every appraisal.
    """
    if not validator.active:
        schema = {
            "snapshot": "STRING",
            "rule_id": "STRING",
            **dict.fromkeys(["row_count", *_OUTCOMES], "BIGINT"),
        }
        return create_literal_df(validated_df.sparkSession, schema, [])
    count_exprs = {
        f"{rule.column}_{outcome}": f"count_if({rule.column} = '{status}')"
        for rule in validator.active
        for outcome, status in _OUTCOMES.items()
    }
    rule_records = [
        {
            "rule_id": literal(rule.rule_id),
            "row_count": " + ".join(
                f"{rule.column}_{outcome}" for outcome in _OUTCOMES
            ),
            **{outcome: f"{rule.column}_{outcome}" for outcome in _OUTCOMES},
        }
        for rule in validator.active
    ]
    return explode_records(
        summarise(validated_df, ["snapshot"], **count_exprs), ["snapshot"], rule_records
    )


def fact_rule_coverage(validated_df: DataFrame, validator: Validator) -> DataFrame:
    """Return the rule outcome counts with their snapshot and rule keys."""
    key_exprs = [
        f"{snapshot_ordinal(validator.portfolio.snapshots)} AS snapshot_key",
        f"{validator.catalog.rule_key} AS rule_key",
    ]
    return count_rule_outcomes(validated_df, validator).selectExpr(*key_exprs, "*")

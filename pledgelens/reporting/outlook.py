"""Valuation expiry forecasts and what-if analysis for activating additional rules."""

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import snapshot_end_date
from pledgelens.functions.numeric import total
from pledgelens.functions.sql import with_columns, summarise
from pledgelens.policy import Policy
from pledgelens.portfolio import Portfolio
from pledgelens.validation.validator import (
    Validator,
    failure_count_expr,
    reliability_level_expr,
)
from pledgelens.warehouse.facts import with_appraisal_measures, with_balance
from pledgelens.warehouse.views import FLAGGED


def expiry_outlook(collateral_df: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate one snapshot's rows and balance by months until they fail the freshness rule, if not revalued.

    A valuation expires at the end of the month in which it reaches the maximum age. If it is dated on or after
    the freshness cutoff for that month end, it expires one month later.
    """
    expiry_month_end_expr = f"last_day(add_months(value_date, {policy.max_age_months}))"
    extra_month_expr = f"int(value_date >= add_months({expiry_month_end_expr}, -{policy.max_age_months}))"
    months_ahead_expr = f"(year({expiry_month_end_expr}) - year({snapshot_end_date()})) * 12 + month({expiry_month_end_expr}) - month({snapshot_end_date()}) + {extra_month_expr}"
    return summarise(
        with_columns(collateral_df, months_ahead=months_ahead_expr),
        ["months_ahead", "currency"],
        row_count="count(*)",
        reliable_rows=f"count_if(NOT {FLAGGED})",
        balance=total("balance"),
        reliable_balance=total("balance", f"NOT {FLAGGED}"),
    ).filter("months_ahead > 0")


def catalog_change_impact(portfolio: Portfolio) -> DataFrame:
    """Aggregate rows and balance by current level and level with all rules active, in a single validation pass."""
    all_rules_validator = Validator(portfolio, catalog=portfolio.catalog.switched_on())
    current_rule_ids = {entry.rule_id for entry in portfolio.catalog.active}
    current_rules = [
        rule for rule in all_rules_validator.active if rule.rule_id in current_rule_ids
    ]
    added_rules = [
        rule
        for rule in all_rules_validator.active
        if rule.rule_id not in current_rule_ids
    ]
    levels_df = with_columns(
        with_balance(
            with_appraisal_measures(all_rules_validator.validate()), portfolio.loans
        ),
        level_now=reliability_level_expr(
            all_rules_validator.failures_at("BLOCK", current_rules),
            all_rules_validator.failures_at("REVIEW", current_rules),
        ),
        level_then="level",
    )
    return summarise(
        levels_df,
        ["snapshot", "currency", "level_now", "level_then"],
        row_count="count(*)",
        added_incidents=f"sum({failure_count_expr(added_rules)})",
        balance=total("balance"),
    )

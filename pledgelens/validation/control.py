"""Reconciliation checks that validation preserves row counts and produces consistent outputs."""

from pyspark.sql import DataFrame

from pledgelens.functions.sql import literal, project, summarise
from pledgelens.operators.reshape import (
    create_literal_df,
    explode_records,
    combine_single_rows,
    union_by_name,
)
from pledgelens.policy import LEVELS, NOT_APPLICABLE
from pledgelens.validation.validator import Validator, failed, reliability_level_expr

_CONSISTENCY_SCHEMA = {
    "rule_id": "STRING",
    "failed_cells": "BIGINT",
    "incident_rows": "BIGINT",
    "not_applicable": "BIGINT",
    "wrong_levels": "BIGINT",
}


def compute_control_totals(
    appraisals: DataFrame, validated_df: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Reconcile received, processed and graded row counts per snapshot. Each table is counted independently."""
    level_count_exprs = {
        level.lower(): f"count_if(level = '{level}')" for level in LEVELS
    }
    counts = union_by_name(
        [
            summarise(appraisals, ["snapshot"], received="count(*)"),
            summarise(
                validated_df, ["snapshot"], processed="count(*)", **level_count_exprs
            ),
            summarise(incidents, ["snapshot"], incidents="count(*)"),
        ]
    )
    totals = summarise(
        counts,
        ["snapshot"],
        **{name: f"coalesce(sum({name}), 0)" for name in counts.columns[1:]},
    )
    return project(
        totals,
        "*",
        balanced=f"received = processed AND processed = {' + '.join(level_count_exprs)}",
    )


def coherence(
    validator: Validator, validated_df: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Check, per active rule, that failure and incident counts match and that levels agree with the counters."""
    rules = validator.active
    if rules:
        status_counts = summarise(
            validated_df,
            [],
            wrong_levels=f"count_if(NOT level <=> {reliability_level_expr()})",
            **{f"{rule.column}_failed": f"count_if({failed(rule)})" for rule in rules},
            **{
                f"{rule.column}_skipped": f"count_if({rule.column} = '{NOT_APPLICABLE}')"
                for rule in rules
            },
        )
        incident_counts = summarise(
            incidents,
            [],
            **{
                f"{rule.column}_listed": f"count_if(rule_id = {literal(rule.rule_id)})"
                for rule in rules
            },
        )
        rule_metrics = [
            {
                "rule_id": literal(rule.rule_id),
                "failed_cells": f"{rule.column}_failed",
                "incident_rows": f"{rule.column}_listed",
                "not_applicable": f"{rule.column}_skipped",
                "wrong_levels": "wrong_levels",
            }
            for rule in rules
        ]
        counts = explode_records(
            combine_single_rows([status_counts, incident_counts]), [], rule_metrics
        )
    else:
        counts = create_literal_df(validated_df.sparkSession, _CONSISTENCY_SCHEMA, [])
    return project(
        counts, "*", coherent="failed_cells = incident_rows AND wrong_levels = 0"
    )

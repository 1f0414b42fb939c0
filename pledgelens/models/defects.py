"""Predict which flagged appraisals will be confirmed as defective and which will still be flagged next month."""

from pyspark.sql import DataFrame

from pledgelens.functions.sql import (
    with_columns,
    is_one_of,
    literal,
    project,
    summarise,
)
from pledgelens.functions.text import is_missing
from pledgelens.history.changes import (
    aggregate_by_id_and_snapshot,
    next_snapshot_value,
    previous_snapshot_value,
)
from pledgelens.models.learning import with_predicted_probability
from pledgelens.operators.reshape import union_by_name
from pledgelens.policy import NOT_APPLICABLE
from pledgelens.schemas import ROW_KEY
from pledgelens.sources.scratch import checkpoint
from pledgelens.validation.validator import Validator, failed
from pledgelens.warehouse.dimensions import UNKNOWN_KEY, Dimensions
from pledgelens.warehouse.views import FLAGGED


def predict_defect_risk(validator: Validator) -> DataFrame:
    """Train on earlier snapshots and predict the probability that the defect log confirms each case in the latest."""
    portfolio = validator.portfolio
    feature_exprs = _evidence(validator)
    features = project(_with_appraiser_key(validator), *ROW_KEY, **feature_exprs)
    known_defects = project(portfolio.table("known_defects"), *ROW_KEY, logged="true")
    cases = summarise(
        union_by_name([features, known_defects]),
        ROW_KEY,
        logged="count(logged) > 0",
        **{name: f"max({name})" for name in feature_exprs},
    )
    missing_indicators = {
        f"no_{name}": is_missing(name) for name in ("appraisal_id", "parcel_id")
    }
    cases = checkpoint(
        with_columns(cases.filter("flagged IS NOT NULL"), **missing_indicators)
    )
    is_latest = is_one_of("snapshot", portfolio.snapshots[-1:])
    numeric_cols = [
        name for name in (*feature_exprs, *missing_indicators) if name != "appraiser"
    ]
    train_df = cases.filter(f"NOT {is_latest}")
    scored = with_predicted_probability(
        cases.filter(is_latest), train_df, "logged", ["appraiser"], numeric_cols, "risk"
    )
    return scored.select("appraisal_id", "parcel_id", "flagged", "logged", "risk")


def persistence(validator: Validator) -> DataFrame:
    """Predict the probability that each flagged id in the last two snapshots is still flagged in the next one.

    Training uses only cases whose outcome was known before the latest snapshot.
    """
    snapshots = validator.portfolio.snapshots
    feature_exprs = _evidence(validator)
    features = project(
        _with_appraiser_key(validator), "snapshot", "appraisal_id", **feature_exprs
    )
    monthly_features = aggregate_by_id_and_snapshot(
        features, snapshots, **{name: f"max({name})" for name in feature_exprs}
    )
    monthly_features = project(
        monthly_features,
        "*",
        persisted=next_snapshot_value("flagged"),
        flagged_before=f"coalesce({previous_snapshot_value('flagged')}, false)",
    )
    cases = checkpoint(monthly_features.filter("flagged"))
    is_recent = f"ordinal >= {len(snapshots) - 1}"
    train_df = cases.filter(f"NOT {is_recent} AND persisted IS NOT NULL")
    numeric_cols = [
        name
        for name in (*feature_exprs, "flagged_before")
        if name not in ("appraiser", "flagged")
    ]
    scored = with_predicted_probability(
        cases.filter(is_recent),
        train_df,
        "persisted",
        ["appraiser"],
        numeric_cols,
        "persist_chance",
    )
    return scored.select("snapshot", "appraisal_id", "persisted", "persist_chance")


def _with_appraiser_key(validator: Validator) -> DataFrame:
    return Dimensions(validator.portfolio).appraisers.attach(
        validator.validate(), "appraiser_key"
    )


def _evidence(validator: Validator) -> dict[str, str]:
    """Return SQL feature expressions for a validated row. Cases with multiple rows use each feature's maximum."""
    any_rule_skipped = (
        " OR ".join(
            f"{rule.column} = {literal(NOT_APPLICABLE)}" for rule in validator.active
        )
        or "false"
    )
    return {
        "appraiser": f"coalesce(appraiser_key, {UNKNOWN_KEY})",
        "flagged": FLAGGED,
        "several_failures": "n_block + n_review > 1",
        "partly_checked": any_rule_skipped,
        **{f"fails_{rule.column}": failed(rule) for rule in validator.active},
    }

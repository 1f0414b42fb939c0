"""Summarize an appraisal's incidents in a single-row digest: failed rules, rule owners and expected values."""

from collections import defaultdict

from pyspark.sql import DataFrame

from pledgelens.catalog import CatalogEntry
from pledgelens.functions.sql import (
    with_columns,
    literal,
    map_lookup,
    only_if,
    project,
    summarise,
)
from pledgelens.functions.text import concat_matching_names
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.skew import salted_join
from pledgelens.schemas import DEFECT_KEY, ROW_KEY
from pledgelens.sources.scratch import spooled
from pledgelens.validation.validator import Validator, failure_count_expr

DIGEST_COLUMNS = ("failed_rules", "owners", "detail")


def incident_digest(validated_df: DataFrame, validator: Validator) -> DataFrame:
    """Return one digest per snapshot, id and parcel with incidents. Requires rows validated with evidence.

    Rows with a unique id need no aggregation, so only the incidents of the remaining rows are shuffled.
    """
    failing_df = validated_df.filter(f"{failure_count_expr(validator.active)} > 0")
    failing_df = spooled(
        failing_df.selectExpr(*ROW_KEY, "attributable", *validator.evidence_columns)
    )
    unique_id_digests_df = project(
        failing_df.filter("attributable"),
        *ROW_KEY,
        **_single_row_digest_exprs(validator),
    )
    return union_by_name(
        [
            unique_id_digests_df,
            _aggregate_shared_key_digests(
                failing_df.filter("NOT attributable"), validator
            ),
        ]
    )


def with_digest(
    cases_df: DataFrame, failing_df: DataFrame, validator: Validator
) -> DataFrame:
    """Add the digest for each row's snapshot, id and parcel to ``cases_df``, a subset of ``failing_df``.

    Only rows with a duplicate or missing id are joined. Each gets the full digest, without truncation.
    """
    shared_key_df = failing_df.filter("NOT attributable")
    key_counts_df = summarise(shared_key_df, ROW_KEY, _size="count(*)")
    joined_df = salted_join(
        cases_df.filter("NOT attributable"),
        _aggregate_shared_key_digests(shared_key_df, validator),
        ROW_KEY,
        key_counts_df,
    )
    return union_by_name(
        [
            with_columns(
                cases_df.filter("attributable"), **_single_row_digest_exprs(validator)
            ),
            joined_df,
        ]
    )


def _single_row_digest_exprs(validator: Validator) -> dict[str, str]:
    """Return SQL expressions that build the digest columns from a single row's evidence columns."""
    rule_predicates = {}
    predicates_by_owner = defaultdict(list)
    detail_exprs = []
    for entry, evidence_column in zip(
        validator.catalog.active, validator.evidence_columns
    ):
        rule_predicates[entry.rule_id] = f"{evidence_column} IS NOT NULL"
        detail_exprs.append(
            f"concat({literal(_format_rule_heading(entry))}, {evidence_column}.expected)"
        )
        if entry.rule_owner is not None:
            predicates_by_owner[entry.rule_owner].append(rule_predicates[entry.rule_id])
    owner_failure_exprs = {
        owner: " OR ".join(predicates_by_owner[owner])
        for owner in sorted(predicates_by_owner)
    }
    return {
        "failed_rules": concat_matching_names(rule_predicates, ", "),
        "owners": only_if(
            " OR ".join(owner_failure_exprs.values()) or "false",
            concat_matching_names(owner_failure_exprs, ", "),
        ),
        "detail": f"concat_ws({', '.join([literal(' | '), *detail_exprs])})",
    }


def _aggregate_shared_key_digests(
    shared_key_df: DataFrame, validator: Validator
) -> DataFrame:
    """Aggregate digests for keys that may be shared by any number of rows.

    To limit skew, each key's items are spread across tasks: hash-partitioned to deduplicate, then range-partitioned
    to sort. Each range produces a sorted text fragment, so the final per-key task only concatenates fragments.
    """
    catalog = validator.catalog
    incidents_df = (
        validator.incidents(shared_key_df)
        .selectExpr(*DEFECT_KEY, "expected")
        .distinct()
    )
    heading_expr = map_lookup(
        "rule_id",
        {entry.rule_id: _format_rule_heading(entry) for entry in catalog.entries},
    )
    partitioned_df = project(
        incidents_df.repartitionByRange(*DEFECT_KEY, "expected"),
        *DEFECT_KEY,
        **catalog.attributes("rule_owner"),
        item=f"concat({heading_expr}, expected)",
        range_no="spark_partition_id()",
    )
    fragments_df = summarise(
        partitioned_df,
        [*DEFECT_KEY, "rule_owner", "range_no"],
        piece=_listed("item", " | "),
    )
    return summarise(
        fragments_df,
        ROW_KEY,
        failed_rules=_listed("rule_id", ", "),
        owners=only_if("count(rule_owner) > 0", _listed("rule_owner", ", ")),
        detail="array_join(sort_array(collect_list(struct(range_no, rule_id, piece))).piece, ' | ')",
    )


def _listed(column: str, separator: str) -> str:
    return f"array_join(sort_array(collect_set({column})), '{separator}')"


def _format_rule_heading(entry: CatalogEntry) -> str:
    return f"{entry.rule_id} {'(unnamed rule)' if entry.rule_name is None else entry.rule_name}: "

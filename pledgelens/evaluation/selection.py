"""Deterministic selection of appraisals for rule testing: weighted sampling and quota-based rule assignment."""

from collections import defaultdict
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from pledgelens.functions.draws import uniform
from pledgelens.functions.sql import (
    with_columns,
    literals,
    map_lookup,
    project,
    summarise,
)
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.sampling import (
    with_sample_position,
    split_by_sizes,
    weighted_sample_key,
)
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import ID_KEY
from pledgelens.sources.scratch import spooled
from pledgelens.validation.peers import HAS_ID
from pledgelens.validation.staging import enrich_with_lookups

SEED = 2026
AUDIT_SHARE = Decimal("0.08")

# Relative sampling weight per appraiser. Unlisted appraisers have a weight of 1.
APPRAISER_WEIGHTS = {"PER-003": 3.0, "PER-007": 2.2, "PER-002": 0.7, "PER-005": 0.5}

# Rows assigned to each rule per QUOTA_BASE rows, in allocation order. The remainder goes to the fallback rule.
QUOTAS = {"R07": 200, "R04": 50, "R01": 40, "R02": 90, "R03": 90, "R05": 50, "R06": 200}
QUOTA_BASE = 1200
FALLBACK_RULE = "R08"

# Eligibility columns for rules that apply to only some rows, and rules that need rows in pairs.
_ELIGIBILITY_COLUMNS = {"R07": "can_r07", "R04": "can_r04"}
_PAIRED_RULES = {"R01"}


def get_unlogged_candidates(
    appraisals_df: DataFrame, known_defects_df: DataFrame
) -> DataFrame:
    """Return the ids that are unique within their snapshot and not in the defect log, with their appraiser."""
    appraisal_keys_df = project(appraisals_df, *ID_KEY, "appraiser_id", logged="false")
    combined_df = union_by_name(
        [appraisal_keys_df, project(known_defects_df, *ID_KEY, logged="true")]
    )
    ids_df = summarise(
        combined_df,
        ID_KEY,
        appraiser_id="max(appraiser_id)",
        eligible="count(*) = 1 AND NOT bool_or(logged)",
    )
    return ids_df.filter(f"eligible AND {HAS_ID}").drop("eligible")


def weighted_sample(
    candidates_df: DataFrame,
    sample_rate: Decimal = AUDIT_SHARE,
    weights: Mapping[str, float] = APPRAISER_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Sample an exact fraction of each snapshot (rounded down) without replacement, using the appraiser's ``weight``.

    The input must have one row per snapshot and id, and is scanned twice.
    """
    weighted_df = with_columns(
        candidates_df, weight=map_lookup("appraiser_id", weights, 1.0)
    )
    sample_key = weighted_sample_key(uniform(seed, "sample", *ID_KEY), "weight")
    sampled_df = with_sample_position(
        weighted_df,
        ["snapshot"],
        "appraisal_id",
        sample_key,
        first=f"floor(group_size * {sample_rate:f}BD)",
    )
    return sampled_df.drop("position", "group_size")


def get_testable_candidates(portfolio: Portfolio) -> DataFrame:
    """Return the ids that are unique within their snapshot, with eligibility flags for the price and building rules."""
    ids_df = summarise(
        enrich_with_lookups(portfolio.appraisals, portfolio),
        ID_KEY,
        id_rows="count(*)",
        can_r07="bool_or(unit_min IS NOT NULL)",
        can_r04="coalesce(bool_or(building IN ('REQUIRED', 'FORBIDDEN')), false)",
    )
    return ids_df.filter(f"id_rows = 1 AND {HAS_ID}").drop("id_rows")


def scale_quotas(row_count: int, quotas: Mapping[str, int] = QUOTAS) -> dict[str, int]:
    """Scale quotas to ``row_count``, rounding half to even. Paired rules are then rounded down to an even count."""
    scaled = {
        label: round(Fraction(quota * row_count, QUOTA_BASE))
        for label, quota in quotas.items()
    }
    return {
        label: quota - quota % 2 if label in _PAIRED_RULES else quota
        for label, quota in scaled.items()
    }


def assign_quotas(
    candidates_df: DataFrame,
    quotas: Mapping[str, int] = QUOTAS,
    seed: int = SEED,
    eligible: Mapping[str, str] = _ELIGIBILITY_COLUMNS,
) -> DataFrame:
    """Assign one ``label`` to each row, filling each snapshot's quotas in order from the unassigned rows.

    ``eligible`` maps each restricted label to its eligibility column. Rows that are eligible for the same labels
    form a stratum. Each quota is split across strata in proportion to their unassigned rows. This needs only the
    stratum sizes, so a single random ordering works for all labels.
    """
    stratum_columns = ["snapshot", *eligible.values()]
    materialised_df = spooled(candidates_df)
    strata_by_snapshot = defaultdict(dict)
    for *stratum, size in summarise(
        materialised_df, stratum_columns, size="count(*)"
    ).collect():
        strata_by_snapshot[stratum[0]][tuple(stratum)] = size
    allocations = {
        stratum: sizes
        for strata in strata_by_snapshot.values()
        for stratum, sizes in _allocate_quotas(strata, quotas, eligible).items()
    }
    split_df = split_by_sizes(
        materialised_df,
        stratum_columns,
        "appraisal_id",
        uniform(seed, "quota", *ID_KEY),
        allocations,
    )
    return project(
        split_df,
        *candidates_df.columns,
        label=f"array({literals([*quotas, FALLBACK_RULE])})[portion]",
    )


def _allocate_quotas(
    stratum_sizes: Mapping[tuple, int],
    quotas: Mapping[str, int],
    eligible: Mapping[str, str],
) -> dict[tuple, list[int]]:
    """Return the row count allocated to each label, in quota order, for each stratum of one snapshot."""
    remaining = dict(sorted(stratum_sizes.items()))
    allocations = {stratum: [] for stratum in remaining}
    for label, quota in scale_quotas(sum(remaining.values()), quotas).items():
        eligible_sizes = {
            stratum: size
            for stratum, size in remaining.items()
            if dict(zip(eligible, stratum[1:])).get(label, True)
        }
        for stratum in remaining:
            total_available = sum(eligible_sizes.values())
            available = eligible_sizes.pop(stratum, 0)
            allocated = (
                min(available, round(Fraction(quota * available, total_available)))
                if available
                else 0
            )
            allocations[stratum].append(allocated)
            remaining[stratum] -= allocated
            quota -= allocated
    return allocations

"""Propose value bands and footprint ranges, and prioritise missing bands."""

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import age_in_days
from pledgelens.functions.numeric import fraction
from pledgelens.functions.sql import (
    with_columns,
    is_one_of,
    literal,
    only_if,
    project,
    summarise,
)
from pledgelens.functions.text import is_missing
from pledgelens.operators.reshape import explode_records
from pledgelens.policy import CURRENCIES, FAIL, UNKNOWN
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import BAND_KEY
from pledgelens.validation import rules
from pledgelens.validation.staging import enrich_with_lookups, with_typed_columns

LOW, MIDDLE, HIGH = 0.05, 0.5, 0.95

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts use 2 ** 14 registers, for a standard error below 1%.
HLL_PRECISION_BITS = 14

# Quantiles are stored as doubles, which represent every decimal(16,2) amount exactly once its cents are centred on 0.
_CENTRE_CENTS = 5 * 10**15

_BAND_ELIGIBLE = (
    f"zone_name IS NOT NULL AND known_type AND {is_one_of('currency', CURRENCIES)}"
)


def propose_value_bands(portfolio: Portfolio) -> DataFrame:
    """Compute land price quantiles per zone, type and currency. Appraisals unchanged across snapshots count once."""
    df = enrich_with_lookups(
        with_typed_columns(portfolio.spread(portfolio.appraisals), "land_unit_value"),
        portfolio,
    )
    observations = project(
        df.filter(_BAND_ELIGIBLE),
        *BAND_KEY,
        "appraisal_id",
        "parcel_id",
        has_band="unit_min IS NOT NULL",
        cents=only_if(
            "typed_land_unit_value > 0",
            f"bigint(typed_land_unit_value * 100) - {_CENTRE_CENTS}",
        ),
    ).distinct()
    bands = summarise(
        observations,
        [*BAND_KEY, "has_band"],
        observations="count(cents)",
        quantiles=f"percentile_approx(cents, array({LOW}, {MIDDLE}, {HIGH}), {QUANTILE_ACCURACY})",
    )
    quantile_exprs = {
        name: f"CAST((quantiles[{index}] + {_CENTRE_CENTS}) * 0.01BD AS DECIMAL(16, 2))"
        for index, name in enumerate(["low_value", "mid_value", "high_value"])
    }
    return project(
        bands.filter("observations > 0"),
        *BAND_KEY,
        "observations",
        **quantile_exprs,
        has_band="has_band",
    )


def propose_footprint_ranges(portfolio: Portfolio) -> DataFrame:
    """Compute footprint quantiles per property type, and count the observations outside its current range."""
    rule = rules.footprint_ratio()
    typed = with_typed_columns(
        portfolio.spread(portfolio.appraisals), "land_area", "built_area"
    )
    observations = typed.selectExpr(
        "property_type",
        "appraisal_id",
        "parcel_id",
        "typed_land_area",
        "typed_built_area",
    )
    df = project(
        enrich_with_lookups(observations.distinct(), portfolio, rule.lookups),
        "*",
        **rule.derived,
    )
    ranges = summarise(
        df.filter("known_type"),
        ["property_type"],
        observations="count(footprint)",
        low_ratio=f"percentile_approx(footprint, {LOW}, {QUANTILE_ACCURACY})",
        high_ratio=f"percentile_approx(footprint, {HIGH}, {QUANTILE_ACCURACY})",
        outside_now=f"count_if({rule.status} = '{FAIL}')",
    )
    return ranges.filter("observations > 0")


def missing_band_priorities(portfolio: Portfolio) -> DataFrame:
    """Rank missing bands by the number of additional rows each would let the price rule evaluate.

    The unpartitioned windows run over one row per zone, known type and currency, so the lookups bound their size.
    """
    rule = rules.value_band()
    df = enrich_with_lookups(
        with_typed_columns(portfolio.spread(portfolio.appraisals), "land_unit_value"),
        portfolio,
    )
    needs_band = (
        f"typed_land_unit_value IS NOT NULL AND unit_min IS NULL AND {_BAND_ELIGIBLE}"
    )
    groups = summarise(
        with_columns(df, **{key: only_if(needs_band, key) for key in BAND_KEY}),
        BAND_KEY,
        row_count="count(*)",
        evaluated=f"count_if({rule.evaluable})",
    )
    totals = project(
        groups,
        "*",
        evaluated_now="sum(evaluated) OVER ()",
        all_rows="sum(row_count) OVER ()",
    )
    missing_bands = portfolio.lookup("value_bands").attach(
        totals.filter("zone_name IS NOT NULL"), drafted="true"
    )
    rank_window = f"OVER (ORDER BY row_count DESC, {', '.join(BAND_KEY)})"
    return project(
        missing_bands,
        *BAND_KEY,
        "row_count",
        has_draft="drafted IS NOT NULL",
        band_rank=f"row_number() {rank_window}",
        coverage_after=fraction(
            f"evaluated_now + sum(row_count) {rank_window}", "all_rows"
        ),
    )


def approximate_summary(portfolio: Portfolio) -> DataFrame:
    """Estimate distinct ids, distinct parcels and median age per zone, for each snapshot and overall.

    Only fixed-size sketches are shuffled, which makes this a cheap way to profile a very large history.
    """
    df = enrich_with_lookups(
        with_typed_columns(portfolio.spread(portfolio.appraisals), "value_date"),
        portfolio,
        ["districts"],
    )
    projected = project(
        df,
        "snapshot AS month",
        zone_name=f"if(known_district, zone_name, {literal(UNKNOWN)})",
        age_days=age_in_days("typed_value_date"),
        **{
            name: only_if(f"NOT {is_missing(name)}", name)
            for name in ("appraisal_id", "parcel_id")
        },
    )
    return summarise(
        explode_records(
            projected, projected.columns, [{"snapshot": "month"}, {"snapshot": "'ALL'"}]
        ),
        ["snapshot", "zone_name"],
        row_count="count(*)",
        distinct_ids=f"hll_sketch_estimate(hll_sketch_agg(appraisal_id, {HLL_PRECISION_BITS}))",
        distinct_parcels=f"hll_sketch_estimate(hll_sketch_agg(parcel_id, {HLL_PRECISION_BITS}))",
        median_age_days=f"percentile_approx(age_days, {MIDDLE}, {QUANTILE_ACCURACY})",
    )

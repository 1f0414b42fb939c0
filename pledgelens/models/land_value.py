"""Predict expected land prices, including for properties that have no value band."""

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pledgelens.functions.calendar import snapshot_end_date
from pledgelens.functions.sql import (
    with_columns,
    is_one_of,
    literal,
    map_lookup,
    project,
    summarise,
)
from pledgelens.models.learning import fit_encoder
from pledgelens.operators.lookups import Lookup
from pledgelens.operators.reshape import union_by_name
from pledgelens.policy import CURRENCIES
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import PLACE_KEY
from pledgelens.session import run_concurrently
from pledgelens.sources.scratch import spooled
from pledgelens.validation.peers import with_id_rows
from pledgelens.validation.staging import enrich_with_lookups, with_typed_columns

_CATEGORICAL_FEATURES = ("zone", "place", "currency")
_NUMERIC_FEATURES = ("log_area", "years_old")
_FEATURES = ("id_hash", "kind", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)
_REG_PARAM = 0.001
_HAS_VALID_PRICE = f"typed_land_unit_value > 0 AND {is_one_of('currency', CURRENCIES)}"


def predict_land_values(portfolio: Portfolio) -> DataFrame:
    """Return the expected land price and actual-to-expected ratio for each priced appraisal in the latest snapshot.

    The model is a ridge regression on log price, so feature effects are multiplicative. Predictions are out-of-fold
    to prevent target leakage: ids are split into two folds on the lowest bit where their hashes differ, and each
    fold is scored by a model trained on the other. If there is only one priced id, no training data is available
    and its expected value defaults to 1.
    """
    latest = portfolio.latest()
    build_features = partial(
        _with_features, latest=max(portfolio.snapshots, default=None)
    )
    examples = (
        build_features(portfolio)
        .filter(_HAS_VALID_PRICE)
        .selectExpr(*_FEATURES, "label")
        .distinct()
    )
    cases = with_id_rows(build_features(latest), latest).filter(
        f"id_rows = 1 AND {_HAS_VALID_PRICE}"
    )
    cases = project(
        cases,
        "appraisal_id",
        "property_type",
        *_FEATURES,
        land_unit_value="typed_land_unit_value",
    )
    examples, cases = run_concurrently(
        portfolio.spark, [partial(spooled, examples), partial(spooled, cases)]
    )

    differing_bits = examples.selectExpr("bit_or(id_hash) ^ bit_and(id_hash)").first()[
        0
    ]
    if differing_bits:
        fold_expr = f"sign(id_hash & {differing_bits & -differing_bits})"
        fold_jobs = [
            partial(
                _predict_log_price,
                cases.filter(f"{fold_expr} = {fold}"),
                examples.filter(f"{fold_expr} != {fold}"),
            )
            for fold in (0, 1)
        ]
        scored = union_by_name(run_concurrently(portfolio.spark, fold_jobs))
    else:
        scored = with_columns(cases, log_price="0D")
    output_cols = ("appraisal_id", "currency", "property_type", "land_unit_value")
    predictions = project(
        scored, *output_cols, expected_value="exp(least(greatest(log_price, -40), 40))"
    )
    return project(
        predictions, "*", value_ratio="double(land_unit_value) / expected_value"
    )


def _predict_log_price(cases: DataFrame, examples: DataFrame) -> DataFrame:
    """Train on ``examples`` and add the predicted ``log_price`` to ``cases``.

    Property type is free text with unbounded cardinality, so it is target encoded: each type's mean log price is
    a single feature, and its mean residual is added to the prediction. Both are aggregated and joined back.
    """

    def build_type_lookup(df: DataFrame, **aggregations: str) -> Lookup:
        return Lookup.checked(
            "property types", spooled(summarise(df, ["kind"], **aggregations)), ["kind"]
        )

    target_means = build_type_lookup(examples, level="avg(label)")
    examples = target_means.attach(examples, "level")
    encoder = fit_encoder(
        examples, _CATEGORICAL_FEATURES, [*_NUMERIC_FEATURES, "level"]
    )
    model = LinearRegression(regParam=_REG_PARAM).fit(encoder.transform(examples))
    mean_residuals = build_type_lookup(
        model.transform(encoder.transform(examples)),
        correction="avg(label - prediction)",
    )

    currency_means = dict(examples.rollup("currency").avg("label").collect())
    global_mean = currency_means.pop(None)
    imputed = with_columns(
        target_means.attach(cases, "level"),
        level=f"coalesce(level, {map_lookup('currency', currency_means, global_mean)})",
    )
    predictions = mean_residuals.attach(
        model.transform(encoder.transform(imputed)), "correction"
    )
    return project(
        predictions, *cases.columns, log_price="prediction + coalesce(correction, 0)"
    )


def _with_features(portfolio: Portfolio, latest: str | None) -> DataFrame:
    """Add feature columns to the appraisals, clamping outlier areas and dates and imputing missing ones."""
    typed = with_typed_columns(
        portfolio.spread(portfolio.appraisals),
        "land_unit_value",
        "land_area",
        "value_date",
    )
    days_old = f"datediff({snapshot_end_date(literal(latest))}, typed_value_date)"
    return project(
        enrich_with_lookups(typed, portfolio, ["districts"]),
        "*",
        id_hash="shiftrightunsigned(xxhash64(appraisal_id), 1)",
        label="ln(typed_land_unit_value)",
        zone="concat_ws(' ', 'zone', zone_name)",
        place=f"if(known_district, concat_ws(' / ', {', '.join(PLACE_KEY)}), 'unlisted')",
        kind="concat_ws(' ', currency, property_type)",
        log_area="ln(least(greatest(coalesce(double(typed_land_area), 300), 10), 1e6))",
        years_old=f"least(greatest(coalesce({days_old}, 365), 0), 3650) / 365",
    )

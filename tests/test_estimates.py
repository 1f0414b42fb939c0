"""Check reports with no exact expected result against error bounds, brute-force results or holdout accuracy."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from pledgelens import Policy, Portfolio, Validator, cli, plain_sql
from pledgelens.calibration import queries as calibration
from pledgelens.evaluation import injection, selection
from pledgelens.evaluation import queries as evaluation
from pledgelens.functions.sql import with_columns
from pledgelens.history.queries import linked_appraisal_groups
from pledgelens.models import defects, land_value
from pledgelens.models import queries as models
from pledgelens.sources.store import Store
from pledgelens.validation import rules, validator
from tests import portfolios
from tests.comparing import assert_same_rows, connect
from tests.portfolios import appraisal
from tests.test_operators import min_mean_distance


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def folder(request) -> str:
    if request.param == "hostile_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def run_sql(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(
            plain_sql.inline_dependencies(f"-- uses: judged\n{sql}")
        ).fetchall()


def assert_is_quantile(estimate, values: list, probability: float) -> None:
    ranks = [
        rank
        for rank, value in enumerate(sorted(values), 1)
        if math.isclose(value, estimate, rel_tol=1e-15)
    ]
    assert any(
        abs(rank - probability * len(values)) <= 1 + len(values) / 100 for rank in ranks
    )


def test_value_band_proposals(spark, folder):
    groups = run_sql(
        folder,
        """SELECT zone_name, property_type, currency, unit_min IS NOT NULL, list(read_land_unit_value)
        FROM (
            SELECT DISTINCT zone_name, property_type, currency, unit_min, appraisal_id, parcel_id, read_land_unit_value
            FROM judged
            WHERE read_land_unit_value > 0 AND zone_name IS NOT NULL AND has_type AND currency IN ('CRC', 'USD')
        )
        GROUP BY ALL""",
    )
    prices_by_group = {group[:4]: group[4] for group in groups}
    bands = calibration.calibrate_value_bands(spark, folder).collect()
    assert len(bands) == len(prices_by_group)
    for band in bands:
        values = prices_by_group[(*band[:3], band.has_band)]
        assert band.observations == len(values)
        for estimate, probability in zip(band[4:7], (0.05, 0.5, 0.95)):
            assert estimate in values
            assert_is_quantile(estimate, values, probability)


def test_value_bands_preserve_decimal_precision_at_max_price(spark, tmp_path):
    folder = portfolios.write(
        tmp_path, appraisals=[portfolios.appraisal(land_unit_value="99999999999999.99")]
    )
    assert calibration.calibrate_value_bands(
        spark, folder
    ).first().mid_value == Decimal("99999999999999.99")


def test_footprint_range_proposals(spark, folder):
    groups = run_sql(
        folder,
        """SELECT property_type, list(footprint), count(*) FILTER (r09 = 'FAIL')
        FROM (SELECT DISTINCT property_type, appraisal_id, parcel_id, read_land_area, read_built_area, footprint, r09
            FROM judged WHERE has_type AND footprint IS NOT NULL)
        GROUP BY ALL""",
    )
    ranges = {
        row.property_type: row
        for row in calibration.calibrate_footprint_ranges(spark, folder).collect()
    }
    assert len(ranges) == len(groups)
    for property_type, ratios, failed_count in groups:
        assert (
            ranges[property_type].observations,
            ranges[property_type].outside_now,
        ) == (len(ratios), failed_count)
        assert_is_quantile(ranges[property_type].low_ratio, ratios, 0.05)
        assert_is_quantile(ranges[property_type].high_ratio, ratios, 0.95)


def test_approximate_summary(spark, folder):
    groups = run_sql(
        folder,
        """SELECT coalesce(snapshot, 'ALL'), zone, count(*), count(DISTINCT appraisal_id) FILTER (NOT no_appraisal_id),
            count(DISTINCT parcel_id) FILTER (NOT no_parcel_id),
            list(close_date - read_value_date) FILTER (read_value_date IS NOT NULL)
        FROM (SELECT *, if(has_district, zone_name, 'UNKNOWN') AS zone FROM judged) GROUP BY zone, ROLLUP (snapshot)""",
    )
    estimates = {
        row[:2]: row
        for row in calibration.approx_portfolio_summary(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for snapshot, zone, row_count, id_count, parcel_count, ages in groups:
        estimate = estimates[snapshot, zone]
        assert estimate.row_count == row_count
        assert abs(estimate.distinct_ids - id_count) <= 0.05 * id_count + 2
        assert abs(estimate.distinct_parcels - parcel_count) <= 0.05 * parcel_count + 2
        if ages:
            assert_is_quantile(estimate.median_age_days, ages, 0.5)
        else:
            assert estimate.median_age_days is None


def test_linked_groups_match_union_find(spark, folder):
    rows = run_sql(
        folder,
        "SELECT appraisal_id, if(no_parcel_id, NULL, parcel_id), point FROM judged WHERE NOT no_appraisal_id",
    )
    parent = {row[0]: row[0] for row in rows}

    def find_root(node: str) -> str:
        while parent[node] != node:
            node = parent[node]
        return node

    first_key_by_link = {}
    for key, *links in rows:
        for link in enumerate(links):
            if link[1] is not None:
                min_root, max_root = sorted(
                    [find_root(key), find_root(first_key_by_link.setdefault(link, key))]
                )
                parent[max_root] = min_root
    sizes = Counter(map(find_root, parent))
    assert_same_rows(
        linked_appraisal_groups(spark, folder).collect(),
        [(key, find_root(key), sizes[find_root(key)]) for key in parent],
    )


def test_fitted_centres_minimise_mean_distance(spark, folder):
    districts = run_sql(
        folder,
        """SELECT province, canton, district, [centre_lat, centre_lon],
            list(DISTINCT [read_latitude, read_longitude]) AS points
        FROM judged WHERE has_district AND read_latitude BETWEEN 8 AND 11.3 AND read_longitude BETWEEN -86 AND -82.5
        GROUP BY ALL HAVING len(points) >= 3""",
    )
    fits = {
        row[:3]: row
        for row in calibration.fit_district_centres(spark, folder).collect()
    }
    assert len(fits) == len(districts)
    km_per_degree = np.array([111, 111 * math.cos(math.radians(10))])
    for *district_key, centre, points in districts:
        fit = fits[tuple(district_key)]
        points = np.array(points) * km_per_degree
        assert fit.points == len(points)
        assert fit.fitted_mean_km == pytest.approx(
            np.linalg.norm(
                points - km_per_degree * [fit.fit_lat, fit.fit_lon], axis=1
            ).mean()
        )
        assert fit.fitted_mean_km <= 1.001 * min_mean_distance(points)
        expected = (
            None
            if None in centre
            else pytest.approx(
                np.linalg.norm(points - km_per_degree * centre, axis=1).mean()
            )
        )
        assert fit.declared_mean_km == expected


def test_weighted_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, folder
):
    candidates = run_sql(
        folder,
        """SELECT snapshot, appraisal_id, appraiser_id
        FROM judged ANTI JOIN known_defects USING (snapshot, appraisal_id) WHERE id_rows = 1""",
    )
    sample = evaluation.weighted_sample(spark, folder).collect()
    assert len(set(sample)) == len(sample) and {row[:3] for row in sample} <= set(
        candidates
    )
    sizes = Counter(row[0] for row in candidates)
    assert Counter(row.snapshot for row in sample) == {
        snapshot: size * 8 // 100 for snapshot, size in sizes.items()
    }
    portfolio = Portfolio.read(spark, folder)
    repartitioned_df = selection.get_unlogged_candidates(
        portfolio.appraisals.repartition(5), portfolio.table("known_defects")
    )
    assert_same_rows(selection.weighted_sample(repartitioned_df).collect(), sample)
    assert set(selection.weighted_sample(repartitioned_df, seed=1).collect()) != set(
        sample
    )


def test_weighted_sample_matches_sequential_sampling_without_replacement(spark):
    candidates_df = spark.range(40_000).selectExpr(
        "'2026-03' AS snapshot",
        "string(id) AS appraisal_id",
        "if(id % 2 = 0, 'heavy', NULL) AS appraiser_id",
    )
    heavy_remaining = 20_000.0
    light_remaining = 20_000.0
    for _ in range(10_000):
        p_heavy = 3 * heavy_remaining / (3 * heavy_remaining + light_remaining)
        heavy_remaining = heavy_remaining - p_heavy
        light_remaining = light_remaining - (1 - p_heavy)
    heavy_sampled = (
        selection.weighted_sample(candidates_df, Decimal("0.25"), {"heavy": 3.0})
        .where("weight = 3")
        .count()
    )
    assert abs(heavy_sampled - (20_000 - heavy_remaining)) < 200


def test_quotas_are_filled_in_order_from_eligible_rows(spark, folder):
    candidates = run_sql(
        folder,
        """SELECT snapshot, appraisal_id, unit_min IS NOT NULL, coalesce(building IN ('REQUIRED', 'FORBIDDEN'), false)
        FROM judged WHERE id_rows = 1""",
    )
    assigned = evaluation.assign_quotas(spark, folder).collect()
    assert_same_rows([row[:4] for row in assigned], candidates)
    rows_by_snapshot = defaultdict(list)
    for row in assigned:
        rows_by_snapshot[row.snapshot].append(row)
    for remaining in rows_by_snapshot.values():
        for label, quota in selection.scale_quotas(len(remaining)).items():
            eligible = [
                row
                for row in remaining
                if {"R07": row.can_r07, "R04": row.can_r04}.get(label, True)
            ]
            assert sum(row.label == label for row in eligible) == min(
                quota, len(eligible)
            )
            remaining = [
                row for row in remaining if row.label != label or row not in eligible
            ]
        assert {row.label for row in remaining} == {"R08"}
    repartitioned_df = selection.get_testable_candidates(
        Portfolio.read(spark, folder)
    ).repartition(3)
    assert_same_rows(selection.assign_quotas(repartitioned_df).collect(), assigned)


def test_assign_quotas_returns_no_rows_for_empty_input(spark, tmp_path):
    assert evaluation.assign_quotas(spark, portfolios.write(tmp_path)).collect() == []


def test_quotas_round_half_to_even_and_preserve_pairs():
    assert selection.scale_quotas(60) == {
        "R07": 10,
        "R04": 2,
        "R01": 2,
        "R02": 4,
        "R03": 4,
        "R05": 2,
        "R06": 10,
    }
    assert selection.scale_quotas(90)["R01"] == 2


def test_injected_defects_are_detected_with_perfect_precision_and_recall(spark, folder):
    scores = evaluation.defect_round_trip(spark, folder).collect()
    expected_keys = run_sql(
        folder,
        "SELECT DISTINCT snapshot, rule_id FROM appraisals, rule_catalog WHERE active",
    )
    assert_same_rows([row[:2] for row in scores], expected_keys)
    tested = [row for row in scores if row.tested]
    assert tested and all(
        row.passed and row.recall_rate == row.precision_rate == 1 for row in tested
    )
    assert not any(row.passed or row.detected for row in scores if not row.tested)


def test_untestable_rule_fails_without_affecting_other_rules(spark, tmp_path):
    large_amounts = {
        "works_value": "9999999949999000",
        "total_value": "9999999999999000",
    }
    rows = [
        appraisal(
            n, district="unlisted", **(large_amounts if n % 2 else {"currency": "EUR"})
        )
        for n in range(1, 400)
    ]
    folder = portfolios.write(tmp_path / "in", appraisals=rows)
    assert (
        cli.main(
            [
                "test-rules",
                "--input",
                folder,
                "--output",
                str(tmp_path / "out"),
                "--weight",
                "PER-001=2",
            ]
        )
        == 1
    )
    scores = injection.evaluate_detection(
        Portfolio.read(spark, folder), Store(spark, str(tmp_path / "out")).latest()
    ).collect()
    assert {(row.rule_id, row.tested) for row in scores if not row.passed} == {
        ("R06", False),
        ("R07", False),
    }


def test_rule_testing_fails_on_empty_input(spark, tmp_path):
    folder = portfolios.write(tmp_path / "in")
    assert (
        cli.main(["test-rules", "--input", folder, "--output", str(tmp_path / "out")])
        == 1
    )


def test_round_trip_detects_broken_rule(spark, sample_dir, tmp_path, monkeypatch):
    portfolio = Portfolio.read(spark, sample_dir)
    version = injection.plant_defects(portfolio, Store(spark, str(tmp_path)))
    injected = version.read("planted").collect()
    assert {row.recipe for row in injected} == {
        recipe.name for recipe in injection.build_recipes(portfolio.policy)
    }
    assert (
        version.read("damaged")
        .where("size(defects) = 0")
        .drop("defects")
        .exceptAll(portfolio.appraisals)
        .isEmpty()
    )
    rule_combinations = {
        tuple(rule_ids[:2])
        for (rule_ids,) in version.read("damaged").select("defects.rule_id").collect()
    }
    assert rule_combinations >= set(
        product(injection.ADVISORY_RULES, injection.BLOCKING_RULES)
    )
    assert (
        injection.evaluate_detection(portfolio, version).where("NOT passed").isEmpty()
    )

    lenient_rules = rules.standard_rules(Policy(max_age_months=40))
    monkeypatch.setattr(validator, "standard_rules", lambda policy: lenient_rules)
    assert {
        row.rule_id
        for row in injection.evaluate_detection(portfolio, version)
        .where("NOT passed")
        .collect()
    } == {"R08"}


def relative_error_vs_type_medians(spark, folder: str) -> float:
    predictions = models.land_value_model(spark, folder).toPandas()
    log_price = np.log(predictions.land_unit_value.astype(float))
    baseline_error = (
        (
            log_price
            - log_price.groupby(
                [predictions.currency, predictions.property_type.fillna("")]
            ).transform("median")
        )
        .abs()
        .median()
    )
    return np.log(predictions.value_ratio).abs().median() / baseline_error


def test_land_value_model_beats_type_median_baseline(spark, sample_dir):
    assert relative_error_vs_type_medians(spark, sample_dir) <= 0.45


def test_land_value_model_handles_high_cardinality_property_types(spark, tmp_path):
    rng = np.random.default_rng(3)
    districts = portfolios.lookups()["districts"]
    base_log_prices = rng.uniform(5, 13, 300)
    rows = []
    for serial, (type_idx, district_idx) in enumerate(
        rng.integers([300, 3], size=(3000, 2))
    ):
        price = math.exp(
            base_log_prices[type_idx] + 0.6 * district_idx + rng.normal(0, 0.05)
        )
        location = dict(
            zip(("province", "canton", "district"), districts[district_idx])
        )
        rows.append(
            appraisal(
                serial,
                property_type=f"type {type_idx}",
                land_unit_value=f"{price:.2f}",
                **location,
            )
        )
    assert (
        relative_error_vs_type_medians(
            spark, portfolios.write(tmp_path, appraisals=rows)
        )
        <= 0.6
    )


@pytest.mark.parametrize("count", [2, 4])
def test_land_value_model_handles_few_ids_in_same_hash_bucket(spark, tmp_path, count):
    same_bucket_rows = (
        spark.range(99)
        .where("xxhash64(format_string('AV-2026-%06d', id)) & 2 = 0")
        .take(count)
    )
    folder = portfolios.write(
        tmp_path, appraisals=[appraisal(row.id) for row in same_bucket_rows]
    )
    predictions = [
        row.expected_value for row in models.land_value_model(spark, folder).collect()
    ]
    assert predictions == pytest.approx([100_000] * count)


def test_land_value_model_has_no_target_leakage(spark, hostile_dir):
    portfolio = Portfolio.read(spark, hostile_dir)
    before = {
        row.appraisal_id: row.expected_value
        for row in land_value.predict_land_values(portfolio).collect()
    }
    expected_ids = run_sql(
        hostile_dir,
        """SELECT appraisal_id FROM judged
        WHERE snapshot = '2026-04' AND id_rows = 1 AND currency IN ('CRC', 'USD') AND read_land_unit_value > 0""",
    )
    assert set(before) == {key for (key,) in expected_ids} and all(
        0 < value < math.inf for value in before.values()
    )
    repriced_id = max(key for key in before if key.startswith("AV-"))
    repriced_df = with_columns(
        portfolio.appraisals,
        land_unit_value=f"if(appraisal_id = '{repriced_id}', '9999999', land_unit_value)",
    )
    rescored_df = land_value.predict_land_values(
        portfolio.replacing(appraisals=repriced_df)
    )
    after = {row.appraisal_id: row.expected_value for row in rescored_df.collect()}
    assert after[repriced_id] == pytest.approx(
        before[repriced_id], rel=1e-9
    ) and after != pytest.approx(before, rel=1e-3)


def test_defect_risk_beats_base_rate_without_target_leakage(spark, sample_dir):
    portfolio = Portfolio.read(spark, sample_dir)
    latest_snapshot = portfolio.snapshots[-1]
    cases = run_sql(
        sample_dir,
        """SELECT snapshot, appraisal_id, parcel_id, [snapshot, appraisal_id, parcel_id]
            IN (SELECT [snapshot, appraisal_id, parcel_id] FROM known_defects) IS TRUE
        FROM judged GROUP BY ALL""",
    )
    predictions = models.defect_risk_model(spark, sample_dir).collect()
    assert {row[:2] for row in predictions} == {
        case[1:3] for case in cases if case[0] == latest_snapshot
    }
    base_rate = np.mean([case[3] for case in cases if case[0] != latest_snapshot])
    baseline_error = np.mean([(base_rate - row.logged) ** 2 for row in predictions])
    assert (
        np.mean([(row.risk - row.logged) ** 2 for row in predictions])
        <= 0.7 * baseline_error
    )

    without_latest_labels = portfolio.replacing(
        known_defects=portfolio.table("known_defects").where(
            f"snapshot != '{latest_snapshot}'"
        )
    )
    risks = {
        row[:2]: row.risk
        for row in defects.predict_defect_risk(
            Validator(without_latest_labels)
        ).collect()
    }
    assert risks == pytest.approx({row[:2]: row.risk for row in predictions}, abs=1e-6)


def test_defect_risk_model_scores_all_edge_cases(spark, hostile_dir):
    cases = run_sql(
        hostile_dir,
        "SELECT DISTINCT appraisal_id, parcel_id FROM judged WHERE snapshot = '2026-04'",
    )
    predictions = models.defect_risk_model(spark, hostile_dir).collect()
    assert_same_rows([row[:2] for row in predictions], cases)
    assert all(0 <= row.risk <= 1 for row in predictions)


def get_verified_persistence_rows(spark, folder: str) -> list:
    """Return the persistence model's rows after checking their keys and outcomes against the reference SQL."""
    rows = models.persistence_model(spark, folder).collect()
    with connect(folder) as connection:
        expected = connection.sql(
            plain_sql.inline_dependencies(
                """-- uses: collateral
                WITH ids AS (
                    SELECT snapshot, snapshot_key, appraisal_id, bool_or(flagged) AS flagged
                    FROM collateral WHERE NOT no_appraisal_id GROUP BY ALL
                )
                SELECT a.snapshot, a.appraisal_id, b.flagged FROM ids a
                LEFT JOIN ids b ON b.appraisal_id = a.appraisal_id AND b.snapshot_key = a.snapshot_key + 1
                WHERE a.flagged AND a.snapshot_key >= (SELECT max(snapshot_key) - 1 FROM ids)"""
            )
        ).fetchall()
    assert_same_rows([row[:3] for row in rows], expected)
    return rows


def test_persistence_model_scores_all_edge_cases(spark, hostile_dir):
    assert all(
        0 <= row.persist_chance <= 1
        for row in get_verified_persistence_rows(spark, hostile_dir)
    )


def test_persistence_model_meets_minimum_auc(spark, sample_dir):
    rows = get_verified_persistence_rows(spark, sample_dir)
    persisted_scores, resolved_scores = (
        np.array([row.persist_chance for row in rows if row.persisted is outcome])
        for outcome in (True, False)
    )
    assert (
        np.mean(np.sign(persisted_scores[:, None] - resolved_scores)) / 2 + 0.5 >= 0.62
    )

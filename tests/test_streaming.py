"""Test that streaming results match batch results across stops, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pledgelens import Validator
from pledgelens.operators import lookups
from pledgelens.sources.store import Store
from pledgelens.streaming import batches, duplicates, exposure, incidents, register
from pledgelens.warehouse import marts, views
from tests import portfolios
from tests.comparing import assert_same_rows
from tests.portfolios import appraisal, loan


class LandingZone:
    """A source directory that is streamed one file per micro-batch."""

    def __init__(self, spark, root: Path, table: str):
        self.folder = root / f"arriving-{table}"
        self.table = table
        self.folder.mkdir()
        self.stream = batches.read_file_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def drop(self, rows: list) -> None:
        pq.write_table(
            portfolios.as_arrow(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def store(spark, tmp_path, monkeypatch) -> Store:
    """Return a store that compacts after two batches and fails the query once, right after its second commit."""
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    store = Store(spark, str(tmp_path / "store"))

    def commit_then_fail(version):
        Store.commit(store, version)
        if version.number == 2:
            raise RuntimeError("stopped before Spark could record the batch")

    store.commit = commit_then_fail
    return store


def run_until_caught_up(start_query) -> None:
    """Run a streaming query over all available input, restarting it once if the injected failure occurs."""
    try:
        start_query().awaitTermination()
    except StreamingQueryException as error:
        assert "stopped before Spark" in str(error)
        start_query().awaitTermination()


def test_incidents_are_written_exactly_once(spark, tmp_path):
    tables = portfolios.make_adversarial_tables()
    validator = Validator(portfolios.build(spark, tmp_path / "in", **tables))
    landing = LandingZone(spark, tmp_path, "appraisals")
    output_dir = str(tmp_path / "live")
    for start in range(2):
        landing.drop(tables["appraisals"][start::2])
        incidents.report_incidents(
            landing.stream, validator, output_dir
        ).awaitTermination()
    expected_df = validator.incidents(validator.validate(evidence=True)).filter(
        "rule_id NOT IN ('R01', 'R10')"
    )
    assert_same_rows(
        incidents.read_incidents(spark, output_dir).collect(), expected_df.collect()
    )


def test_stream_supports_lookups_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 1)
    validator = Validator(portfolios.build(spark, tmp_path / "in"))
    landing = LandingZone(spark, tmp_path, "appraisals")
    output_dir = str(tmp_path / "live")
    landing.drop([appraisal(1), appraisal(2, latitude="10.5")])
    incidents.report_incidents(landing.stream, validator, output_dir).awaitTermination()
    assert [
        row.rule_id for row in incidents.read_incidents(spark, output_dir).collect()
    ] == ["R06"]


def test_duplicates_are_counted_across_micro_batches(spark, tmp_path, store):
    landing = LandingZone(spark, tmp_path, "appraisals")
    input_batches = [
        [
            appraisal(1),
            appraisal(2, parcel_id=None),
            appraisal(3),
            *[appraisal(appraisal_id="N/A")] * 2,
        ],
        [appraisal(1), appraisal(3, snapshot="2026-04")],
        [appraisal(1), appraisal(2, parcel_id="")],
    ]
    for rows in input_batches:
        landing.drop(rows)
        run_until_caught_up(lambda: duplicates.watch_duplicates(landing.stream, store))
    expected = [
        ("2026-03", "AV-2026-000001", 3, False),
        ("2026-03", "AV-2026-000002", 2, True),
    ]
    assert_same_rows(duplicates.read_duplicates(store).collect(), expected)
    assert (
        "RocksDBStateStoreProvider"
        in (Path(store.root) / "progress" / "offsets" / "0").read_text()
    )


def test_late_row_does_not_overwrite_newer_row(spark, tmp_path, store):
    landing = LandingZone(spark, tmp_path, "appraisals")
    input_batches = [
        [appraisal(1, total_value="3"), appraisal(2), *[appraisal(3)] * 2],
        [
            appraisal(1, snapshot="2026-01", total_value="1"),
            appraisal(appraisal_id=None),
        ],
        [appraisal(2), appraisal(3, snapshot="2026-04", total_value="4")],
    ]
    for rows in input_batches:
        landing.drop(rows)
        run_until_caught_up(lambda: register.maintain_register(landing.stream, store))
    register_df = register.read_register(store).selectExpr(
        "right(appraisal_id, 1)",
        "first_snapshot",
        "last_snapshot",
        "rows_in_last",
        "int(total_value)",
    )
    expected = [
        ("1", "2026-01", "2026-03", 1, 3),
        ("2", "2026-03", "2026-03", 2, None),
        ("3", "2026-03", "2026-04", 1, 4),
    ]
    assert_same_rows(register_df.collect(), expected)
    assert register.read_quarantine(store).count() == 1


def test_duplicate_appraisal_id_retracts_balance_from_exposure(spark, tmp_path, store):
    validator = Validator(portfolios.build(spark, tmp_path / "in"))
    appraisals = LandingZone(spark, tmp_path, "appraisals")
    loans = LandingZone(spark, tmp_path, "loans")
    steps = [
        (loans, [loan(1), loan(2)], []),
        (appraisals, [appraisal(1)], [("RELIABLE", 1, 1, 1_000_000)]),
        (loans, [loan(1)], [("RELIABLE", 1, 1, 2_000_000)]),
        (appraisals, [appraisal(1)], [("UNRELIABLE", 2, 0, None)]),
    ]
    for landing, rows, expected in steps:
        landing.drop(rows)
        run_until_caught_up(
            lambda: exposure.track_exposure(
                appraisals.stream, loans.stream, validator, store
            )
        )
        assert_same_rows(
            exposure.read_exposure(store).drop("snapshot", "currency").collect(),
            expected,
        )


def test_upsert_table_lookup_scans_only_pages_with_requested_keys(spark, tmp_path):
    upsert_table = batches.BucketedUpsertTable(
        "ids", lambda df: df, ("snapshot", "appraisal_id")
    )
    snapshot_df = spark.range(0, 200_000, 1, 2).selectExpr(
        "'2026-03' AS snapshot", "string(id) AS appraisal_id"
    )
    draft = Store(spark, str(tmp_path)).draft()
    draft.notes["batch_id"] = 0
    upsert_table.upsert(draft, snapshot_df)
    matched_df = upsert_table.find(
        draft, snapshot_df.filter("appraisal_id IN ('7', '70000', '170000')")
    )
    assert sorted(row.appraisal_id for row in matched_df.collect()) == [
        "170000",
        "7",
        "70000",
    ]
    scans = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .collectLeaves()
    )
    assert scans.head().metrics().apply("numOutputRows").value() < 15_000


def test_micro_batch_regrades_only_affected_rows(spark, tmp_path, monkeypatch):
    rule_catalog = portfolios.catalog(R10={"active": True})
    validator = Validator(
        portfolios.build(spark, tmp_path / "in", rule_catalog=rule_catalog)
    )
    appraisals = LandingZone(spark, tmp_path, "appraisals")
    loans = LandingZone(spark, tmp_path, "loans")
    store = Store(spark, str(tmp_path / "store"))
    regraded_ids = []
    original_updated = exposure._updated

    def spy_on_updated(totals, before, *args):
        regraded_ids.extend(row.appraisal_id[-2:] for row in before.cells.collect())
        return original_updated(totals, before, *args)

    monkeypatch.setattr(exposure, "_updated", spy_on_updated)
    placeholders = [
        appraisal(100 + n, appraisal_id="AV-0000-000000", latitude="0", longitude="0")
        for n in range(9)
    ]
    loans.drop([loan(2)])
    for rows in (
        [appraisal(n) for n in range(1, 50)],
        [appraisal(1), appraisal(60, latitude="10.000001")],
    ):
        appraisals.drop(rows + placeholders)
        exposure.track_exposure(
            appraisals.stream, loans.stream, validator, store
        ).awaitTermination()
    assert sorted(regraded_ids) == ["01", "02"]
    expected = [
        ("RELIABLE", 47, 0, None),
        ("REVIEW", 2, 1, 1_000_000),
        ("UNRELIABLE", 20, 0, None),
    ]
    assert_same_rows(
        exposure.read_exposure(store).drop("snapshot", "currency").collect(), expected
    )


@pytest.mark.parametrize("location_rule", [False, True])
def test_streaming_exposure_matches_batch_result(spark, tmp_path, store, location_rule):
    tables = {
        **portfolios.make_adversarial_tables(),
        "rule_catalog": portfolios.catalog(R10={"active": location_rule}),
    }
    portfolio = portfolios.build(spark, tmp_path / "in", **tables)
    landings = [
        LandingZone(spark, tmp_path, table) for table in ("appraisals", "loans")
    ]
    for landing in landings:
        rows = random.Random(1).sample(
            tables[landing.table], len(tables[landing.table])
        )
        for start in range(3):
            landing.drop(rows[start::3])
    run_until_caught_up(
        lambda: exposure.track_exposure(
            *(landing.stream for landing in landings), Validator(portfolio), store
        )
    )
    actual_df = exposure.read_exposure(store)
    assert_same_rows(
        actual_df.collect(),
        marts.exposure_by_reliability(views.exposure(portfolio))
        .select(*actual_df.columns)
        .collect(),
    )

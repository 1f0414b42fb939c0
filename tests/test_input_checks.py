"""Check that inputs that would corrupt results fail the job, and that control totals detect a broken validator."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pledgelens import Portfolio, Validator, cli
from pledgelens.errors import MissingInput
from pledgelens.plans.workspace import Workspace
from pledgelens.schemas import TABLE_SCHEMAS
from pledgelens.sources import parquet_files
from pledgelens.sources.csv_files import write_csv
from pledgelens.sources.store import Store
from pledgelens.streaming import batches, register
from pledgelens.validation.queries import validation_control, validator_coherence
from tests import portfolios
from tests.comparing import get_physical_plan
from tests.portfolios import appraisal, loan


@pytest.mark.parametrize(
    ("table", "column"),
    [("rule_catalog", "severity"), ("loans", "balance"), ("appraisals", "total_value")],
)
def test_missing_column_fails_close_before_publishing(
    spark, tmp_path, caplog, table, column
):
    folder = portfolios.write(tmp_path / "in", appraisals=[appraisal()], loans=[loan()])
    path = f"{folder}/{table}.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns({column: f"{column} (old)"}), path
    )
    assert (
        cli.main(["close", "--input", folder, "--output", str(tmp_path / "out")]) == 2
    )
    assert f"the table {table} lacks the column {column}" in caplog.text
    assert not Workspace(spark, str(tmp_path / "out")).release().tables


@pytest.mark.parametrize("max_footers", [0, parquet_files.MAX_FOOTERS])
def test_schema_check_covers_every_file_and_accepts_partition_columns(
    spark, tmp_path, monkeypatch, max_footers
):
    monkeypatch.setattr(parquet_files, "MAX_FOOTERS", max_footers)
    arrow_table = portfolios.as_arrow("loans", [loan()]).drop_columns("snapshot")
    partition_dir = tmp_path / "in put" / "loans.parquet" / "snapshot=2026-03"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table.rename_columns({"status": "STATUS"}), partition_dir / "a.parquet"
    )
    assert (
        Portfolio.read(spark, str(tmp_path / "in put")).loans.first().asDict() == loan()
    )
    pq.write_table(arrow_table.drop_columns("status"), partition_dir / "b.parquet")
    with pytest.raises(MissingInput, match="lacks the column status in .*b.parquet"):
        Portfolio.read(spark, str(tmp_path / "in put")).table("loans")


def test_schema_check_reads_no_rows_from_files_with_all_columns(spark, sample_dir):
    invalid_files_df = parquet_files.find_files_missing_columns(
        spark, f"{sample_dir}/loans.parquet", TABLE_SCHEMAS["loans"]
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert invalid_files_df.collect() == []
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan = invalid_files_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numFiles").value() == 1
        and scan.metrics().apply("numOutputRows").value() == 0
    )


def test_stream_fails_on_new_file_with_missing_column(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = batches.read_file_stream(spark, str(tmp_path / "in"), "appraisals")
    store = Store(spark, str(tmp_path / "out"))
    arrow_table = portfolios.as_arrow("appraisals", [appraisal()])
    pq.write_table(arrow_table.drop_columns("currency"), tmp_path / "in" / "a.parquet")
    with pytest.raises(
        StreamingQueryException, match="the table appraisals lacks the column currency"
    ):
        register.maintain_register(stream, store).awaitTermination()
    assert not store.latest().tables


def test_csv_extracts_are_parsed_once(spark, tmp_path):
    appraisals_df = portfolios.build(
        spark, tmp_path / "parquet", appraisals=[appraisal()]
    ).appraisals
    write_csv(appraisals_df, str(tmp_path / "csv" / "appraisals.csv"))
    staged_df = Portfolio.read(spark, str(tmp_path / "csv")).appraisals
    assert "FileScan csv" not in get_physical_plan(staged_df)
    assert staged_df.collect() == appraisals_df.collect()


def test_control_totals_count_emitted_incidents(spark, tmp_path, monkeypatch):
    folder = portfolios.write(
        tmp_path, appraisals=[appraisal(1), appraisal(2, purpose=None)]
    )
    original_incidents = Validator.incidents
    monkeypatch.setattr(
        Validator, "incidents", lambda *args: original_incidents(*args).limit(0)
    )
    assert [
        row.rule_id
        for row in validator_coherence(spark, folder).filter("NOT coherent").collect()
    ] == ["R02"]
    assert validation_control(spark, folder).first().incidents == 0

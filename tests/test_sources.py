"""Test CSV ingestion, sorted exports, the versioned store and the scratch directory."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from pledgelens import Portfolio, Validator
from pledgelens.errors import InvalidInput, MissingInput
from pledgelens.operators.reshape import create_literal_df
from pledgelens.plans.intake import load_loans
from pledgelens.schemas import (
    APPRAISAL_COLUMNS,
    APPRAISAL_FIELDS,
    LOAN_COLUMNS,
    TABLE_SCHEMAS,
    build_string_schema,
)
from pledgelens.sources import scratch
from pledgelens.sources.csv_files import read_csv, read_deliveries, write_csv
from pledgelens.sources.sorted_csv import export_sorted, read_export
from pledgelens.sources.store import Store
from tests import portfolios
from tests.comparing import assert_same_rows
from tests.portfolios import appraisal, loan

# Synthetic strings that CSV readers and writers often mishandle, such as
# quotes, backslashes, line breaks, delimiters and very long values.
EDGE_CASE_STRINGS = [
    *portfolios.EDGE_CASE_TEXT,
    '"',
    '""',
    '"a',
    "a\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    ",",
    " , ",
    "null",
    "x" * 9000,
]


def deliver(
    path: Path,
    rows: list[dict],
    columns=APPRAISAL_FIELDS,
    line_end: str = "\n",
    encoding: str = "utf-8",
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)


def as_read(row: dict) -> tuple:
    return tuple(row.get(column) or None for column in APPRAISAL_COLUMNS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_deliveries_maps_columns_by_header_and_preserves_text(
    spark, tmp_path, line_end
):
    march = [
        appraisal(n, appraisal_id=text, purpose=text, appraiser_id=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    march += [{"snapshot": "2026-03"}] * 2
    april = [appraisal(n, snapshot="2026-04") for n in range(4)]
    deliver(tmp_path / "appraisals_2026_03.csv", march, line_end=line_end)
    deliver(
        tmp_path / "appraisals_2026_04.csv" / "a.csv",
        april[:2],
        APPRAISAL_FIELDS[::-1],
        line_end,
        "utf-8-sig",
    )
    deliver(
        tmp_path / "appraisals_2026_04.csv" / "b.csv",
        april[2:],
        ["remark", *APPRAISAL_FIELDS],
        line_end,
    )
    (tmp_path / "notes.txt").write_text("not a delivery")
    assert_same_rows(
        read_deliveries(spark, str(tmp_path)).collect(), map(as_read, march + april)
    )


def test_csv_round_trip(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_STRINGS]
    write_csv(
        create_literal_df(spark, {"a": "STRING", "b": "STRING"}, rows),
        str(tmp_path / "out"),
    )
    actual = read_csv(
        spark, str(tmp_path / "out"), build_string_schema(["a", "b"])
    ).collect()
    assert_same_rows(actual, [(a or None, b or None) for a, b in rows])


def test_directory_without_deliveries_is_rejected(spark, tmp_path):
    with pytest.raises(MissingInput, match="no appraisals_YYYY_MM"):
        read_deliveries(spark, str(tmp_path))


@pytest.mark.parametrize(
    "name", ["appraisals_2026_13.csv", "appraisals_2026_3.csv", "appraisals_final.csv"]
)
def test_filename_without_valid_month_is_rejected(spark, tmp_path, name):
    deliver(tmp_path / name, [appraisal()])
    with pytest.raises(InvalidInput, match=name):
        read_deliveries(spark, str(tmp_path))


def test_missing_field_error_names_field_and_file(spark, tmp_path):
    deliver(tmp_path / "appraisals_2026_03.csv" / "good.csv", [appraisal()])
    deliver(
        tmp_path / "appraisals_2026_03.csv" / "short.csv",
        [appraisal()],
        APPRAISAL_FIELDS[:-1],
    )
    with pytest.raises(MissingInput, match="short.csv lacks the field appraiser_id"):
        read_deliveries(spark, str(tmp_path))


def test_portfolio_loads_from_csv_only_inputs(spark, tmp_path):
    for name, rows in portfolios.lookups().items():
        deliver(
            tmp_path / f"{name}.csv",
            portfolios.as_arrow(name, rows).to_pylist(),
            TABLE_SCHEMAS[name].names,
        )
    deliver(tmp_path / "appraisals_2026_03.csv", [appraisal()])
    portfolio = Portfolio.read(spark, str(tmp_path))
    actual = (
        Validator(portfolio)
        .validate()
        .select("snapshot", "r06", "r07", "level")
        .first()
    )
    assert actual == ("2026-03", "PASS", "PASS", "RELIABLE")
    with pytest.raises(MissingInput, match="loans"):
        portfolio.table("loans")


def test_load_loans_converts_malformed_values_to_null(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(MissingInput):
        load_loans(str(tmp_path / "loans.csv"), store)
    deliver(
        tmp_path / "loans.csv",
        [loan(1, balance="12,5", disbursed_on="soon"), loan(2, balance=" -1e2")],
        LOAN_COLUMNS,
    )
    load_loans(str(tmp_path / "loans.csv"), store)
    actual = (
        store.latest()
        .read("loans")
        .selectExpr("loan_id", "int(balance)", "string(disbursed_on)")
        .collect()
    )
    assert_same_rows(
        actual, [("CR-000001", None, None), ("CR-000002", -100, "2026-02-01")]
    )


def test_export_is_sorted_deterministic_and_overwrites_previous_export(
    spark, tmp_path, at_scale
):
    store = Store(spark, str(tmp_path))
    df = spark.range(500).selectExpr(
        "nullif(id % 7, 3) AS a",
        "CAST(id % 11 * 1e9 AS DECIMAL(38, 4)) AS b",
        "date'2026-03-05' AS c",
    )

    def read_data_lines(path: str) -> list[str]:
        return [
            line
            for file in sorted(Path(path).glob("part-*"))
            for line in file.read_text().splitlines()[1:]
        ]

    first_export = read_data_lines(export_sorted(df, store, "numbers"))
    assert first_export == read_data_lines(
        export_sorted(df.repartition(3), store, "numbers")
    )
    assert first_export[-1] == ",10000000000.0000,2026-03-05"
    expected = sorted(df.collect(), key=lambda row: (row.a is None, row.a, row.b))
    assert_same_rows(
        read_export(store, "numbers").collect(),
        [(n, *row) for n, row in enumerate(expected, 1)],
    )
    export_sorted(df.limit(2), store, "numbers")
    assert read_export(store, "numbers").count() == 2


def test_readers_see_only_committed_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path), "the test job")
    first_draft = store.draft()
    first_draft.write("numbers", spark.range(1))
    with pytest.raises(MissingInput, match="run the test job first"):
        store.latest().read("numbers")
    store.commit(first_draft)

    second_draft = store.latest().successor()
    concurrent_draft = store.latest().successor()
    second_draft.write("numbers", spark.range(2), part="more")
    concurrent_draft.write("numbers", spark.range(9))
    assert store.latest().read("numbers").count() == 1
    store.commit(second_draft)
    with pytest.raises(FileExistsError):
        store.commit(concurrent_draft)
    assert store.latest().read("numbers").count() == 3
    assert [Path(path).name for path in store.unused_folders()] == [
        Path(concurrent_draft.path("numbers")).name
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInput, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "x"
        )

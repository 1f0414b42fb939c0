"""Test consecutive releases and the diffs between them."""

from collections import Counter, defaultdict
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from pledgelens import cli
from pledgelens.errors import MissingInput
from pledgelens.plans import close, queries, release_diff
from pledgelens.plans.release_diff import COMPARED_TABLES, compare_releases
from pledgelens.plans.workspace import Workspace
from pledgelens.sources.store import Store
from tests import portfolios
from tests.comparing import assert_same_rows, count_shuffled_rows
from tests.portfolios import appraisal, loan

IGNORED_COLUMNS = ("priority", "observed", "expected", "detail")


def compute_expected_diff(before, after):
    for name, keys in COMPARED_TABLES.items():
        columns = [
            c
            for c in before.schema(name).names
            if c not in (*keys, *IGNORED_COLUMNS) and not c.endswith("_key")
        ]
        rows_by_key = defaultdict(lambda: ([], []))
        for side, release in enumerate((before, after)):
            for row in release.read(name).collect():
                key_values = [None if row[c] is None else str(row[c]) for c in keys] + [
                    None
                ] * (5 - len(keys))
                rows_by_key[tuple(key_values)][side].append(
                    tuple(row[c] for c in columns)
                )
        for key_values, (old, new) in rows_by_key.items():
            if Counter(old) != Counter(new):
                changed = [
                    c
                    for c, a, b in zip(columns, zip(*old), zip(*new))
                    if Counter(a) != Counter(b)
                ]
                change_kind = (
                    "CHANGED" if old and new else "ADDED" if new else "REMOVED"
                )
                yield name, *key_values, change_kind, len(old), len(new), (
                    "; ".join(changed) if old and new else None
                )


def test_diff_after_lookup_edits_matches_brute_force(spark, tmp_path, monkeypatch):
    tables = portfolios.make_adversarial_tables()
    input_dir = portfolios.write(tmp_path, **tables)
    revised_lookups = {
        "districts": [
            ("A", "A", "A", "COAST", 9.0, -84.0, 1.0, True),
            *tables["districts"][1:],
        ],
        "value_bands": tables["value_bands"][:2],
        "rule_catalog": portfolios.catalog(R01={"active": False}, R09={"active": True}),
    }
    for name, rows in revised_lookups.items():
        pq.write_table(
            portfolios.as_arrow(name, rows), tmp_path / f"revised_{name}.parquet"
        )
    releases = []
    monkeypatch.setattr(
        queries,
        "compare_releases",
        lambda *args: releases.extend(args) or compare_releases(*args),
    )
    changes = queries.release_diff(spark, input_dir).collect()
    assert {row.change_kind for row in changes} == {"ADDED", "REMOVED", "CHANGED"}
    assert_same_rows(changes, compute_expected_diff(*releases))
    assert not any(release.store.latest().tables for release in releases)


def test_rejected_run_can_be_compared_with_published_release(spark, tmp_path):
    first = portfolios.build(
        spark, tmp_path / "first", appraisals=[appraisal(1)], loans=[loan(1)]
    )
    second = portfolios.build(
        spark,
        tmp_path / "second",
        appraisals=[appraisal(1), appraisal(2, district="misspelt")],
        loans=[loan(1)],
        appraisers=[("PER-000", True), *portfolios.lookups()["appraisers"]],
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    runs_df = close.rebuild_sequentially(
        [first, second], workspace, ["fact_collateral"]
    ).drop("table_name")
    assert_same_rows(
        runs_df.collect(), [(1, True, 1, "2026-03", 1), (2, False, 1, "2026-03", 1)]
    )

    assert (
        cli.main(
            [
                "diff",
                "1",
                "built:2",
                "--input",
                str(tmp_path / "out"),
                "--output",
                str(tmp_path / "diff"),
            ]
        )
        == 0
    )
    changes = (
        spark.read.parquet(str(tmp_path / "diff"))
        .filter("table_name = 'fact_collateral'")
        .collect()
    )
    assert [(row.key_2, row.change_kind) for row in changes] == [
        ("AV-2026-000002", "ADDED")
    ]
    assert cli.main(["diff", "1", "2", "--input", str(tmp_path / "out")]) == 2
    with pytest.raises(MissingInput, match="holds no table"):
        compare_releases(workspace.release(), workspace.warehouse.draft())


def test_only_changed_keys_are_compared_at_column_level(spark, tmp_path, monkeypatch):
    for name in set(COMPARED_TABLES) - {"fact_collateral"}:
        monkeypatch.delitem(COMPARED_TABLES, name)
    edits = {
        "moved to a null": ([("x", None)], [(None, "x")]),
        "crossed": ([("x", "1"), ("y", "2")], [("x", "2"), ("y", "1")]),
        "copied twice": ([("x", "1")], [("x", "1")] * 3),
        "reordered": ([("x", "1"), ("y", "2")], [("y", "2"), ("x", "1")]),
        "removed": ([("x", "1")] * 2, []),
        "added": ([], [(None, None)]),
        None: ([("x", "1"), ("z", "9")], [("x", "2"), ("z", "9")]),
    }
    releases = [Store(spark, str(tmp_path)).draft() for _ in range(2)]
    for side, release in enumerate(releases):
        rows = [
            ("2026-03", key, None, *values)
            for key, sides in edits.items()
            for values in sides[side]
        ]
        rows += [("2026-03", str(serial), "p", "x", "1") for serial in range(1000)]
        schema = "snapshot STRING, appraisal_id STRING, parcel_id STRING, purpose STRING, currency STRING"
        release.write("fact_collateral", spark.createDataFrame(rows, schema))
    monkeypatch.setattr(
        release_diff, "spooled", spool_spy := Mock(wraps=release_diff.spooled)
    )
    diff_df = compare_releases(*releases)
    assert_same_rows(diff_df.collect(), compute_expected_diff(*releases))
    assert (
        count_shuffled_rows(diff_df) + count_shuffled_rows(*spool_spy.call_args.args)
        < 100
    )

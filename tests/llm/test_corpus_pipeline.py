"""Tests for the corpus pipeline, using a synthetic corpus with low-quality text, duplicates and benchmark leaks."""

import random

import pytest

import corpus_pipeline
from pledgelens.llm import queries
from pledgelens.sources.scratch import spooled
from tests.llm.corpora import with_conflicting_columns, prose, words

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    benchmark_text = prose(rng, 30)
    rows = [
        (n, prose(rng, rng.randint(40, 150), lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    rows += [(100, prose(rng, 30_000), None), (None, prose(rng, 60), "aa")]
    rows += [(n, " >> ".join(words(rng, 50)), "aa") for n in range(200, 250)] + [
        (250, None, None),
        (251, "", "aa"),
    ]
    rows += [(300, prose(rng, 120, "cc"), None)]
    rows += [rows[0], (400, *rows[1][1:]), (401, f"{rows[2][1]} Ka.", "aa")]
    rows += [(500, f"{prose(rng, 50)} {benchmark_text} {prose(rng, 50)}", "aa")]
    labels = [(n, int(n < 100)) for n in (*range(90), *range(200, 245))]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA),
            "score",
            "rejected",
            "row",
            "row_key",
            "a.b",
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = queries.table(spark, folder, "documents")
    columns = docs.columns
    remaining_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(200, 252), [300], [400, 401], [500]]
    ):
        docs = spooled(stage(spark, docs, folder))
        remaining_ids -= set(dropped_ids)
        assert docs.columns == columns
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert docs.count() == len(remaining_ids) == 102


def test_pipeline_packs_each_clean_document_once(spark, folder):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).filter("piece = 0").collect()
    ]
    assert len(packed_ids) == 102 and set(packed_ids) == {None, *range(101)}


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).collect() == []

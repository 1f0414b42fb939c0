"""Tests for the text quality classifier. The low-quality texts defined here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from pledgelens.llm import quality, queries
from tests.llm.corpora import with_conflicting_columns, documents, prose, words

JUNK_GENERATORS = [
    lambda rng: " >> ".join(words(rng, 60)),
    lambda rng: " ".join(words(rng, 3) * 30),
    lambda rng: " ".join(
        f"{word.upper()}{rng.randrange(999)}" for word in words(rng, 50)
    ),
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            (
                JUNK_GENERATORS[n % 3](rng)
                if n % 4 == 0
                else prose(rng, rng.randint(5, 150))
            ),
        )
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(500)]
    return quality.fit_quality_model(
        documents(spark, rows), labels(spark, label_rows), max_labelled=300
    )


def test_separates_unseen_high_and_low_quality_texts(model):
    rng = random.Random(10)
    assert len(model.labels) == 300
    assert (
        model.scores([prose(rng, length) for length in (8, 40, 300, 60_000)]).min()
        >= 0.7
    )
    assert (
        model.scores(
            [generate_junk(rng) for generate_junk in JUNK_GENERATORS * 3]
        ).max()
        < 0.7
    )
    assert model.scores([prose(rng, 50) + JUNK_GENERATORS[0](rng) * 100])[0] < 0.7


def test_batched_knn_scores_match_brute_force(model):
    rng = random.Random(11)
    texts = [
        f"{prose(rng, rng.randint(5, 90))} {JUNK_GENERATORS[n % 3](rng)}"
        for n in range(30)
    ]
    for text, score in zip(texts, model.scores(texts, neighbours=20, sharpness=2)):
        vector = quality.latent_vector(
            quality.count_terms(text), model.idf, model.basis
        )
        dot_products = model.vectors.astype(int) @ vector.astype(int)
        is_neighbour = dot_products >= sorted(dot_products)[-20]
        assert score == pytest.approx(
            np.average(
                model.labels[is_neighbour], weights=dot_products[is_neighbour] ** 2
            )
        )
        assert score == model.scores([text], neighbours=20, sharpness=2)[0]


def test_handles_edge_case_labels_and_texts(spark):
    rows = [
        *((doc_id, "Same text.") for doc_id in (1, 1, 2)),
        (3, "other"),
        (4, None),
        (5, "odd"),
        (None, "no id"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 1),
        (5, None),
        (5, 7),
        (None, 1),
    ]
    train_df = with_conflicting_columns(
        documents(spark, rows), "label", "quality", "most", "stratum"
    )
    model = quality.fit_quality_model(
        train_df, with_conflicting_columns(labels(spark, label_rows), "text", "label")
    )
    assert sorted(model.labels) == [0, 1]
    test_df = documents(spark, [(1, "Same text."), (2, None), (3, ""), (None, " \n")])
    assert [
        row[0]
        for row in test_df.select(model.score(col("text"), neighbours=1)).collect()
    ] == [0.5, 0, 0, 0]


def test_model_without_labels_gives_non_empty_text_max_score(spark):
    assert quality.fit_quality_model(documents(spark, []), labels(spark, [])).scores(
        ["a", ""]
    ).tolist() == [1, 0]


def test_held_out_accuracy_on_sample_corpus_without_label_leakage(spark, sample_dir):
    docs_df, labels_df = (
        queries.table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    rows = queries.quality_scores(spark, sample_dir).collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
    flipped_labels_df = labels_df.withColumn(
        "quality", expr(f"if({queries.QUALITY_HELD_OUT}, 1 - quality, quality)")
    )
    refit_scores = dict(
        docs_df.select(
            "doc_id", queries.quality_score(docs_df, flipped_labels_df)
        ).collect()
    )
    assert refit_scores == pytest.approx({row.doc_id: row.score for row in rows})

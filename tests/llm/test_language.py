import random

import pytest
from pyspark.sql.functions import col

from pledgelens.llm import language, queries
from pledgelens.llm.term_vectors import build_training_sample
from tests.llm.corpora import with_conflicting_columns, documents, prose


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model in which language "aa" has a second script that needs its own centroid."""
    rng = random.Random(7)
    rows = [
        (n, prose(rng, rng.randint(20, 200), lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    rows += [(200 + n, to_greek_script(prose(rng, 80)), "aa") for n in range(20)]
    rows += [
        rows[0],
        (None, prose(rng, 30), "aa"),
        (300, None, "zz"),
        (301, "12", "zz"),
        (302, "ka", None),
    ]
    return language.fit_language_model(
        with_conflicting_columns(
            make_labelled_df(spark, rows), "label", "stratum", "draw", "slots"
        )
    )


def to_greek_script(text):
    return text.lower().translate(str.maketrans("aeiklmnoprstuv", "αεικλμνοπρστυβ"))


def test_detects_language_of_unseen_texts_at_any_length(model):
    rng = random.Random(8)
    for length in (3, 10, 100, 50_000):
        texts = [
            prose(rng, length),
            to_greek_script(prose(rng, length)),
            prose(rng, length, "bb"),
        ]
        assert [model.verdict(text)[::2] for text in texts] == [
            ("aa", False),
            ("aa", False),
            ("bb", False),
        ]


def test_rejects_unknown_language_but_reports_nearest_label(model):
    rng = random.Random(9)
    for text in [prose(rng, 20, "cc"), prose(rng, 500, "cc"), "日本語の文章です" * 5]:
        lang, score, rejected = model.verdict(text)
        assert lang in ("aa", "bb") and 0 <= score < 0.5 and rejected


def test_prediction_uses_full_text(model):
    rng = random.Random(10)
    assert model.verdict(f"{prose(rng, 2000, 'bb')} {prose(rng, 20_000)}")[0] == "aa"


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "12 – ½ 😀"), (4, "́"), (2, "")]
    )
    assert [
        tuple(row[0]) for row in docs_df.select(model.classify(col("text"))).collect()
    ] == [("und", 0, True)] * 5
    assert docs_df.limit(0).select(model.classify(col("text"))).collect() == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = language.fit_language_model(
        make_labelled_df(spark, [(1, "ka lo", "yy"), (2, "ka lo", "xx")])
    )
    assert tied_model.verdict("ka lo") == ("xx", pytest.approx(1), False)
    assert language.fit_language_model(make_labelled_df(spark, [])).verdict(
        "ka lo"
    ) == ("und", 0, False)


def test_training_sample_caps_each_language_and_keeps_all_rare_examples(spark):
    examples_df = spark.range(3000).selectExpr(
        "id AS doc_id", "concat('t', id) AS text", "if(id < 5, 'a', 'b') AS label"
    )
    sample_df = build_training_sample(
        examples_df.withColumn("stratum", col("label")), language.count_grams, 50
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {"a": 5, "b": 50}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = dict(
        queries.table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and len(is_correct) > len(rows) / 4
    assert sum(is_correct) >= 0.99 * len(is_correct)

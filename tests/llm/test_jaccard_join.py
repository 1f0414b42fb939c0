"""Tests for the Jaccard similarity join. The duplicates and near-duplicates defined here are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pledgelens.errors import InvalidInput
from pledgelens.llm import jaccard_join, queries
from pledgelens.llm.forest import LSHForest
from tests.llm.corpora import with_conflicting_columns, documents, prose, words


def shingles(text):
    tokens = text.lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def brute_force_jaccard_join(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    classes = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            link_counts.update([left_id, right_id])
            merged_class = classes[left_id] | classes[right_id]
            classes.update(dict.fromkeys(merged_class, merged_class))
    return sorted(
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in shingle_sets
    )


def make_variant(rng, original, n_edits):
    variant = list(original)
    for _ in range(n_edits):
        variant[rng.randrange(len(variant))] = f"x{rng.randrange(3)}"
    return variant


def test_classes_and_link_counts_match_brute_force(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 40)
    rng = random.Random(4)
    base_words = words(rng, 150)
    shared_prefix = words(rng, 60)
    texts = [make_variant(rng, base_words, rng.randint(0, 4)) for _ in range(200)]
    texts += [shared_prefix + words(rng, rng.randint(3, 40)) for _ in range(80)]
    texts += [
        [*shared_prefix, *(f"own{n}-{pos}" for pos in range((1, 7, 8, 14, 15)[n % 5]))]
        for n in range(60)
    ]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(60)] * 2
    texts.append(words(rng, 100))
    for _ in range(60):
        texts.append(make_variant(rng, texts[-1], 2))
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert sorted(
        map(tuple, jaccard_join.jaccard_join(documents(spark, rows)).collect())
    ) == brute_force_jaccard_join(rows)


def test_templated_documents_skip_pairwise_comparison(spark, monkeypatch):
    original_matched = jaccard_join._matched
    captured_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_matched",
        lambda df, *args: captured_dfs.append(df) or original_matched(df, *args),
    )
    template = prose(random.Random(6), 100)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} visitor', id) AS text"
    )
    assert jaccard_join.jaccard_join(docs_df).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]
    assert captured_dfs[0].count() < 10


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, queries.near_duplicate_classes(spark, sample_dir).collect())
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize("forest", [LSHForest(), LSHForest(target_recall=0.9, trees=8)])
def test_pairs_at_similarity_threshold_meet_target_recall(forest):
    n_matches = 0
    for pair_id in range(400):
        tokens = [f"w{pair_id}-{pos}" for pos in range(54)]
        shingle_sets = [
            forest.shingles(" ".join(span))
            for span in (tokens, tokens[:44], tokens[11:])
        ]
        links = list(zip(*forest.links(shingle_sets, np.ones((3, 3), bool))))
        assert links == (
            [(0, 1)]
            if (
                forest.branches(shingle_sets[0]) == forest.branches(shingle_sets[1])
            ).any()
            else []
        )
        n_matches += len(links)
    assert n_matches / 400 >= forest.target_recall - 0.03 * (forest.trees == 8)


def test_join_and_deduplication_handle_edge_cases(spark):
    rng = random.Random(5)
    long_text = prose(rng, 60_000)
    short_text = prose(rng, 50)
    rows = [
        (9, long_text),
        (8, f"{long_text} more"),
        (None, long_text.upper()),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
    ]
    rows += [
        (5, "A\tb "),
        (6, short_text),
        (6, short_text),
        (6, "a c"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "row_key",
        "row",
        "n_links",
        "first_row",
        "class_id",
        "_listed",
    )
    assert Counter(map(tuple, jaccard_join.jaccard_join(docs_df).collect())) == Counter(
        [
            (9, 8, 2),
            (8, 8, 2),
            (None, 8, 2),
            (1, 1, 0),
            (2, 2, 0),
            (3, 3, 0),
            (4, 4, 1),
            (5, 4, 1),
        ]
        + [(6, 6, 1), (6, 6, 1), (6, 6, 0), (None, None, 0)]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(tuple(row)[:2] for row in deduplicated_df.collect()) == Counter(
        rows[n] for n in (1, 3, 4, 5, 6, 8, 10, 11)
    )


def test_empty_input_returns_no_classes(spark):
    assert jaccard_join.jaccard_join(documents(spark, [])).collect() == []


def test_rejects_too_few_trees_for_target_recall():
    with pytest.raises(InvalidInput):
        LSHForest(trees=2)

import math
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgelens.llm import queries, top_k
from tests.llm.corpora import with_conflicting_columns

SPARSE_VECTORS = st.dictionaries(st.integers(0, 9), st.integers(-3, 3))


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def build_index(vectors):
    list_type = pa.list_(pa.int64())
    terms, weights = (
        pa.array([list(getter(vector)) for vector in vectors], list_type)
        for getter in (dict.keys, dict.values)
    )
    return top_k.InvertedIndex(
        pa.table({"vec_id": range(len(vectors)), "terms": terms, "weights": weights})
    )


def brute_force_top_k(rows, query_id, query, k):
    scores = [
        (vec_id, sum(weight * vector.get(term, 0) for term, weight in query.items()))
        for vec_id, vector in rows
    ]
    return sorted(
        (hit for hit in scores if hit[0] != query_id), key=lambda hit: (-hit[1], hit[0])
    )[:k]


def brute_force_search(rows, query_stride):
    vectors = [
        (vec_id, dict(enumerate(math.floor(256 * x) for x in vector)))
        for vec_id, vector in rows
    ]
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors if vec_id % query_stride == 0
    }
    return sorted(
        (qid, rank, *hit)
        for qid in query_vectors
        for rank, hit in enumerate(
            brute_force_top_k(vectors, qid, query_vectors[qid], 5), 1
        )
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=60),
    SPARSE_VECTORS,
    st.integers(1, 6),
    st.integers(-1, 3),
)
def test_pruned_search_matches_brute_force(vectors, query, k, query_id):
    actual = build_index(vectors).search(query_id, list(query), list(query.values()), k)
    assert actual == brute_force_top_k(enumerate(vectors), query_id, query, k)


def test_avoids_full_postings_scan_for_frequent_low_weight_terms():
    rng = random.Random(1)
    vectors = [
        {0: rng.randint(1, 3), 1: rng.randint(1, 3), 2 + rng.randrange(50): 40}
        for _ in range(5000)
    ]
    index = build_index(vectors)
    assert index.search(-1, [0, 1, 7], [1, 1, 1], 5) == brute_force_top_k(
        enumerate(vectors), -1, {0: 1, 1: 1, 7: 1}, 5
    )
    assert index.postings_read < 500


def test_sharded_batched_search_handles_ties_and_edge_case_vectors(
    spark, many_partitions
):
    rng = random.Random(10)
    rows = [
        (n, [0.5] * 6 if n % 3 == 0 else [rng.randint(-8, 8) / 8 for _ in range(6)])
        for n in range(-20, 200)
    ]
    rows += [
        rows[20],
        (200, []),
        (210, [0.0] * 6),
        (220, [1.0]),
        (230, [-(2.0**-20)] * 9),
    ]
    invalid_rows = [
        (240, None),
        (250, [1.0, None]),
        (260, [math.nan]),
        (270, [-math.inf]),
        (280, [1e30]),
        (None, [9.0] * 6),
    ]
    vectors_df = top_k.quantise_embeddings(
        with_conflicting_columns(embeddings(spark, rows + invalid_rows), "terms", "x"),
        256,
    )
    vectors_df = with_conflicting_columns(vectors_df, "row", "query", "shard", "score")
    result_df = top_k.top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        shard_postings=200,
        block_queries=7,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(rows, 10)


def test_handles_empty_input_and_fewer_than_k_rows(spark):
    for rows in [[], [(0, [1.0]), (1, [-1.0])]]:
        vectors_df = top_k.quantise_embeddings(embeddings(spark, rows), 256)
        assert sorted(
            map(tuple, top_k.top_k(vectors_df, vectors_df, 5).collect())
        ) == brute_force_search(rows, 1)


def test_search_on_sample_embeddings_matches_brute_force(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, sample_dir).collect())
    ) == brute_force_search(rows, 50)

"""Exact top-k search by inner product, using MaxScore (Turtle and Flood, 1995) on sharded inverted indexes.

Vectors are sparse, with signed integer weights: term impacts, learned sparse vectors, or quantised embeddings.
Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard and runs one query
block, so its memory is bounded regardless of input size. The per-shard top-k results are then merged per query.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgelens.functions.sql import with_columns, project
from pledgelens.llm.arrays import lengths_to_offsets, concat_ranges
from pledgelens.llm.workers import prepare_workers
from pledgelens.sources.scratch import spooled

POSTINGS_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 512

# If two vectors' squared norms are below this limit, so is their inner product, which then cannot overflow int64.
_SCORE_LIMIT = 2**61
_SEEDS_PER_RESULT = 8
_RESULT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query", "query_id", "vec_id", "score")}
)


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise dense ``embedding`` vectors to ``vec_id``, ``terms`` (indices) and ``weights`` (``floor(scale * x)``).

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are vectors whose norm is
    large enough for scores to overflow int64. Vectors with fewer dimensions are treated as zero-padded.
    """
    squared_norm_bound = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    return project(
        embeddings.filter(
            f"vec_id IS NOT NULL AND {squared_norm_bound} < {_SCORE_LIMIT}"
        ),
        vec_id="bigint(vec_id)",
        terms="transform(embedding, (x, position) -> bigint(position))",
        weights=f"transform(embedding, x -> floor({scale} * double(x)))",
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_postings: int = POSTINGS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a non-null ``vec_id``, distinct ``terms`` and their ``weights``. Rows with the query's own id are
    excluded; all others are candidates, including duplicates and rows with no matching terms. Ties are broken by
    ascending id. Identical queries are deduplicated, while different queries with the same id are ranked separately.
    The result is empty if either input is empty. Other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    columns = {
        "vec_id": "bigint(vec_id)",
        **{name: f"CAST({name} AS array<long>)" for name in ("terms", "weights")},
    }
    vectors = spooled(project(vectors, **columns, row="monotonically_increasing_id()"))
    queries = spooled(
        with_columns(
            project(queries, **columns).distinct(),
            query="monotonically_increasing_id()",
        )
    )
    n_shards = max(
        math.ceil(
            (vectors.selectExpr("sum(size(terms) + 1)").first()[0] or 0)
            / shard_postings
        ),
        1,
    )
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def hash_to_bucket(column: str, n_buckets: int) -> str:
        return f"int(pmod(xxhash64({column}), {n_buckets}))"

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(query_block):
            index = InvertedIndex(shard)
            for query in query_block.to_pylist():
                top_hits = index.search(
                    query["vec_id"], query["terms"], query["weights"], k
                )
                results += [(query["query"], query["vec_id"], *hit) for hit in top_hits]
        return pa.table(
            list(np.array(results, np.int64).reshape(-1, len(_RESULT_SCHEMA)).T),
            _RESULT_SCHEMA,
        )

    sharded_vectors = with_columns(
        vectors,
        shard=hash_to_bucket("row", n_shards),
        block=f"explode(sequence(0, {n_blocks - 1}))",
    )
    query_blocks = with_columns(
        queries,
        shard=f"explode(sequence(0, {n_shards - 1}))",
        block=hash_to_bucket("query", n_blocks),
    )
    hits = sharded_vectors.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    hits = hits.applyInArrow(
        search_shard, ", ".join(f"{name} long" for name in _RESULT_SCHEMA.names)
    )
    ranked_hits = with_columns(
        hits, rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)"
    )
    return ranked_hits.filter(f"rank <= {k}").select(
        "query_id", "rank", "vec_id", "score"
    )


class InvertedIndex:
    """An inverted index over one shard. Each term's posting list is sorted by row index, which follows ``vec_id``."""

    def __init__(self, shard: pa.Table):
        shard = shard.sort_by("vec_id")
        terms = shard["terms"].combine_chunks()
        self.ids = shard["vec_id"].to_numpy()
        self.postings_read = 0
        self._row_starts = lengths_to_offsets(terms.value_lengths().to_numpy())
        self._row_weights = shard["weights"].combine_chunks().flatten().to_numpy()
        self._terms, self._row_terms, counts = np.unique(
            terms.flatten(), return_inverse=True, return_counts=True
        )
        term_order = np.argsort(self._row_terms, kind="stable")
        self._starts = lengths_to_offsets(counts)
        self._rows = np.repeat(np.arange(len(shard)), np.diff(self._row_starts))[
            term_order
        ]
        self._weights = self._row_weights[term_order]
        self._highest = np.maximum.reduceat(self._weights, self._starts[:-1])
        self._lowest = np.minimum.reduceat(self._weights, self._starts[:-1])

    def search(
        self, query_id: int, terms: list[int], weights: list[int], k: int
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` rows, excluding ``query_id``.

        Terms are processed by descending score upper bound. A term is essential if the remaining bounds could let an
        unseen row reach the threshold, a lower bound on the k-th best score. Essential posting lists are scanned in
        full. Non-essential lists are only probed for candidates that can still reach the threshold.
        """
        terms, weights, remaining_bounds = self._by_bound(
            np.array(terms, np.int64), np.array(weights, np.int64)
        )
        candidates = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(self.ids), np.int64)
        threshold, n_essential = -_SCORE_LIMIT, 0
        while n_essential < len(terms) and remaining_bounds[n_essential] >= threshold:
            rows, impacts = self._postings(terms[n_essential])
            np.add.at(scores, rows, impacts * weights[n_essential])
            self.postings_read += len(rows)
            n_essential += 1
            if n_essential.bit_count() == 1 and len(candidates) >= k:
                threshold = max(
                    threshold, self._threshold(candidates, scores, terms, weights, k)
                )
        scores = scores[candidates]
        for term, weight, bound in zip(
            terms[n_essential:], weights[n_essential:], remaining_bounds[n_essential:]
        ):
            competitive = np.flatnonzero(scores >= threshold - bound)
            candidates = candidates[competitive]
            scores = scores[competitive]
            rows, impacts = self._postings(term)
            positions = np.searchsorted(rows, candidates)
            scores += np.where(
                rows.take(positions, mode="clip") == candidates,
                impacts.take(positions, mode="clip") * weight,
                0,
            )
            self.postings_read += len(candidates)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return list(
            zip(
                self.ids[candidates[top_indices]].tolist(), scores[top_indices].tolist()
            )
        )

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return the matching terms' indices and query weights by descending upper bound, and the bounds' suffix sums."""
        term_indices = np.searchsorted(self._terms, terms)
        is_indexed = np.searchsorted(self._terms, terms, side="right") > term_indices
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        bounds = np.maximum(
            np.maximum(
                weights * self._highest[term_indices],
                weights * self._lowest[term_indices],
            ),
            0,
        )
        ascending_order = np.argsort(bounds, kind="stable")
        cumulative_bounds = [
            min(total, 2 * _SCORE_LIMIT)
            for total in accumulate(bounds[ascending_order].tolist())
        ]
        return (
            term_indices[ascending_order[::-1]],
            weights[ascending_order[::-1]],
            cumulative_bounds[::-1],
        )

    def _postings(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[term_index], self._starts[term_index + 1])
        return self._rows[span], self._weights[span]

    def _threshold(
        self,
        candidates: np.ndarray,
        scores: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
    ) -> int:
        """Fully score the candidates with the best partial scores, and return the k-th highest as a pruning threshold."""
        n_seeds = min(_SEEDS_PER_RESULT * k, len(candidates))
        seed_rows = candidates[np.argpartition(scores[candidates], -n_seeds)[-n_seeds:]]
        lengths = self._row_starts[seed_rows + 1] - self._row_starts[seed_rows]
        entries = concat_ranges(self._row_starts[seed_rows], lengths)
        term_order = np.argsort(terms)
        positions = term_order.take(
            np.searchsorted(terms[term_order], self._row_terms[entries]), mode="clip"
        )
        products = np.where(
            terms[positions] == self._row_terms[entries],
            weights[positions] * self._row_weights[entries],
            0,
        )
        return int(
            np.sort(np.diff(lengths_to_offsets(products)[lengths_to_offsets(lengths)]))[
                -k
            ]
        )

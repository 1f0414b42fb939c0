"""Score document quality with weighted k-nearest neighbours (k-NN) over latent semantic analysis (LSA) vectors.

The features are words, character shape n-grams (Unicode categories, with ASCII punctuation preserved) and word
repetition features. A truncated singular value decomposition (SVD) of the labelled texts' TF-IDF matrix defines the
latent space. The labelled vectors are broadcast, documents are compared with all of them in batches, and each
document's nearest neighbours vote with weights that increase with cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from pledgelens.functions.sql import project, summarise
from pledgelens.llm.arrays import hash_ngrams, mix64, hash_words
from pledgelens.llm.folding import categories, to_code_points
from pledgelens.llm.term_vectors import (
    TermVector,
    count_hashed_terms,
    compute_idf,
    iter_term_vectors,
    build_training_sample,
    unit,
    normalised_tf_idf,
)
from pledgelens.llm.workers import Batches, map_batches, make_text_udf
from pledgelens.sources.scratch import spooled

MAX_LABELLED = 10_000
DIMENSIONS = 48
NEIGHBOURS = 32
SIMILARITY_EXPONENT = 4

_FEATURE_BITS = 13
_SHAPE_NGRAM_ORDERS = (2, 4)
_REPETITION_NGRAM_ORDERS = (1, 4)
_POWER_ITERATIONS = 2
_FIT_TASKS = 8
_BLOCK_TEXTS = 256
# Latent vectors are scaled to this norm and rounded to integers. Their dot products are then exact in float32,
# so a text's score is deterministic regardless of batching.
_LENGTH = 2048


@dataclass(frozen=True)
class QualityModel:
    """A fitted LSA projection, plus the latent ``vectors`` and ``labels`` of the training texts."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self,
        text: Column,
        neighbours: int = NEIGHBOURS,
        sharpness: float = SIMILARITY_EXPONENT,
    ) -> Column:
        """Score the full text as the mean label of its nearest neighbours, weighted by ``cosine ** sharpness``.

        All neighbours tied for k-th place are included. Null or blank text scores 0. Any other text with no similar
        training example falls back to the mean training label, or to 1 if there is no training data to reject it.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_batch(texts: list[str]) -> pa.Array:
            return pa.array(broadcast_model.value.scores(texts, neighbours, sharpness))

        return make_text_udf(score_batch, "double", _BLOCK_TEXTS)(text.cast("string"))

    def scores(
        self,
        texts: list[str],
        neighbours: int = NEIGHBOURS,
        sharpness: float = SIMILARITY_EXPONENT,
    ) -> np.ndarray:
        """Score a batch of texts locally. See ``score`` for the scoring rules."""
        has_words = np.array([bool(text) and not text.isspace() for text in texts])
        if not len(self.labels):
            return has_words.astype(float)
        similarities = (
            np.stack(
                [
                    latent_vector(count_terms(text), self.idf, self.basis)
                    for text in texts
                ]
            )
            @ self.vectors.T
        )
        kth_index = max(len(self.labels) - neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index], 1
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = (
            similarities[rows, neighbour_indices].astype(float) / _LENGTH**2
        ) ** sharpness
        total_weight = np.bincount(rows, weights, len(texts))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(texts)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=has_words * self.labels.mean(),
            where=total_weight > 0,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit on a hash-based sample of at most ``max_labelled`` documents, which also bounds the broadcast size.

    ``labels`` has ``doc_id`` and ``quality`` columns. Values other than 0 or 1 are ignored, as are documents with
    conflicting labels. Repeated rows and texts are deduplicated, and blank texts are excluded.
    """
    valid_labels = summarise(
        labels.filter("quality IN (0, 1)"),
        ["doc_id"],
        label="int(min(quality))",
        most="max(quality)",
    )
    valid_labels = valid_labels.filter("label = most").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = spooled(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
    )
    examples = project(documents, "doc_id", text="string(text)", stratum="0").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = build_training_sample(examples, count_terms, max_labelled).filter(
        "size(slots) > 0"
    )
    idf = compute_idf(sample, _FEATURE_BITS)
    basis = _fit_latent_basis(sample, idf, dimensions)

    def embed_batches(batches: Batches) -> Batches:
        for batch in batches:
            vectors = [
                latent_vector(counts, idf, basis) for counts in iter_term_vectors(batch)
            ]
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "vector": pa.array(vectors, pa.list_(pa.float32())),
                }
            )

    embeddings = map_batches(
        sample, embed_batches, "label int, vector array<float>"
    ).toArrow()
    vectors = (
        embeddings["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), basis.shape[1])
    )
    return QualityModel(idf, basis, vectors, embeddings["label"].to_numpy())


def count_terms(text: str) -> TermVector:
    """Count a text's hashed word, shape n-gram and repetition features. Blank text gives an empty vector."""
    word_hashes = hash_words(text.lower().split())
    return count_hashed_terms(
        _hash_terms(text, word_hashes) if len(word_hashes) else iter(()), _FEATURE_BITS
    )


def latent_vector(counts: TermVector, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project term counts into the latent space, then normalise and quantise to integer values."""
    vector = normalised_tf_idf(counts, idf)
    return np.rint(
        unit(vector.values @ basis.take(vector.slots, axis=0)) * _LENGTH
    ).astype(np.float32)


def _hash_terms(text: str, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    yield word_hashes
    shape = _char_shape_table().take(to_code_points(text), mode="clip")
    shape = shape[
        np.append(True, (shape[1:] != shape[:-1]) | (shape[1:] < 128))
    ].astype(np.uint64)
    for order in _SHAPE_NGRAM_ORDERS:
        yield hash_ngrams(shape, order)
    for ngram_size in _REPETITION_NGRAM_ORDERS:
        ngram_hashes = hash_ngrams(word_hashes, ngram_size)
        positions = np.argsort(ngram_hashes, kind="stable")
        repeat_distances = np.diff(positions)[
            ngram_hashes[positions[1:]] == ngram_hashes[positions[:-1]]
        ]
        yield mix64(
            np.log2(repeat_distances).astype(np.uint64) // 2 + (ngram_size << 8)
        )


@cache
def _char_shape_table() -> np.ndarray:
    """Build a lookup table mapping non-alphanumeric ASCII to itself and other characters to their Unicode category."""
    shapes = (128 + np.unique(categories(), return_inverse=True)[1]).astype(np.uint8)
    literal_codes = [code for code in range(128) if not chr(code).isalnum()]
    shapes[literal_codes] = literal_codes
    return shapes


def _fit_latent_basis(
    sample: DataFrame, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Estimate the TF-IDF matrix's top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (len(idf), dimensions + dimensions // 3), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = _power_iteration(sample, idf, basis)
    return basis[:, :dimensions].copy()


def _power_iteration(
    sample: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return an orthonormal basis of ``X.T @ X @ basis`` for the TF-IDF matrix X, by descending singular value.

    A fixed number of tasks compute partial products, then a single task sums them and runs the SVD.
    """

    def compute_partial_product(batches: Batches) -> Batches:
        product = np.zeros(basis.shape)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_TEXTS):
                block = np.zeros((_BLOCK_TEXTS, len(idf)))
                for row, counts in zip(
                    block, iter_term_vectors(batch.slice(start, _BLOCK_TEXTS))
                ):
                    row[counts.slots] = normalised_tf_idf(counts, idf).values
                product += block.T @ (block @ basis)
        yield pa.record_batch({"matrix": [product.tobytes()]})

    def sum_and_decompose(batches: Batches) -> Batches:
        product = np.zeros(basis.size)
        for partial_product in chain.from_iterable(
            batch["matrix"] for batch in batches
        ):
            product += np.frombuffer(partial_product.as_buffer())
        singular_vectors, singular_values, _ = np.linalg.svd(
            product.reshape(basis.shape), full_matrices=False
        )
        singular_vectors *= singular_values > 1e-9 * singular_values[0]
        yield pa.record_batch(
            {"matrix": [singular_vectors.astype(np.float32).tobytes()]}
        )

    partial_products = map_batches(
        sample.coalesce(_FIT_TASKS), compute_partial_product, "matrix binary"
    )
    (result,) = map_batches(
        partial_products.repartition(1), sum_and_decompose, "matrix binary"
    ).collect()
    return np.frombuffer(result.matrix, np.float32).reshape(basis.shape)

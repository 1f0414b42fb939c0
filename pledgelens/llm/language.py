"""Language identification with a nearest-centroid classifier.

Texts are represented as normalised TF-IDF vectors of character n-grams. Spherical k-means fits a few centroids per
language to capture different scripts and registers, and each text is assigned the language of the centroid with the
highest cosine similarity. Short texts score low against every centroid, so a prediction is rejected only if its score
is well below the baseline for that language and text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from pledgelens.functions.sql import project
from pledgelens.llm.arrays import hash_ngrams
from pledgelens.llm.folding import SPACE, normalise_text
from pledgelens.llm.term_vectors import (
    TermVector,
    count_hashed_terms,
    compute_idf,
    iter_term_vectors,
    build_training_sample,
    unit,
    normalised_tf_idf,
)
from pledgelens.llm.workers import make_text_udf

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
MIN_RELATIVE_SIMILARITY = 0.5

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 14
_K_MEANS_ITERATIONS = 15
_BATCH_TEXTS = 4096
_CALIBRATION_TEXTS = 32
# Text lengths, in n-grams, at which each language's baseline similarity is measured.
_CALIBRATION_LENGTHS = 4 ** np.arange(1, 8)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has one column per centroid; ``languages`` and ``usual_cosines`` have one entry per centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: np.ndarray

    def classify(
        self, text: Column, min_relative_similarity: float = MIN_RELATIVE_SIMILARITY
    ) -> Column:
        """Classify the full text, returning a struct of ``lang_pred``, ``score`` and ``rejected``.

        The score is the cosine similarity, from 0 to 1. A text scoring below ``min_relative_similarity`` times the
        baseline is rejected but keeps its predicted language. Null texts and texts without letters are labelled
        ``und``, score 0 and are rejected. An empty model labels all other texts ``und`` too, but has no baseline for
        rejecting them. Ties are broken by language name.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                [
                    broadcast_model.value.verdict(t, min_relative_similarity)
                    for t in texts
                ],
                _PREDICTION_TYPE,
            )

        schema = "lang_pred string, score double, rejected boolean"
        return make_text_udf(predict_batch, schema, _BATCH_TEXTS)(text.cast("string"))

    def verdict(
        self, text: str, min_relative_similarity: float = MIN_RELATIVE_SIMILARITY
    ) -> tuple[str, float, bool]:
        """Return ``(lang_pred, score, rejected)`` for a single text. See ``classify``."""
        has_letters = any(map(str.isalpha, text))
        if not (has_letters and self.languages):
            return UNDETERMINED, 0.0, not has_letters
        counts = count_grams(text)
        similarities = _cosine_similarities(counts, self.idf, self.centroids)
        nearest = similarities.argmax()
        baseline = np.interp(
            np.log1p(counts.values.sum()),
            np.log(_CALIBRATION_LENGTHS),
            self.usual_cosines[nearest],
        )
        score = min(float(similarities[nearest]), 1.0)
        return (
            self.languages[nearest],
            score,
            bool(score < min_relative_similarity * baseline),
        )


def fit_language_model(
    documents: DataFrame,
    max_texts: int = MAX_TEXTS_PER_LANGUAGE,
    n_centroids: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a hash-based sample of up to ``max_texts`` documents per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated.
    """
    labelled = documents.filter("lang IS NOT NULL")
    examples = project(
        labelled,
        "doc_id",
        text="string(text)",
        label="string(lang)",
        stratum="string(lang)",
    )
    sample = build_training_sample(examples, count_grams, max_texts).filter(
        "size(slots) > 0"
    )
    idf = compute_idf(sample, _FEATURE_BITS)

    def fit_language(rows: pa.Table) -> pa.Table:
        term_counts = list(iter_term_vectors(rows.sort_by("draw")))
        centroids = _spherical_k_means(
            [normalised_tf_idf(counts, idf) for counts in term_counts], n_centroids
        )
        baselines = _baseline_similarities(
            term_counts[:_CALIBRATION_TEXTS], idf, centroids.T
        )
        return pa.table(
            {
                "label": rows["label"][: len(centroids)],
                "centroid": list(centroids),
                "usual": [baselines] * len(centroids),
            }
        )

    schema = "label string, centroid array<float>, usual array<double>"
    fitted = (
        sample.groupBy("label")
        .applyInArrow(fit_language, schema)
        .toArrow()
        .sort_by("label")
    )
    return LanguageModel(
        idf,
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(idf))
        .T.copy(),
        fitted["label"].to_pylist(),
        np.array(fitted["usual"].to_pylist()),
    )


def count_grams(text: str) -> TermVector:
    """Count hashed n-grams of the case-folded letters, with a space between words and as padding at both ends."""
    letters = normalise_text(text, "LM")
    padded = np.full(len(letters) + 2 if len(letters) else 0, SPACE, np.uint64)
    padded[1:-1] = letters
    return count_hashed_terms(
        (hash_ngrams(padded, order) for order in _NGRAM_ORDERS), _FEATURE_BITS
    )


def _cosine_similarities(
    counts: TermVector, idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    vector = normalised_tf_idf(counts, idf)
    return vector.values @ centroids.take(vector.slots, axis=0)


def _spherical_k_means(vectors: list[TermVector], n_centroids: int) -> np.ndarray:
    """Run spherical k-means with round-robin initial assignments. Assumes the vectors are in random order."""
    points = np.zeros((len(vectors), 1 << _FEATURE_BITS), np.float32)
    for point, vector in zip(points, vectors):
        point[vector.slots] = vector.values
    assignments = np.arange(len(points)) % n_centroids
    for _ in range(_K_MEANS_ITERATIONS):
        centroids = unit(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32) @ points
        )
        prev_assignments = assignments
        assignments = (points @ centroids.T).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids


def _baseline_similarities(
    vectors: list[TermVector], idf: np.ndarray, centroids: np.ndarray
) -> list[float]:
    """Return the median nearest-centroid similarity per calibration length, sampling that many n-grams per text."""
    rng = np.random.default_rng(0)

    def score_sample(counts: TermVector, length: int) -> float:
        sampled_counts = rng.multivariate_hypergeometric(
            counts.values, min(length, counts.values.sum())
        )
        return _cosine_similarities(
            TermVector(counts.slots, sampled_counts), idf, centroids
        ).max()

    return [
        float(np.median([score_sample(counts, length) for counts in vectors]))
        for length in _CALIBRATION_LENGTHS
    ]

"""TF-IDF vectors using feature hashing, and bounded stratified sampling of labelled texts for classifier training."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgelens.errors import InvalidInput
from pledgelens.functions.sql import with_columns, map_lookup, project, summarise
from pledgelens.llm.workers import Batches, map_batches, split_batches, decode_strings
from pledgelens.sources.scratch import spooled

MAX_STRATA = 256

_SAMPLE_HASH_RANGE = 1 << 53


class TermVector(NamedTuple):
    """A sparse vector of hashed feature indices (``slots``, in ascending order) and their ``values``."""

    slots: np.ndarray
    values: np.ndarray


def count_hashed_terms(
    hash_arrays: Iterator[np.ndarray], feature_bits: int
) -> TermVector:
    """Count terms per feature, using the top ``feature_bits`` bits of each 64-bit hash as the feature index."""
    counts = np.zeros(1 << feature_bits, np.int64)
    for hashes in hash_arrays:
        np.add.at(counts, (hashes >> (64 - feature_bits)).view(np.int64), 1)
    indices = np.flatnonzero(counts > 0)
    return TermVector(indices, counts[indices])


def normalised_tf_idf(counts: TermVector, idf: np.ndarray) -> TermVector:
    """Return the L2-normalised TF-IDF vector, using square-root term frequencies."""
    weights = np.sqrt(counts.values) * idf[counts.slots]
    return TermVector(counts.slots, unit(weights))


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors along the last axis, leaving zero vectors unchanged."""
    norms = np.sqrt(np.square(vectors).sum(axis=-1, keepdims=True))
    return vectors / np.where(norms > 0, norms, 1)


def build_training_sample(
    examples: DataFrame, count_terms: Callable[[str], TermVector], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct examples per ``stratum`` by hash, replacing ``text`` with term counts.

    ``examples`` must also have ``doc_id`` and ``label``. To limit the shuffle, a filter at the scan keeps slightly
    more than ``max_rows`` rows per stratum. The result has ``label``, ``draw``, ``slots`` and ``counts``.
    """
    stratum_sizes = dict(
        summarise(examples, ["stratum"], rows="count(*)")
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_sizes) > MAX_STRATA:
        raise InvalidInput(f"a classifier takes at most {MAX_STRATA} classes")
    fractions = {
        stratum: (max_rows + 4 * math.sqrt(max_rows)) / size
        for stratum, size in stratum_sizes.items()
    }
    sampled_df = with_columns(
        examples, draw=f"pmod(xxhash64(doc_id, text), {_SAMPLE_HASH_RANGE})"
    )
    sampled_df = sampled_df.filter(
        f"draw / {_SAMPLE_HASH_RANGE} < {map_lookup('stratum', fractions, 0.0)}"
    )

    def extract_term_counts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            term_vectors = [count_terms(text) for text in decode_strings(batch["text"])]
            arrays = [
                pa.array(column, pa.list_(pa.int32())) for column in zip(*term_vectors)
            ]
            yield batch.drop_columns("text").append_column(
                "slots", arrays[0]
            ).append_column("counts", arrays[1])

    deduplicated_df = summarise(
        sampled_df, ["stratum", "label", "text"], draw="min(draw)"
    )
    output_schema = f"{deduplicated_df.drop('text').schema.toDDL()}, slots array<int>, counts array<int>"
    counts_df = spooled(
        map_batches(deduplicated_df, extract_term_counts, output_schema)
    )
    ranked_df = project(
        counts_df,
        "stratum",
        "draw",
        rank="row_number() OVER (PARTITION BY stratum ORDER BY draw)",
    )
    hash_cutoffs = dict(
        ranked_df.filter(f"rank = {max_rows + 1}").drop("rank").collect()
    )
    return counts_df.filter(
        f"draw < {map_lookup('stratum', hash_cutoffs, _SAMPLE_HASH_RANGE)}"
    ).drop("stratum")


def iter_term_vectors(batch: pa.RecordBatch | pa.Table) -> Iterator[TermVector]:
    """Yield the term counts of each row in a batch of the training sample."""
    for indices, counts in zip(batch["slots"], batch["counts"]):
        yield TermVector(indices.values.to_numpy(), counts.values.to_numpy())


def compute_idf(sample: DataFrame, feature_bits: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hashed feature."""
    doc_counts = summarise(
        project(sample, slot="explode(slots)"), ["slot"], documents="count(*)"
    ).toArrow()
    doc_frequencies = np.zeros(1 << feature_bits)
    doc_frequencies[doc_counts["slot"].to_numpy()] = doc_counts["documents"].to_numpy()
    return 1 + np.log((1 + sample.count()) / (1 + doc_frequencies))

"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the shingle sets within a single task.

Each tree labels a set with a few MinHash values and stores the labels as a sorted trie. Two sets with Jaccard
similarity s share a prefix of length p in a tree with probability s ** p. Matching starts with full labels and
shortens the prefix until no unmatched pairs remain or the target recall is reached for pairs at the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pledgelens.errors import InvalidInput
from pledgelens.llm.arrays import hash_ngrams, concat_ranges, mix64, hash_words

_HASHED_SHINGLES = 512
_CHUNK_PAIRS = 1 << 20
_CHUNK_SHINGLES = 1 << 12


@dataclass(frozen=True)
class LSHForest:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on whitespace. Pairs at the threshold are found with probability ``target_recall``,
    and more similar pairs almost always. Pairs below the threshold are never matched.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.recall(1) < self.target_recall:
            raise InvalidInput(f"{self} cannot reach its target recall")

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    @cached_property
    def shortest_prefix(self) -> int:
        """Minimum prefix length searched. Sets that share no prefix of this length need not be compared."""
        return next(
            length
            for length in range(self.depth, 0, -1)
            if self.recall(length) >= self.target_recall
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes.

        Text with fewer than ``shingle_words`` words yields one shingle, and empty text yields none.
        """
        word_hashes = hash_words(text.lower().split())
        return np.unique(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes))),
            return_counts=True,
        )[0]

    def labels(self, shingles: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return the first ``prefix_length`` MinHash values of each tree, with one row per level."""
        multipliers = self._multipliers[: prefix_length * self.trees]
        minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        values = (shingles >> 32).astype(np.uint32) | 1
        for start in range(0, len(values), _HASHED_SHINGLES):
            np.minimum(
                minhashes,
                (values[start : start + _HASHED_SHINGLES, None] * multipliers).min(
                    axis=0
                ),
                out=minhashes,
            )
        return minhashes.reshape(prefix_length, self.trees)

    def branches(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per tree, hashed from the set's first ``shortest_prefix`` MinHash values."""
        if not len(shingles):
            return np.empty(0, np.int64)
        hash_indices = np.arange(
            self.shortest_prefix * self.trees, dtype=np.uint64
        ).reshape(-1, self.trees)
        return (
            mix64(hash_indices << 32 | self.labels(shingles, self.shortest_prefix))
            .sum(axis=0)
            .view(np.int64)
        )

    def links(
        self, sets: list[np.ndarray], pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs (i, j), with i < j, among those for which ``pair_mask[i, j]`` is true."""
        unmatched = np.triu(pair_mask, 1)
        if not unmatched.any():
            return np.nonzero(unmatched)
        set_indices, common_prefix_lengths = self._sorted_tries(sets)
        for prefix_length in range(self.depth, 0, -1):
            for left, right in _iter_candidate_pairs(
                set_indices, common_prefix_lengths >= prefix_length
            ):
                unmatched[np.minimum(left, right), np.maximum(left, right)] = False
            if self.recall(prefix_length) >= self.target_recall or not unmatched.any():
                break
        left, right = np.nonzero(np.triu(pair_mask, 1) & ~unmatched)
        is_match = _meets_threshold(sets, left, right, self.threshold)
        return left[is_match], right[is_match]

    def _sorted_tries(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's set index and its common prefix length with the next leaf, ordered by tree and label."""
        labels = np.stack(
            [self.labels(shingles, self.depth) for shingles in sets], axis=2
        )
        set_indices = np.lexsort(labels[::-1])
        ordered = np.take_along_axis(labels, set_indices[None], axis=2)
        common_prefix_lengths = np.zeros_like(set_indices)
        common_prefix_lengths[:, :-1] = np.logical_and.accumulate(
            ordered[:, :, 1:] == ordered[:, :, :-1]
        ).sum(axis=0)
        return set_indices.ravel(), common_prefix_lengths.ravel()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.depth * self.trees + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )


def _iter_candidate_pairs(
    set_indices: np.ndarray, matches_next: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of set indices within each run of matching adjacent leaves, in chunks of bounded size."""
    leaves = np.flatnonzero(matches_next)
    run_ends = np.flatnonzero(~matches_next)
    pair_counts = run_ends[np.searchsorted(run_ends, leaves)] - leaves
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // _CHUNK_PAIRS)) + 1
    for chunk_leaves, counts in zip(
        np.split(leaves, split_points), np.split(pair_counts, split_points)
    ):
        yield set_indices[chunk_leaves].repeat(counts), set_indices[
            concat_ranges(chunk_leaves + 1, counts)
        ]


def _meets_threshold(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity is at least ``threshold``.

    Only shingles that occur in multiple sets can be in an intersection. Their count per set is an upper bound that
    prunes most pairs. For the remaining pairs, the intersection size is computed with bitmaps.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    shared_counts = np.bincount(set_indices, minlength=len(sets))

    def is_similar(intersection_sizes: np.ndarray, pairs) -> np.ndarray:
        return (
            intersection_sizes
            / (sizes[left[pairs]] + sizes[right[pairs]] - intersection_sizes)
            >= threshold
        )

    is_match = is_similar(
        np.minimum(shared_counts[left], shared_counts[right]), slice(None)
    )
    if is_match.any():
        is_match[is_match] = is_similar(
            _count_common_columns(
                set_indices, columns, left[is_match], right[is_match]
            ),
            is_match,
        )
    return is_match


def _count_common_columns(
    rows: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair of rows in a sparse bit matrix, count the columns that are set in both."""
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    split_points = np.flatnonzero(np.diff(columns // _CHUNK_SHINGLES)) + 1
    counts = np.zeros(len(left), np.int64)
    for chunk_rows, chunk_columns in zip(
        np.split(rows, split_points), np.split(columns % _CHUNK_SHINGLES, split_points)
    ):
        bits = np.zeros((rows.max() + 1, (chunk_columns[-1] // 64 + 1) * 64), bool)
        bits[chunk_rows, chunk_columns] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        batch_size = _CHUNK_PAIRS // _CHUNK_SHINGLES * 8
        for start in range(0, len(left), batch_size):
            intersections = (
                bitmaps[left[start : start + batch_size]]
                & bitmaps[right[start : start + batch_size]]
            )
            counts[start : start + batch_size] += np.bitwise_count(intersections).sum(
                axis=1, dtype=np.uint16
            )
    return counts

"""Size-bounded Bloom filters for prefiltering rows before a highly selective join.

Each key sets six bits of one 64-bit word, so the filter is built by an ordinary aggregation. There are no false
negatives. Once the size limit is reached, more keys mean more false positives, which costs time but does not
affect results. Keys are 64-bit hashes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pledgelens.functions.sql import with_columns, project, summarise

MAX_WORDS = 1 << 22
MAX_JOINED_WORDS = 1 << 20

_SHIFTS = range(28, 64, 6)


def build_bloom_filter(keys_df: DataFrame, key: str) -> np.ndarray:
    """Build a Bloom filter array from a key column, for use with ``probe_bloom_filter``. Scans the keys twice."""
    num_words = _size(keys_df.count() * 3 // 2, MAX_WORDS)
    sparse_filter = _build_sparse_filter(keys_df, key, num_words).toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[sparse_filter["_word"].to_numpy()] = sparse_filter["_bits"].to_numpy()
    return bloom_filter


def probe_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the filter might contain."""
    bits = bloom_filter.take(keys & (len(bloom_filter) - 1))
    candidate_indices = np.arange(len(keys))
    for shift in _SHIFTS:
        hits = np.flatnonzero(bits >> (keys >> shift & 63) & 1)
        candidate_indices = candidate_indices[hits]
        bits = bits[hits]
        keys = keys[hits]
    return candidate_indices


def with_bloom_membership(
    df: DataFrame, keys_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a flag that is false only if ``key``, an expression valid on both DataFrames, has no match in ``keys_df``."""
    num_words = _size(keys_df.count() // 4, MAX_JOINED_WORDS)
    joined_df = with_columns(df, _word=f"{key} & {num_words - 1}").join(
        broadcast(_build_sparse_filter(keys_df, key, num_words)), "_word", "left"
    )
    return project(
        joined_df,
        *df.columns,
        **{flag_column: f"({_bit_mask(key)}) & ~coalesce(_bits, 0) = 0"},
    )


def _size(target_words: int, max_words: int) -> int:
    return min(1 << target_words.bit_length(), max_words)


def _bit_mask(key: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _SHIFTS
    )


def _build_sparse_filter(keys_df: DataFrame, key: str, num_words: int) -> DataFrame:
    return summarise(
        with_columns(keys_df, _word=f"{key} & {num_words - 1}"),
        ["_word"],
        _bits=f"bit_or({_bit_mask(key)})",
    )

"""Bloom filter pre-filtering: exclude rows irrelevant to a join or count without a shuffle.

A key set of any size is aggregated into a Bloom filter of at most ``WORDS`` rows, which is broadcast. There are
no false negatives, and the false positive rate grows with the key set: about 5% at ten million keys. The filter
therefore only selects the rows that go on to an exact operation, and never determines the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pledgelens.functions.sql import project, summarise
from pledgelens.sources.scratch import spooled

WORDS = 2**20


def bloom_slot_expr(keys: Sequence[str]) -> str:
    """Return SQL for a key's filter slot: a 20-bit word index and three 6-bit offsets within that word."""
    return f"shiftrightunsigned(xxhash64({', '.join(keys)}), 26)"


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter that splits a DataFrame in two. Rows with equal keys (null-safe) always end up together."""

    words: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from the keys in ``rows``. DataFrames it is applied to must have the same key types."""
        return cls.of_slots(project(rows, slot=bloom_slot_expr(keys)), keys)

    @classmethod
    def of_slots(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from a ``slot`` column precomputed with ``bloom_slot_expr``."""
        masks_df = project(rows, _word=_word("slot"), _bits=_bits("slot"))
        return cls(
            spooled(summarise(masks_df, ["_word"], _bits="bit_or(_bits)")), tuple(keys)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the key set, plus any false positives."""
        return self._joined(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``candidates``: rows whose key is definitely not in the key set."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        slot = bloom_slot_expr(self.keys)
        join_condition = f"_word = {_word(slot)} AND ({_bits(slot)} & ~_bits) = 0"
        return rows.join(broadcast(self.words), expr(join_condition), how)


def _word(slot: str) -> str:
    return f"(shiftright({slot}, 18) % {WORDS})"


def _bits(slot: str) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({slot}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        + ")"
    )

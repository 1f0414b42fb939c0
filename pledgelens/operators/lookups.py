"""Keyed lookup tables, broadcast only after their size has been checked."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pledgelens.errors import InvalidInput
from pledgelens.functions.sql import all_present, project
from pledgelens.operators.constraints import repeated_keys
from pledgelens.operators.skew import salted_join

MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, without running a full count."""
    return rows.offset(MAX_BROADCAST_ROWS).isEmpty()


@dataclass(frozen=True)
class Lookup:
    """A table with one row per key, which can be joined without dropping or duplicating rows."""

    rows: DataFrame
    keys: tuple[str, ...]
    small: bool

    @classmethod
    def checked(cls, name: str, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup and check whether it can be broadcast. Raise ``InvalidInput`` on duplicate keys."""
        key_rows = rows.selectExpr(*keys).limit(MAX_BROADCAST_ROWS + 1).collect()
        is_small = len(key_rows) <= MAX_BROADCAST_ROWS
        if is_small:
            duplicate_keys = [
                key for key, count in Counter(key_rows).items() if count > 1
            ]
        else:
            duplicate_keys = repeated_keys(rows, keys).selectExpr(*keys).take(1)
        if duplicate_keys:
            raise InvalidInput(f"{name} repeats the key {tuple(duplicate_keys[0])}")
        return cls(rows, tuple(keys), is_small)

    def holding(self, rows: DataFrame) -> "Lookup":
        """Return a copy backed by a derived DataFrame, which must have the same key and at most a few more rows."""
        return replace(self, rows=rows)

    def attach(self, rows: DataFrame, *columns: str, **derived: str) -> DataFrame:
        """Left-join lookup columns onto ``rows``. Unmatched rows get nulls, and null keys never match."""
        lookup_df = project(self.rows, *self.keys, *columns, **derived)
        if self.small:
            return rows.join(broadcast(lookup_df), list(self.keys), "left")
        if rows.isStreaming:
            # A stream cannot be sampled for hot keys; the micro-batch size limits skew instead.
            return rows.join(lookup_df, list(self.keys), "left")
        return salted_join(rows, lookup_df.filter(all_present(*self.keys)), self.keys)

"""Snapshot and date arithmetic, independent of locale and time zone."""

from collections.abc import Sequence

from pledgelens.functions.sql import literals

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def snapshot_end_date(snapshot: str = "snapshot") -> str:
    """Return the last day of a ``YYYY-MM`` snapshot."""
    return f"last_day(CAST({snapshot} AS DATE))"


def age_in_days(date_expr: str) -> str:
    """Return the days from a date to the end of the row's snapshot; negative for a future date."""
    return f"datediff({snapshot_end_date()}, {date_expr})"


def date_key(date_expr: str) -> str:
    """Convert a date to a YYYYMMDD integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def month_name(date_expr: str) -> str:
    """Return the English month name of a date."""
    return f"element_at(array({literals(MONTH_NAMES)}), month({date_expr}))"


def snapshot_ordinal(snapshots: Sequence[str]) -> str:
    """Return the 1-based position of the row's snapshot in ``snapshots``."""
    return f"CAST(array_position({_array_literal(snapshots)}, snapshot) AS INT)"


def snapshot_at(snapshots: Sequence[str], ordinal: str) -> str:
    """Return the snapshot at a 1-based position."""
    return f"try_element_at({_array_literal(snapshots)}, {ordinal})"


def _array_literal(snapshots: Sequence[str]) -> str:
    return f"CAST(array({literals(snapshots)}) AS ARRAY<STRING>)"

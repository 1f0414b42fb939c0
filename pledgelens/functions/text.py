"""Missing-value detection, pattern matching and string formatting."""

from collections.abc import Mapping

from pledgelens.functions.sql import literal, only_if

WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"

# Manually entered placeholders for missing values (case-sensitive).
MISSING_MARKERS = ("N/A", "n/a", "NA", "null", "NULL", "-")


def full_match(column: str, pattern: str) -> str:
    """Check whether the entire value matches the pattern. A trailing newline is not ignored."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{column} RLIKE {literal(anchored_pattern)}"


def is_missing(column: str, prefilter: str | None = None) -> str:
    """Check whether a value is null, blank or a missing-value marker, ignoring surrounding whitespace.

    ``prefilter`` is a cheap predicate that must hold for all missing strings; other values skip the regex. The
    default relies on whitespace and the dash sorting either before ``.`` or after the ASCII range.
    """
    first_chars = sorted({marker[0] for marker in MISSING_MARKERS if marker[0] > "."})
    prefix_checks = [
        f"{column} < '.'",
        f"{column} > '~'",
        *(f"startswith({column}, '{char}')" for char in first_chars),
    ]
    blank_or_marker = (
        f"{WHITESPACE_PATTERN}(?:{'|'.join(MISSING_MARKERS)})?{WHITESPACE_PATTERN}"
    )
    return f"({column} IS NULL OR ({prefilter or ' OR '.join(prefix_checks)}) AND {full_match(column, blank_or_marker)})"


def concat_matching_names(conditions: Mapping[str, str], separator: str) -> str:
    """Concatenate, in order, the names whose condition is true; an empty string if none match."""
    names = [
        only_if(condition, literal(name)) for name, condition in conditions.items()
    ]
    return f"concat_ws({', '.join([literal(separator), *names])})"


def plain(number: str, places: int = 6) -> str:
    """Format a floating-point number as a string without scientific notation."""
    return f"format_number({number}, '0.{'#' * places}')"

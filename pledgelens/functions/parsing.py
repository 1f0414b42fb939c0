"""Strict parsers for date and numeric strings. Malformed input returns null and never raises an error.

Spark's built-in casts are too lenient: they accept ``2026-03`` as a date, ``7d`` and ``NaN`` as doubles
and non-ASCII digits as decimals. Values are therefore extracted with a regex before casting. Nearly all
values can be cast directly, so a much cheaper regex provides a fast path.
"""

from collections.abc import Mapping

from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType

from pledgelens.functions.sql import literal
from pledgelens.functions.text import WHITESPACE_PATTERN, full_match

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_CLEAN_DATE_PATTERN = r"20[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_CLEAN_NUMBER_PATTERN = r"[-.0-9]++"

# Matches zero with any exponent, which a decimal cast rejects, and values like 1e-99999999, which take minutes to cast.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A(?:[+-]?[0.]++[eE].*|[^eE]*+[eE]-0*+[0-9]{5,})\z"


def parse_date(column: str, is_castable: str = "false") -> str:
    """Parse a valid year-month-day date. The month and day may have one or two digits."""
    return _cast(
        column,
        is_castable,
        _CLEAN_DATE_PATTERN,
        _trim_if_valid(column, _DATE_PATTERN),
        "DATE",
    )


def parse_double(column: str, is_castable: str = "false") -> str:
    """Parse a finite double without rounding. Overflow gives infinity, which modulo maps to NaN and nanvl to null."""
    number = _cast(
        column,
        is_castable,
        _CLEAN_NUMBER_PATTERN,
        _trim_if_valid(column, _NUMBER_PATTERN),
        "DOUBLE",
    )
    return f"nanvl({number} % double('Infinity'), NULL)"


def parse_decimal(
    column: str, precision: int, scale: int, is_castable: str = "false"
) -> str:
    """Parse a decimal, rounding half away from zero to ``scale``; null if it overflows ``precision``."""
    cleaned_expr = f"regexp_replace({_trim_if_valid(column, _NUMBER_PATTERN)}, {literal(_ZERO_OR_UNDERFLOW_PATTERN)}, '0')"
    return _cast(
        column,
        is_castable,
        _CLEAN_NUMBER_PATTERN,
        cleaned_expr,
        f"DECIMAL({precision}, {scale})",
    )


def parse_as(column: str, data_type: DataType, is_castable: str = "false") -> str:
    """Parse a column as ``data_type``. Rows where ``is_castable`` (from ``all_castable``) is true are cast directly."""
    match data_type:
        case DateType():
            return parse_date(column, is_castable)
        case DoubleType():
            return parse_double(column, is_castable)
        case DecimalType(precision=precision, scale=scale):
            return parse_decimal(column, precision, scale, is_castable)
    raise TypeError(f"no reader for {data_type.simpleString()}")


def all_castable(column_types: Mapping[str, DataType]) -> str:
    """Check whether all columns can be cast without cleaning, using a single regex match per row."""
    dates = [
        f"{name}, ' '"
        for name, data_type in column_types.items()
        if data_type == DateType()
    ]
    numbers = [
        name for name, data_type in column_types.items() if data_type != DateType()
    ]
    pattern = f"{_CLEAN_DATE_PATTERN} " * len(dates) + f"(?:{_CLEAN_NUMBER_PATTERN})?"
    return full_match(f"concat({', '.join([*dates, *numbers])})", pattern)


def _trim_if_valid(column: str, pattern: str) -> str:
    """Return the trimmed value if it matches the pattern, otherwise an empty string."""
    padded_pattern = rf"\A{WHITESPACE_PATTERN}({pattern}){WHITESPACE_PATTERN}\z"
    return f"regexp_extract({column}, {literal(padded_pattern)}, 1)"


def _cast(
    column: str,
    is_castable: str,
    fast_path_pattern: str,
    cleaned_expr: str,
    sql_type: str,
) -> str:
    return f"try_cast(if({is_castable} OR {full_match(column, fast_path_pattern)}, {column}, {cleaned_expr}) AS {sql_type})"

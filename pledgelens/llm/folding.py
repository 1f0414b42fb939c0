"""Convert text to code point arrays and normalise case, punctuation and whitespace."""

import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")

# There are no relevant letters, marks or digits above this code point.
_MAX_CODE_POINT = 0x33FFF


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of unsigned 32-bit code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(codes: np.ndarray) -> str:
    """Convert code points back to text. Inverse of ``to_code_points``."""
    return codes.astype("<u4").tobytes().decode("utf-32-le")


@cache
def categories() -> np.ndarray:
    """Return the Unicode category of each code point. Higher code points use the last entry, which is unassigned."""
    return np.fromiter(
        (unicodedata.category(chr(code)) for code in range(_MAX_CODE_POINT + 1)), "S2"
    )


def normalise_text(text: str, kept: str) -> np.ndarray:
    """Return the case-folded code points, replacing each run of characters outside ``kept`` with a single space.

    ``kept`` lists major Unicode categories, such as "LMN" for letters, marks and numbers. Both ends are trimmed.
    """
    codes = _normalisation_table(kept).take(
        to_code_points(f" {text.casefold()} "), mode="clip"
    )
    is_kept = codes != SPACE
    return codes[1:][is_kept[1:] | is_kept[:-1]][:-1]


@cache
def _normalisation_table(kept: str) -> np.ndarray:
    is_kept = np.isin(
        categories().astype("S1"), [category.encode() for category in kept]
    )
    return np.where(is_kept, np.arange(len(is_kept)), SPACE).astype(np.uint32)

"""Ratio expressions that round exactly and return null on division by zero."""

_DIVISION_SCALE = 6


def fraction(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double."""
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(numerator: str, denominator: str, precision: int, places: int) -> str:
    """Divide two numbers with at most four decimal places, rounding the exact quotient half away from zero.

    Spark rounds a quotient of wide decimals to six places, and double rounding can push a value just
    below a half upwards. Scaling the divisor moves the last required digit to the sixth place, so the result
    is rounded only once.
    """
    scale_factor = 10 ** (_DIVISION_SCALE - places)
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(38, 4)), CAST({denominator} AS DECIMAL(38, 4)) * {scale_factor})"
    return f"try_cast({quotient} * {scale_factor} AS DECIMAL({precision}, {places}))"


def percent(numerator: str, denominator: str, places: int = 2) -> str:
    """Return a percentage from 0 to 100, exactly rounded."""
    return rounded_ratio(f"100 * ({numerator})", denominator, places + 3, places)


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for reported totals."""
    return f"CAST({amount} AS DECIMAL(38, 2))"


def total(amount: str, condition: str | None = None) -> str:
    """Return the exact sum of an amount, optionally filtered by ``condition``; null if there are no values to sum."""
    return cast_money(
        f"sum({amount})"
        if condition is None
        else f"sum(CASE WHEN {condition} THEN {amount} END)"
    )

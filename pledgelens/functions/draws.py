"""Pseudorandom values derived only from a seed and a row key, so they are deterministic across retries and reruns."""

from pledgelens.functions.sql import literal


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a uniform value in [0, 1). Different salts produce independent values."""
    hash_expr = f"xxhash64({', '.join([*keys, literal(salt), f'{seed}L'])})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {literal(float(2**53))})"


def uniform_between(low: float, high: float, uniform_expr: str) -> str:
    """Scale a uniform value from [0, 1) to [low, high)."""
    return f"({literal(float(low))} + {literal(float(high - low))} * {uniform_expr})"


def uniform_int_between(low: int, high: int, uniform_expr: str) -> str:
    """Map a uniform value in [0, 1) to an integer from low to high, inclusive."""
    return f"int({low} + floor({high - low + 1} * {uniform_expr}))"

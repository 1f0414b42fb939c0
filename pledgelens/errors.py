"""Exceptions that callers are expected to handle."""


class PledgelensError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingInput(PledgelensError):
    """A required table, file, column, setting or upstream stage output is missing."""


class InvalidInput(PledgelensError):
    """An input exists but would produce incorrect results, such as a lookup table with duplicate keys."""


class ChecksFailed(PledgelensError):
    """A stage's checks failed, and the caller asked to stop on failure."""


class NotConverged(PledgelensError):
    """An iterative job reached its iteration limit before convergence could be confirmed."""

"""Spark SQL expression builders for column-level logic.

Each function takes SQL expression strings (usually column names) and returns one. Strings keep the rules
readable as SQL predicates, and let a whole projection reach the JVM in one call rather than one call per
operator. Those calls would dominate the planning time of a wide rule set.
"""

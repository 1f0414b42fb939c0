"""Streaming jobs that accept arbitrarily late data and process each row exactly once across restarts."""

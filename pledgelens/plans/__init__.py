"""Schedulable jobs. Each reads its inputs and validates its outputs before publishing them."""

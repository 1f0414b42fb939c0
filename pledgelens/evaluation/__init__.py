"""Evaluate the validation rules against a log of known defects and against injected defects."""

"""Data quality checks for the lookup tables and raw extracts, separate from the rule catalog."""

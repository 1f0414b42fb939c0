"""Generic DataFrame operators with no appraisal-specific logic."""

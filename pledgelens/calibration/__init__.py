"""Portfolio analyses for tuning lookup tables and thresholds. The lookup tables are never modified."""

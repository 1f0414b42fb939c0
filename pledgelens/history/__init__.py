"""Change tracking for appraisals across monthly snapshots."""

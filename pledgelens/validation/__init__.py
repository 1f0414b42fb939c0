"""Validate appraisals against the rule catalog and assign each a reliability level."""

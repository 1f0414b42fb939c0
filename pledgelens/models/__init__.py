"""Advisory ML models for scoring and ranking. They never change a rule's status or an appraisal's level."""

"""Star schema and data marts that link appraisal reliability to loan exposure."""

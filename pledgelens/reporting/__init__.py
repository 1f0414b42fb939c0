"""Dashboard measures and executive memo findings."""

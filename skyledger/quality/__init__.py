"""Data quality checks for the completeness, plausibility and consistency of observations."""

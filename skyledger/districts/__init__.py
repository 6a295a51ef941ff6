"""District-level summaries and comparisons of observations with valid dates."""

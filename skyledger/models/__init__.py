"""Statistical models that are trained, saved and scored on Spark."""

"""Input validation errors raised by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class RejectedInputError(ValueError):
    """Raised in strict mode for a row that lenient mode would quarantine."""

    @classmethod
    def raise_if_any(cls, rejected: DataFrame, reason: str) -> None:
        """Raise if `rejected` is not empty, including its first row as an example."""
        sample_row = rejected.first()
        if sample_row is not None:
            raise cls(f"At least one input row {reason}, such as {sample_row.asDict()}")

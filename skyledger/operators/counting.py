"""Row counts via observed metrics, so that checking a rare condition needs no extra scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_count(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, Callable[[], int | None]]:
    """Return the observed DataFrame and a getter for the number of rows matching `condition`.

    Call the getter after the first action on the DataFrame. It returns None if the metric is
    missing, which happens when Spark prunes an empty stage from the plan.
    """
    observation = Observation()

    def get_count() -> int | None:
        return observation.get["count"] if observation._jo.getRow().length() else None

    return df.observe(observation, F.count_if(condition).alias("count")), get_count

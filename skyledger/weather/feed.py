"""Feed messages that report, correct or retract a location's daily observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import MEASURES
from skyledger.weather.observations import DAY_KEY, filter_with_date_and_location

REPORT = "report"
CORRECTION = "correction"
RETRACTION = "retraction"


def reports(feed: DataFrame) -> DataFrame:
    """Return only report messages, excluding corrections and retractions."""
    return feed.filter(F.col("kind") == REPORT)


def last_messages(feed: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Return the latest message per location and day, ordered by `sent_at` and then `message_id`.

    `retracted` is true if that message is a retraction. Duplicates do not affect the result. On a
    stream in update mode, each batch emits the latest message for every affected location-day.
    """
    is_retracted = F.col("kind").eqNullSafe(RETRACTION).alias("retracted")
    message = F.struct("sent_at", "message_id", is_retracted, *measures)
    latest_df = (
        filter_with_date_and_location(feed)
        .groupBy(*DAY_KEY)
        .agg(F.max(message).alias("message"))
    )
    return latest_df.select(*DAY_KEY, "message.*")

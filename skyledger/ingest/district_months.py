"""Stored district-month statistics, refreshed incrementally from feed messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.ingest.daily import DailyTable
from skyledger.operators.figures import Metric, mean, row_count, total
from skyledger.operators.joins import lookup_join
from skyledger.sources import files
from skyledger.sources.stored import KeyedTable, by_month
from skyledger.sources.workspace import pin
from skyledger.weather.locations import districts
from skyledger.weather.observations import (
    filter_with_date_and_location,
    with_year_month,
)
from skyledger.weather.prepared import (
    DISTRICT_MONTH,
    FIRST_REPORT_YEAR,
    summarise_districts,
)

STATS_MEASURES = ("precipitation_hours", "temperature_2m_mean")
STATS_FIELDS = {
    "district": "string",
    "year": "int",
    "month": "int",
    "location_days": "bigint",
    "total_precipitation": "double",
    "mean_temperature": "double",
}

_LOCATION_MONTH_KEYS = ["location_id", "year", "month"]


def stats_metrics() -> dict[str, Metric]:
    """Return the metrics aggregated over location-days for each district and month."""
    return {
        "location_days": row_count(),
        "total_precipitation": total("precipitation_hours"),
        "mean_temperature": mean("temperature_2m_mean"),
    }


class DistrictMonths:
    """Statistics over the location-days of each district and month, from `min_year` onwards.

    Daily rows are also stored, partitioned by month, so a refresh never rescans raw observations.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_year: int = FIRST_REPORT_YEAR
    ):
        fields = {**STATS_FIELDS, "refreshed": "boolean"}
        self.table = KeyedTable(spark, path, fields, DISTRICT_MONTH, by_month)
        self.days = DailyTable(spark, files.join(path, "days"), STATS_MEASURES)
        self.min_year = min_year

    def read(self) -> DataFrame:
        """Return the statistics; `refreshed` flags district-months affected by feed messages."""
        return self.table.read()

    def load_archive(self, observations: DataFrame, locations: DataFrame) -> None:
        """Create the table from archived observations, without applying the feed."""
        self.days.load_archive(self._recent(observations))
        self.table.create(_compute_stats(self.days.read(), locations, refreshed=False))

    def refresh(
        self, locations: DataFrame, feed: DataFrame, since: datetime | None = None
    ) -> None:
        """Recompute district-months affected by the feed, and delete any with no daily rows left.

        Pass only the new messages in `feed`, or use `since` to filter a longer feed by `sent_at`.
        A refresh is idempotent, and rerunning an interrupted one completes it.
        """
        messages = self._recent(
            feed if since is None else feed.filter(F.col("sent_at") >= since)
        )
        self.days.apply_messages(messages)
        lookup = pin(districts(locations))
        feed_keys = messages.select(*_LOCATION_MONTH_KEYS).distinct()
        affected = pin(
            feed_keys.join(lookup, "location_id").select(*DISTRICT_MONTH).distinct()
        )
        location_months = lookup_join(lookup, affected, ["district"], "location_id")
        days = self.days.table.read(
            matching=pin(location_months.select(*_LOCATION_MONTH_KEYS))
        )
        self.table.replace(affected, _compute_stats(days, locations, refreshed=True))

    def _recent(self, df: DataFrame) -> DataFrame:
        return filter_with_date_and_location(df).filter(F.col("year") >= self.min_year)


def _compute_stats(days: DataFrame, locations: DataFrame, refreshed: bool) -> DataFrame:
    stats = summarise_districts(
        with_year_month(days), locations, DISTRICT_MONTH, **stats_metrics()
    )
    return stats.withColumn("refreshed", F.lit(refreshed))

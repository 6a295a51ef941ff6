"""Monthly and weekly reports, updated incrementally from the observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import week_start
from skyledger.functions.numbers import percentage
from skyledger.ingest.district_months import STATS_FIELDS, STATS_MEASURES, stats_metrics
from skyledger.operators import figures
from skyledger.reports.radiation import high_radiation_flag
from skyledger.sources.stored import AppendTable, KeyedTable, by_month
from skyledger.sources.workspace import pin
from skyledger.streaming.job import StreamJob, deduplicate_messages
from skyledger.streaming.lookup import build_district_lookup
from skyledger.streaming.totals import upsert_aggregates
from skyledger.weather.feed import last_messages, reports
from skyledger.weather.observations import (
    DAY_KEY,
    filter_valid_dates,
    filter_with_year_month,
    with_year_month,
)
from skyledger.weather.prepared import DISTRICT_MONTH, FIRST_REPORT_YEAR

_SECONDS_PER_DAY = 86_400


class DistrictMonthlyStats(StreamJob):
    """Maintain district-month `stats` over the non-retracted location-days stored in `days`.

    Affected months are recomputed from their daily rows, because subtracting old readings would
    accumulate rounding errors. Daily rows are stored with their district, so after renaming a
    location, rerun the job from scratch in a new folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: DataFrame,
        min_year: int = FIRST_REPORT_YEAR,
    ):
        super().__init__(spark, folder)
        self.districts = build_district_lookup(locations)
        self.min_year = min_year
        fields = {
            "location_id": "string",
            "obs_date": "date",
            **{name: STATS_FIELDS[name] for name in DISTRICT_MONTH},
            **dict.fromkeys(STATS_MEASURES, "double"),
        }
        self.days = KeyedTable(
            spark, self.path("days"), fields, DAY_KEY, by_month, "district"
        )
        self.stats = KeyedTable(
            spark, self.path("stats"), STATS_FIELDS, DISTRICT_MONTH, by_month
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return last_messages(stream, STATS_MEASURES).filter(
            F.year("obs_date") >= self.min_year
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        changes = self.districts.join(with_year_month(batch_df), "obs_date")
        self.days.upsert(changes, batch, deleted=F.col("retracted"))
        affected_months = pin(changes.select(*DISTRICT_MONTH).distinct())
        days = self.days.read(matching=affected_months)
        stats = figures.summarise(days, DISTRICT_MONTH, **stats_metrics())
        self.stats.replace(affected_months, stats, batch)

    def result(self) -> DataFrame:
        return self.stats.read()


class RadiationShare(StreamJob):
    """Maintain the monthly percentage of high-radiation days across the archive and new reports."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        super().__init__(spark, folder)
        self.districts = build_district_lookup(locations)
        fields = {"month": "int", "row_count": "bigint", "above": "bigint"}
        self.counts = KeyedTable(spark, self.path("counts"), fields, ["month"])

    def load_archive(self, observations: DataFrame) -> None:
        """Initialize `counts` from the archive before the first run. A no-op on later runs."""
        if not self.counts.exists():
            self.counts.create(self._count(observations))

    def track(self, stream: DataFrame) -> DataFrame:
        required_cols = ["message_id", "location_id", "date", "shortwave_radiation"]
        return deduplicate_messages(reports(stream).select(*required_cols))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        upsert_aggregates(
            self.counts, self._count(batch_df), batch, row_count=F.sum, above=F.sum
        )

    def result(self) -> DataFrame:
        high_radiation_pct = percentage("above", "row_count").alias(
            "percentage_above_15_MJ"
        )
        return self.counts.read().select("month", "row_count", high_radiation_pct)

    def _count(self, df: DataFrame) -> DataFrame:
        metrics = {
            "row_count": figures.row_count(),
            "above": figures.total(high_radiation_flag()),
        }
        monthly_groups = filter_with_year_month(df).groupBy("location_id", "month")
        partial_counts = pin(monthly_groups.agg(*figures.partial_aggregates(metrics)))
        joined_df = self.districts.join(partial_counts, "month")
        return joined_df.groupBy("month").agg(*figures.final_aggregates(metrics))


class WeeklyMaxima(StreamJob):
    """Maintain weekly maximum temperatures per district in `weeks`, routing late reports to `late`.

    A report is late if it was sent at or after midnight UTC, `deadline_days` after the Monday of
    its observation week. Lateness depends on event time (`sent_at`), not processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: DataFrame,
        deadline_days: int = 10,
    ):
        super().__init__(spark, folder)
        self.districts = build_district_lookup(locations)
        self.deadline_days = deadline_days
        key_fields = {"district": "string", "week_start": "date"}
        metric_fields = {
            "on_time_reports": "bigint",
            "late_reports": "bigint",
            "weekly_max_temperature": "double",
        }
        report_fields = {
            "message_id": "bigint",
            "sent_at": "timestamp",
            "location_id": "string",
            "obs_date": "date",
            "temperature_2m_max": "double",
        }
        self.weeks = KeyedTable(
            spark, self.path("weeks"), key_fields | metric_fields, key_fields
        )
        self.late = AppendTable(spark, self.path("late"), report_fields | key_fields)

    def track(self, stream: DataFrame) -> DataFrame:
        required_cols = ["message_id", "sent_at", *DAY_KEY, "temperature_2m_max"]
        return deduplicate_messages(
            filter_valid_dates(reports(stream)).select(*required_cols)
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        joined_df = self.districts.join(batch_df, "message_id")
        joined_df = joined_df.withColumn("week_start", week_start("obs_date"))
        deadline_epoch_day = F.unix_date("week_start") + self.deadline_days
        deadline = deadline_epoch_day.cast("bigint") * _SECONDS_PER_DAY
        is_late = F.unix_seconds("sent_at") >= deadline
        self.late.append(joined_df.filter(is_late), batch)
        batch_aggregates = joined_df.groupBy(*self.weeks.key).agg(
            F.count_if(~is_late).alias("on_time_reports"),
            F.count_if(is_late).alias("late_reports"),
            F.max(F.when(~is_late, F.col("temperature_2m_max"))).alias(
                "weekly_max_temperature"
            ),
        )
        merge_funcs = {
            "on_time_reports": F.sum,
            "late_reports": F.sum,
            "weekly_max_temperature": F.max,
        }
        upsert_aggregates(self.weeks, batch_aggregates, batch, **merge_funcs)

    def result(self) -> DataFrame:
        return self.weeks.read()

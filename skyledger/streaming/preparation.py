"""Streaming jobs that append incoming reports and files to prepared weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import has_year_month
from skyledger.ingest import uploads
from skyledger.schemas import FEED_FIELDS, PREPARED_FIELDS
from skyledger.sources.stored import AppendTable, KeyedTable
from skyledger.streaming.job import StreamJob, deduplicate_messages
from skyledger.streaming.lookup import build_district_lookup
from skyledger.streaming.totals import upsert_aggregates
from skyledger.weather.feed import reports
from skyledger.weather.observations import filter_with_year_month, with_year_month

_LINE_KEY = {"file_id": "bigint", "line_no": "bigint"}
_MONTH_KEY = {"district": "string", "year": "int", "month": "int"}


class PrepareReports(StreamJob):
    """Append deduplicated reports to `weather`, or to `quarantine` if no year-month is parsable."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        super().__init__(spark, folder)
        self.districts = build_district_lookup(locations)
        fields = {"message_id": "bigint", **PREPARED_FIELDS}
        self.weather = AppendTable(spark, self.path("weather"), fields)
        self.quarantine = AppendTable(spark, self.path("quarantine"), FEED_FIELDS)

    def track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(reports(stream))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        joined_df = self.districts.join(batch_df, "message_id")
        self.weather.append(filter_with_year_month(joined_df), batch)
        self.quarantine.append(joined_df.filter(~has_year_month(F.col("date"))), batch)

    def result(self) -> DataFrame:
        return self.weather.read()


class IngestUploads(StreamJob):
    """Append uploaded lines to `weather` or `quarantine` and update district-month `totals`."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        super().__init__(spark, folder)
        self.districts = build_district_lookup(locations)
        self.weather = AppendTable(
            spark, self.path("weather"), _LINE_KEY | PREPARED_FIELDS
        )
        quarantine_fields = _LINE_KEY | {"line": "string", "reason": "string"}
        self.quarantine = AppendTable(spark, self.path("quarantine"), quarantine_fields)
        totals_fields = _MONTH_KEY | {
            "row_count": "bigint",
            "total_precipitation": "double",
        }
        self.totals = KeyedTable(spark, self.path("totals"), totals_fields, _MONTH_KEY)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        checked_df = uploads.validate_lines(batch_df)
        valid_df = with_year_month(uploads.good_lines(checked_df)).withColumn(
            "line", F.struct(*_LINE_KEY)
        )
        self.weather.append(self.districts.join(valid_df, "line"), batch)
        self.quarantine.append(uploads.get_rejected_lines(checked_df), batch)
        batch_aggregates = (
            self.weather.read_batches([batch])
            .groupBy(*_MONTH_KEY)
            .agg(
                F.count("*").alias("row_count"),
                F.sum("precipitation_hours").alias("total_precipitation"),
            )
        )
        upsert_aggregates(
            self.totals,
            batch_aggregates,
            batch,
            row_count=F.sum,
            total_precipitation=F.sum,
        )

    def result(self) -> DataFrame:
        return self.totals.read()

"""The stored daily table: one row per location and day, updated by incremental merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.operators.joins import split_skewed_keys
from skyledger.schemas import MEASURE_FIELDS, MEASURES
from skyledger.sources.stored import KeyedTable, by_month
from skyledger.sources.workspace import pin
from skyledger.weather.feed import last_messages
from skyledger.weather.observations import (
    DAY_KEY,
    filter_with_date_and_location,
    location_days,
)

DAILY_FIELDS = {
    "location_id": "string",
    "obs_date": "date",
    **MEASURE_FIELDS,
    "origin": "string",
    "message_id": "bigint",
    "sent_at": "timestamp",
}


def deduplicate(observations: DataFrame) -> DataFrame:
    """Keep the last row per location and day, adding a `versions` count and a `conflicting` flag.

    Most keys have one row, and the aggregation buffer is several times wider than that row. Rows
    are therefore shuffled unaggregated; only keys too skewed for one task get partial aggregation.
    """

    def has_conflict(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return partly_null | ~F.min(name).eqNullSafe(F.max(name))

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*DAY_KEY).agg(
            F.max("row_no").alias("row_no"),
            *[F.max_by(name, "row_no").alias(name) for name in MEASURES],
            F.count("*").alias("versions"),
            F.greatest(*map(has_conflict, MEASURES)).alias("conflicting"),
        )

    valid = filter_with_date_and_location(observations).select(
        *DAY_KEY, "row_no", *MEASURES
    )
    non_skewed, skewed = split_skewed_keys(valid, DAY_KEY)
    num_partitions = settings.estimate_task_count(
        observations.sparkSession, observations.count()
    )
    deduplicated = aggregate_by_day(non_skewed.repartition(num_partitions, *DAY_KEY))
    return (
        deduplicated if skewed is None else deduplicated.union(aggregate_by_day(skewed))
    )


class DailyTable:
    """The seven measures per location and day, with their `origin`: archive, upload or feed.

    A merge reads only the affected month partitions and commits atomically. An interrupted merge
    is safe to rerun.
    """

    def __init__(
        self, spark: SparkSession, path: str, measures: tuple[str, ...] = MEASURES
    ):
        excluded = set(MEASURES) - set(measures)
        fields = {
            name: dtype for name, dtype in DAILY_FIELDS.items() if name not in excluded
        }
        self.measures = measures
        self.table = KeyedTable(
            spark, path, fields, DAY_KEY, by_month, together=["location_id"]
        )

    def read(self) -> DataFrame:
        """Return the current, non-deleted rows."""
        return self.table.read()

    def load_archive(self, observations: DataFrame) -> None:
        """Create the table from the last observation for each location and day."""
        self.table.create(_with_file_origin(location_days(observations), "archive"))

    def backfill(self, uploads: DataFrame) -> None:
        """Insert missing location-days, using the last uploaded line for each.

        Existing rows are never updated, even to fill nulls, and retracted rows are not restored.
        """
        line = F.struct("file_id", "line_no", *MEASURES)
        incoming = pin(uploads.groupBy(*DAY_KEY).agg(F.max(line).alias("line")))
        existing = self.table.records(incoming.select(*DAY_KEY))
        missing = incoming.join(existing, DAY_KEY, "left_anti").select(
            *DAY_KEY, "line.*"
        )
        self.table.upsert(_with_file_origin(missing, "upload"))

    def apply_messages(self, feed: DataFrame) -> None:
        """Apply a batch of feed messages as inserts, updates and deletes.

        Each key tracks its latest message, even a retraction, and only a newer message changes it.
        The merge is therefore idempotent, and batches may arrive out of order.
        """
        incoming = pin(last_messages(feed, self.measures))
        version = F.struct("sent_at", "message_id")
        # Archive rows have a null message_id, so Parquet statistics let this filter skip them all.
        applied = (
            self.table.records(incoming.select(*DAY_KEY))
            .filter(F.col("message_id").isNotNull())
            .groupBy(*DAY_KEY)
            .agg(F.max(version).alias("applied"))
        )
        is_newer = F.col("applied").isNull() | (version > F.col("applied"))
        changes = incoming.join(applied, DAY_KEY, "left").filter(is_newer)
        self.table.upsert(
            changes.withColumn("origin", F.lit("feed")), deleted=F.col("retracted")
        )

    def apply_backlog(self, feed: DataFrame, num_batches: int) -> None:
        """Apply a backlog in equal `sent_at` intervals, so a failure loses at most one batch."""
        sent_micros = F.unix_micros("sent_at")
        min_micros, max_micros = feed.agg(
            F.min(sent_micros), F.max(sent_micros)
        ).first()
        if min_micros is None:
            return
        interval = (max_micros - min_micros) // num_batches + 1
        for start in range(min_micros, max_micros + 1, interval):
            bounds = [
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval - 1)
            ]
            self.apply_messages(feed.filter(F.col("sent_at").between(*bounds)))


def _with_file_origin(days: DataFrame, origin: str) -> DataFrame:
    """Add `origin` and null message columns to rows loaded from a file."""
    return days.withColumns(
        {"origin": F.lit(origin), "message_id": F.lit(None), "sent_at": F.lit(None)}
    )

"""Streaming jobs that audit sender activity and corrections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.asof import asof_join
from skyledger.operators.joins import lookup_join
from skyledger.sources.stored import KeyedTable, by_location, by_month
from skyledger.sources.workspace import pin
from skyledger.streaming.job import StreamJob, deduplicate_messages
from skyledger.weather.feed import CORRECTION, REPORT, reports
from skyledger.weather.observations import DAY_KEY, filter_with_date_and_location

_MICROS_PER_SECOND = 1_000_000


class ReportingSessions(StreamJob):
    """Sessionize each location's messages into the `sessions` table.

    Spark's session windows are finalized by the watermark. This job instead merges new messages
    with the stored session intervals, so a late message can still extend a session or merge two.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=36)
    ):
        super().__init__(spark, folder)
        self.gap_micros = max_gap // timedelta(microseconds=1)
        fields = {
            "location_id": "string",
            "first_sent": "timestamp",
            "last_sent": "timestamp",
            "message_count": "bigint",
        }
        key_cols = ["location_id", "first_sent"]
        self.sessions = KeyedTable(
            spark, self.path("sessions"), fields, key_cols, by_location
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(
            stream.select("message_id", "location_id", "sent_at").dropna()
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        # Messages in a time bucket of width `max_gap` always share a session. Pre-aggregating them
        # limits the window in `_merge` to one new row per location and bucket.
        sent_micros = F.unix_micros("sent_at")
        bucket_start = sent_micros - F.pmod(sent_micros, F.lit(self.gap_micros))
        new_df = batch_df.groupBy("location_id", bucket_start.alias("slot")).agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("message_count"),
        )
        stored_df = pin(
            self.sessions.read(matching=batch_df.select("location_id").distinct())
        )
        self.sessions.revise(
            stored_df, self._merge(new_df.drop("slot").unionByName(stored_df)), batch
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("location_id").orderBy("first_sent")
        previous_end = F.max("last_sent").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_sent") - F.unix_micros(previous_end)
        return (
            intervals.withColumn("opens", idle_micros > self.gap_micros)
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy("location_id", "session")
            .agg(
                F.min("first_sent").alias("first_sent"),
                F.max("last_sent").alias("last_sent"),
                F.sum("message_count").alias("message_count"),
            )
        )


class CorrectionPairs(StreamJob):
    """Match each correction to the report it amends and upsert the result into `pairs`.

    Reports and corrections are stored in `messages` because a late report may change a
    correction's match. Upserting into that table also deduplicates redelivered messages, so the
    stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        day_fields = {"location_id": "string", "obs_date": "date"}
        message_fields = {
            **day_fields,
            "kind": "string",
            "sent_at": "timestamp",
            "message_id": "bigint",
            "temperature_2m_mean": "double",
        }
        pair_fields = {
            "correction_id": "bigint",
            "report_id": "bigint",
            **day_fields,
            "delay_seconds": "bigint",
            "reported_temperature": "double",
            "corrected_temperature": "double",
        }
        layout = {"partitioning": by_month, "sort_by": "location_id"}
        self.messages = KeyedTable(
            spark, self.path("messages"), message_fields, ["message_id"], **layout
        )
        self.pairs = KeyedTable(
            spark, self.path("pairs"), pair_fields, ["correction_id"], **layout
        )

    def track(self, stream: DataFrame) -> DataFrame:
        messages = filter_with_date_and_location(
            stream.filter(F.col("kind").isin(REPORT, CORRECTION))
        )
        return messages.select(*self.messages.fields)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.messages.upsert(batch_df.distinct(), batch)
        affected_messages = pin(
            self.messages.read(matching=batch_df.select(*DAY_KEY).distinct())
        )
        self.pairs.upsert(pair_corrections(affected_messages), batch)

    def result(self) -> DataFrame:
        return self.pairs.read()


def pair_corrections(messages: DataFrame) -> DataFrame:
    """Join each correction to the latest report for its location-day sent at or before it.

    `messages` must already be deduplicated.
    """
    corrections = messages.filter(F.col("kind") == CORRECTION)
    reports_df = reports(messages).select(
        *DAY_KEY, "sent_at", "message_id", "temperature_2m_mean"
    )
    corrected_days = corrections.select(*DAY_KEY).distinct()
    reports_df = lookup_join(
        reports_df, corrected_days, DAY_KEY, "message_id", "left_semi"
    )
    delay_micros = F.unix_micros("sent_at") - F.unix_micros("event.sent_at")
    return asof_join(corrections, reports_df, DAY_KEY, "sent_at", "message_id").select(
        F.col("message_id").alias("correction_id"),
        F.col("event.message_id").alias("report_id"),
        *DAY_KEY,
        F.call_function("div", delay_micros, F.lit(_MICROS_PER_SECOND)).alias(
            "delay_seconds"
        ),
        F.col("event.temperature_2m_mean").alias("reported_temperature"),
        F.col("temperature_2m_mean").alias("corrected_temperature"),
    )

"""Streaming jobs for each location's latest conditions, heat record alerts and dry spells."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import day_bit
from skyledger.operators.runs import find_consecutive_runs
from skyledger.schemas import MEASURE_FIELDS, MEASURES
from skyledger.sources.stored import AppendTable, KeyedTable, by_location, by_month
from skyledger.sources.workspace import pin
from skyledger.streaming.job import StreamJob, deduplicate_messages
from skyledger.streaming.lookup import StaticLookup
from skyledger.weather.feed import last_messages, reports
from skyledger.weather.observations import DAY_KEY, filter_with_date_and_location

_DAY_FIELDS = {"location_id": "string", "obs_date": "date"}


class LatestConditions(StreamJob):
    """Maintain each location's most recent non-retracted day in `latest`.

    The full history is stored in `days`. It is searched only when a location's latest day is
    retracted, scanning monthly partitions backwards until a replacement is found.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = {**_DAY_FIELDS, "message_id": "bigint", **MEASURE_FIELDS}
        self.days = KeyedTable(spark, self.path("days"), fields, DAY_KEY, by_month)
        self.latest = KeyedTable(spark, self.path("latest"), fields, ["location_id"])

    def track(self, stream: DataFrame) -> DataFrame:
        return last_messages(stream).drop("sent_at")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.days.upsert(batch_df, batch, deleted=F.col("retracted"))
        stored_df = self.latest.read(matching=batch_df.select("location_id").distinct())
        stored_df = stored_df.join(batch_df, DAY_KEY, "left_anti").withColumn(
            "retracted", F.lit(False)
        )
        latest_df = pin(_newest(batch_df.unionByName(stored_df), "retracted"))
        retracted_df = latest_df.filter("retracted")
        current_df = latest_df.filter(~F.col("retracted")).drop("retracted")
        last_month = retracted_df.agg(F.max(by_month(retracted_df))).first()[0] or -1
        months = [month for month in self.days.partitions() if month <= last_month]
        lookback = 1
        while months and not retracted_df.isEmpty():
            fallback_df = pin(
                _newest(
                    self.days.read(
                        retracted_df.select("location_id"), months[-lookback:]
                    )
                )
            )
            current_df = current_df.unionByName(fallback_df)
            retracted_df = pin(
                retracted_df.join(fallback_df, "location_id", "left_anti")
            )
            months = months[:-lookback]
            lookback = 2 * lookback
        self.latest.replace(latest_df, current_df, batch)

    def result(self) -> DataFrame:
        return self.latest.read()


def _newest(days: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each location's row with the latest `obs_date`. There must be no ties."""
    columns = ["obs_date", "message_id", *MEASURES, *extra_cols]
    agg_exprs = [F.max_by(name, "obs_date").alias(name) for name in columns]
    return days.groupBy("location_id").agg(*agg_exprs)


class RecordAlerts(StreamJob):
    """Append reports that exceed the archived heat record for their calendar month to `alerts`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_fields = {"location_id": "string", "month": "int"}
        record_fields = {"archived_record": "double"}
        alert_fields = {
            "message_id": "bigint",
            **_DAY_FIELDS,
            "temperature_2m_max": "double",
        }
        self.records = KeyedTable(
            spark, self.path("records"), key_fields | record_fields, key_fields
        )
        self.alerts = AppendTable(
            spark, self.path("alerts"), alert_fields | record_fields
        )

    def load_archive(self, observations: DataFrame) -> None:
        """Initialize `records` from the archive before the first run. A no-op on later runs."""
        monthly_groups = filter_with_date_and_location(observations).groupBy(
            *self.records.key
        )
        self.records.create(
            monthly_groups.agg(F.max("temperature_2m_max").alias("archived_record"))
        )

    def track(self, stream: DataFrame) -> DataFrame:
        required_cols = ["message_id", *DAY_KEY, "temperature_2m_max"]
        readings = filter_with_date_and_location(reports(stream)).select(*required_cols)
        return deduplicate_messages(readings.dropna())

    def store(self, batch_df: DataFrame, batch: int) -> None:
        joined_df = self._archive.join(
            batch_df.withColumn("month", F.month("obs_date")), "message_id"
        )
        is_record = F.col("temperature_2m_max") > F.col("archived_record")
        self.alerts.append(joined_df.filter(is_record), batch)

    def result(self) -> DataFrame:
        return self.alerts.read()

    @cached_property
    def _archive(self) -> StaticLookup:
        if not self.records.exists():
            raise RuntimeError("Call load_archive before the stream starts")
        return StaticLookup(self.records.read(), self.records.key)


class DrySpells(StreamJob):
    """Maintain each location's dry spells in `spells`, merging or splitting them on late data.

    Location history is stored in `months` as two bitmasks per month: one for reported,
    non-retracted days and one for dry days. Recomputing spells therefore reads one row per month
    rather than one per day. Only changed spells are written.
    """

    def __init__(self, spark: SparkSession, folder: str, min_days: int = 5):
        super().__init__(spark, folder)
        self.min_days = min_days
        key_fields = {"location_id": "string", "month_start": "date"}
        spell_fields = {
            "location_id": "string",
            "start_date": "date",
            "end_date": "date",
            "dry_days": "int",
            "ongoing": "boolean",
        }
        mask_fields = {"in_force": "int", "dry": "int"}
        self.months = KeyedTable(
            spark,
            self.path("months"),
            key_fields | mask_fields,
            key_fields,
            by_location,
        )
        spell_key = ["location_id", "start_date"]
        self.spells = KeyedTable(
            spark, self.path("spells"), spell_fields, spell_key, by_location
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return last_messages(stream, ("precipitation_hours",))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.months.upsert(self._updated_masks(batch_df), batch)
        affected_locations = batch_df.select("location_id").distinct()
        spells = self._spells(self.months.read(matching=affected_locations))
        self.spells.revise(self.spells.read(matching=affected_locations), spells, batch)

    def result(self) -> DataFrame:
        return self.spells.read()

    def _updated_masks(self, days: DataFrame) -> DataFrame:
        def build_mask(condition: Column) -> Column:
            return F.bit_or(F.when(condition, day_bit("obs_date")).otherwise(0))

        def merge_mask(name: str) -> Column:
            unchanged_bits = F.zeroifnull(name).bitwiseAND(F.bitwise_not("changed"))
            return unchanged_bits.bitwiseOR(F.col(f"now_{name}")).alias(name)

        is_active = ~F.col("retracted")
        key_cols = self.months.key
        month_start = F.trunc("obs_date", "month").alias("month_start")
        changes = days.groupBy("location_id", month_start).agg(
            build_mask(F.lit(True)).alias("changed"),
            build_mask(is_active).alias("now_in_force"),
            build_mask(is_active & (F.col("precipitation_hours") == 0)).alias(
                "now_dry"
            ),
        )
        stored_df = self.months.read(matching=changes.select(*key_cols))
        return changes.join(stored_df, key_cols, "left").select(
            *key_cols, merge_mask("in_force"), merge_mask("dry")
        )

    def _spells(self, monthly_masks: DataFrame) -> DataFrame:
        highest_bit = F.length(F.bin("in_force")) - 1
        last_day = F.max(F.date_add("month_start", highest_bit))
        dry_days = (
            monthly_masks.filter(F.col("in_force") != 0)
            .withColumn("last_day", last_day.over(Window.partitionBy("location_id")))
            .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
            .filter(F.getbit("dry", "bit") == 1)
            .withColumn("obs_date", F.date_add("month_start", "bit"))
        )
        is_ongoing = (F.max("obs_date") == F.max("last_day")).alias("ongoing")
        spells = find_consecutive_runs(
            dry_days, ["location_id"], is_ongoing, min_days=self.min_days
        )
        return spells.withColumnRenamed("run_days", "dry_days")

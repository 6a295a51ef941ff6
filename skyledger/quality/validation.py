"""Row-level validation rules for observations, and an audit of rows the location join drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.dates import real_date
from skyledger.functions.numbers import finite
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.joins import lookup_join
from skyledger.schemas import MEASURES
from skyledger.weather.locations import current_locations

# Physically plausible range of air temperatures, in degrees Celsius.
COLDEST, HOTTEST = -90, 60
HOURS_PER_DAY = 24

# Measures that cannot be negative.
NON_NEGATIVE_MEASURES = (
    "evapotranspiration",
    "shortwave_radiation",
    "sunshine_duration",
    "wind_speed_max",
)

# Concurrent writers let each task keep one file open per outcome instead of sorting by outcome.
# Spark falls back to sorting once the limit is reached, so use the number of outcomes plus one.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A comparison with null is not a violation."""
    t_min, t_mean, t_max = (
        finite(f"temperature_2m_{stat}") for stat in ("min", "mean", "max")
    )
    measures = {name: finite(name) for name in MEASURES}
    return {
        "unlisted_location": F.col("listed").isNull(),
        "bad_date": real_date(F.col("date")).isNull(),
        "missing_measure": F.greatest(*[value.isNull() for value in measures.values()]),
        "temperature_range": (F.least(t_min, t_mean, t_max) < COLDEST)
        | (F.greatest(t_min, t_mean, t_max) > HOTTEST),
        "temperature_order": (t_min > t_mean) | (t_mean > t_max) | (t_min > t_max),
        "hours_range": ~measures["precipitation_hours"].between(0, HOURS_PER_DAY),
        "negative_measure": F.least(*[measures[name] for name in NON_NEGATIVE_MEASURES])
        < 0,
        "sunshine_over_daylight": measures["sunshine_duration"]
        > finite("daylight_duration"),
    }


def validate_observations(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a `broken_rules` array column listing the rules that each observation violates."""
    known_ids_df = locations.select(
        "location_id", F.lit(True).alias("listed")
    ).distinct()
    num_tasks = settings.estimate_task_count(
        observations.sparkSession, observations.count()
    )
    joined_df = lookup_join(
        observations, known_ids_df, ["location_id"], "row_no", "left", num_tasks
    )
    # Concatenating the rule names supports codegen, whereas filtering an array does not.
    rule_names = F.concat_ws(
        ",",
        *[
            F.when(is_violated, name)
            for name, is_violated in get_validation_rules().items()
        ],
    )
    broken_rules = F.array_remove(F.split("_names", ","), "").alias("broken_rules")
    return with_column_no_pushdown(joined_df, "_names", rule_names).select(
        *observations.columns, broken_rules
    )


def split_observations(
    observations: DataFrame, locations: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined observations in one pass, and return both DataFrames.

    Overwrites `output_path` with the partitions `outcome=clean` and `outcome=quarantine`.
    """
    outcome = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    validated_df = validate_observations(observations, locations).withColumn(
        "outcome", outcome
    )
    writer = validated_df.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    )
    with settings.overridden(observations.sparkSession, _UNSORTED_WRITE_CONF):
        writer.parquet(output_path, mode="overwrite")
    written_df = observations.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    is_clean = F.col("outcome") == "clean"
    return (
        written_df.filter(is_clean).drop("outcome", "broken_rules"),
        written_df.filter(~is_clean).drop("outcome"),
    )


def audit_location_matches(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the observation count and match status of every location id in either table."""
    counts_df = observations.groupBy("location_id").agg(
        F.count("*").alias("observation_rows")
    )
    lookup_df = current_locations(locations, "city_name").withColumn(
        "listed", F.lit(True)
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("observation_rows").isNull(), "silent")
        .when(F.col("city_name").isNull(), "unnamed")
        .otherwise("matched")
    )
    return counts_df.join(lookup_df, "location_id", "full").select(
        "location_id",
        F.col("city_name").alias("district"),
        F.zeroifnull("observation_rows").alias("observation_rows"),
        status.alias("status"),
    )

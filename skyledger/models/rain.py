"""Next-day rain probability, predicted from a location's weather up to the current day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.windows import sliding_total
from skyledger.models import training
from skyledger.weather.observations import DAY_KEY

FIRST_TEST_YEAR = 2017

_READINGS = (
    "precipitation_hours",
    "relative_humidity",
    "sea_level_pressure",
    "cloud_cover",
)
_RECENT_DAYS = 30
_INPUTS = (*_READINGS, "wet", "recent_wet_share")


def build_labelled_features(location_days: DataFrame) -> DataFrame:
    """Build features and the `rained_next_day` label for location-days with precipitation data.

    The label is null if the next calendar day has no data. The features use no future data.
    """
    rain_hours = F.col("precipitation_hours")
    day = F.col("day")
    location_window = Window.partitionBy("location_id").orderBy(day)
    has_next_day = F.lead(day).over(location_window) == day + 1
    wet_days, observed_days = (
        sliding_total(aggregate, location_window.rangeBetween, 1 - _RECENT_DAYS, 0)
        for aggregate in (F.sum("wet"), F.count("*"))
    )
    return (
        location_days.filter(rain_hours.isNotNull())
        .withColumns(
            {"day": F.unix_date("obs_date"), "wet": (rain_hours > 0).cast("int")}
        )
        .select(
            *DAY_KEY,
            *_READINGS,
            "wet",
            F.month("obs_date").alias("month"),
            (wet_days / observed_days).alias("recent_wet_share"),
            F.when(has_next_day, F.lead(rain_hours).over(location_window) > 0).alias(
                "rained_next_day"
            ),
        )
    )


def train(
    features_df: DataFrame, model_path: str, first_test_year: int = FIRST_TEST_YEAR
) -> None:
    """Fit and save a logistic regression on rows whose label date is before `first_test_year`."""
    label = F.col("rained_next_day")
    in_train_period = F.year(F.date_add("obs_date", 1)) < first_test_year
    labelled = features_df.filter(label.isNotNull() & in_train_period)
    train_df = labelled.select(*_INPUTS, "month", label.cast("double").alias("label"))
    training.train(
        train_df,
        training.ModelSpec(_INPUTS, training.SEASON_TERMS, logistic=True),
        model_path,
    )


def score(
    features_df: DataFrame, model_path: str, from_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the label, `probability` and `baseline` rate for each day from `from_year` on."""
    scored = training.apply_saved_model(
        features_df.filter(F.year("obs_date") >= from_year), model_path
    )
    probability = F.col("prediction").alias("probability")
    return scored.select(*DAY_KEY, "rained_next_day", probability, "baseline")

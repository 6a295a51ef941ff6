"""A skew-resistant as-of join that avoids processing a hot key's full history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import salted_join


def asof_join(
    df: DataFrame, events: DataFrame, on: Sequence[str], time_col: str, salt_col: str
) -> DataFrame:
    """Join each row to its key's latest event at or before its timestamp, as the struct `event`.

    Timestamp ties are broken by the other event columns. Rows with no matching event are dropped.

    Both sides are first aggregated to one row per key and timestamp. The latest event is then
    forward-filled in two steps, across seconds and within each second, so window partition size
    is bounded by the time range and timestamp resolution, regardless of the row count.
    """
    payload_cols = [name for name in events.columns if name not in (*on, time_col)]
    epoch_second = F.unix_seconds(time_col).alias("_second")
    event_rows = events.select(
        *on, time_col, epoch_second, F.struct(time_col, *payload_cols).alias("event")
    )
    lookup_rows = df.select(*on, time_col, epoch_second, F.lit(True).alias("_wanted"))
    combined = event_rows.unionByName(lookup_rows, allowMissingColumns=True)
    agg_exprs = [F.max("event").alias("event"), F.max("_wanted").alias("_wanted")]

    prior_seconds_window = (
        Window.partitionBy(*on)
        .orderBy("_second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        combined.groupBy(*on, "_second")
        .agg(*agg_exprs)
        .withColumn("event", F.max("event").over(prior_seconds_window))
        .filter("_wanted")
        .drop("_wanted")
    )
    within_second_window = (
        Window.partitionBy(*on, "_second")
        .orderBy(F.asc_nulls_first(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_events = (
        combined.groupBy(*on, "_second", time_col)
        .agg(*agg_exprs)
        .unionByName(prior_events, allowMissingColumns=True)
        .withColumn("event", F.max("event").over(within_second_window))
        .filter(F.col("_wanted") & F.col("event").isNotNull())
        .select(*on, time_col, "event")
    )
    return salted_join(df, matched_events, [*on, time_col], salt_col)

"""Nearest-neighbour search for earlier days with similar network-wide precipitation.

The squared distance between two days is a sum over locations, so it can be computed in blocks.
Dates are bucketed into fixed-length spans. One task compares two spans over a bounded shard of the
locations using matrix products; another merges the partial sums and keeps each day's top matches.
The full set of day pairs is never materialised as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.sources.workspace import pin
from skyledger.weather.observations import select_complete_readings

_SPAN_DAYS = 256
_SPAN_PAIR_KEYS = ["span", "earlier_span"]

# Below this magnitude, values scaled to integer hundredths have exact sums of squares in float64.
_EXACT_BELOW = 1000


def analogue_days(
    days: DataFrame, top_k: int = 5, min_days_apart: int = 30
) -> DataFrame:
    """Find each day's `top_k` most similar earlier days by RMS difference in precipitation hours.

    The mean is taken over locations reporting on both days, which must cover at least half of the
    later day's locations. Distances are rounded to six decimals; ties go to the more recent day.
    """
    epoch_day = F.unix_date("obs_date")
    offset = F.pmod(epoch_day, F.lit(_SPAN_DAYS))
    readings = F.collect_list(F.struct(offset.alias("offset"), "precipitation_hours"))
    valid_days = select_complete_readings(days, "precipitation_hours").withColumn(
        "span", epoch_day - offset
    )
    spans = pin(
        valid_days.groupBy("location_id", "span").agg(readings.alias("readings"))
    )
    day_offsets = spans.select("span", F.explode("readings.offset").alias("offset"))
    location_counts = dict(
        day_offsets.groupBy(F.col("span") + F.col("offset")).count().collect()
    )
    locations_per_shard = max(
        4 * settings.get_rows_per_task(days.sparkSession) // _SPAN_DAYS, 1
    )
    num_shards = math.ceil(
        max(location_counts.values(), default=1) / locations_per_shard
    )

    def select_top_matches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        later, earlier = (
            start.as_py() + np.arange(_SPAN_DAYS, dtype=np.int32) for start in key
        )
        sums = sum(
            np.frombuffer(buffer.as_py())
            for batch in batches
            for buffer in batch["sums"]
        )
        shared_counts, squared_diffs = sums.reshape(2, _SPAN_DAYS, _SPAN_DAYS)
        later_counts = np.array(
            [location_counts.get(day, 1) for day in later.tolist()]
        )[:, None]
        eligible = (2 * shared_counts >= later_counts) & (
            later[:, None] - earlier >= min_days_apart
        )
        distances = (
            np.floor(np.sqrt(squared_diffs / np.maximum(shared_counts, 1)) * 1e6 + 0.5)
            / 1e6
        )
        top_indices = np.lexsort((later[:, None] - earlier, distances, ~eligible))[
            :, :top_k
        ]
        rows, ranks = np.nonzero(np.take_along_axis(eligible, top_indices, 1))
        match_indices = rows, top_indices[rows, ranks]
        yield pa.record_batch(
            {
                "obs_date": pa.array(later[rows], pa.date32()),
                "analogue_date": pa.array(earlier[match_indices[1]], pa.date32()),
                "shared_locations": shared_counts[match_indices].astype(np.int64),
                "distance_hours": distances[match_indices],
            }
        )

    rank_window = Window.partitionBy("obs_date").orderBy(
        "distance_hours", F.desc("analogue_date")
    )
    schema = "obs_date date, analogue_date date, shared_locations bigint, distance_hours double"
    return (
        spans.join(spans.toDF("location_id", "earlier_span", "earlier"), "location_id")
        .filter(F.col("earlier_span") <= F.col("span"))
        .withColumn("share", F.pmod(F.xxhash64("location_id"), F.lit(num_shards)))
        .groupBy(*_SPAN_PAIR_KEYS, "share")
        .applyInArrow(_compare_spans, "span int, earlier_span int, sums binary")
        .groupBy(*_SPAN_PAIR_KEYS)
        .applyInArrow(select_top_matches, schema)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select(
            "obs_date", "place", "analogue_date", "shared_locations", "distance_hours"
        )
    )


def _compare_spans(stretches: pa.Table) -> pa.Table:
    """Count shared locations and sum their squared differences for each day pair of two spans."""
    later = _to_dense_matrix(stretches["readings"])
    earlier = _to_dense_matrix(stretches["earlier"])
    has_later, has_earlier = (1.0 - np.isnan(matrix) for matrix in (later, earlier))
    shared_counts = has_later.T @ has_earlier

    # Expanding (a - b)**2 is fast, but loses precision unless every term is exact.
    stacked = np.nan_to_num(np.hstack([later, earlier])).clip(
        -_EXACT_BELOW, _EXACT_BELOW
    )
    exact = (
        (np.abs(stacked) < _EXACT_BELOW) & (np.rint(100 * stacked) / 100 == stacked)
    ).all(axis=1)
    a, b = np.hsplit(np.rint(100 * stacked[exact]), 2)
    squared_diffs = (
        (a * a).T @ has_earlier[exact] + has_later[exact].T @ (b * b) - 2 * a.T @ b
    ) / 100**2
    for later_row, earlier_row in zip(later[~exact], earlier[~exact]):
        squared_diffs += np.nan_to_num(later_row[:, None] - earlier_row) ** 2
    sums = pa.array([np.stack([shared_counts, squared_diffs]).tobytes()])
    return stretches.select(_SPAN_PAIR_KEYS)[:1].append_column("sums", sums)


def _to_dense_matrix(readings: pa.ChunkedArray) -> np.ndarray:
    """Build a location-by-day matrix for one span, with NaN for missing readings."""
    offsets, hours = (field.to_numpy() for field in pc.list_flatten(readings).flatten())
    matrix = np.full((len(readings), _SPAN_DAYS), np.nan)
    matrix[np.arange(len(readings)).repeat(pc.list_value_length(readings)), offsets] = (
        hours
    )
    return matrix

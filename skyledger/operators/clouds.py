"""The centre and shape of a few large sets of points, for least squares and distances.

A covariance matrix squares the data, so one value a billion times too large wipes out all else in
it. Tasks here reduce their rows to the triangular factor of a QR decomposition instead, and such
factors merge by another decomposition (Demmel and others, 2012). That keeps twice the digits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from skyledger import settings
from skyledger.operators.batches import chunks, group_rows

# The columns in which a cloud is stored. The factor is listed row by row.
STATS_FIELDS = {
    "count": pa.int64(),
    "means": pa.list_(pa.float64()),
    "factor": pa.list_(pa.list_(pa.float64())),
}

# The tasks' clouds are merged in this many tasks, so at most as many per group are collected.
_MERGE_TASKS = 64


@dataclass(frozen=True)
class MultivariateStats:
    """A number of points, their means, and the upper triangular R with R'R = X'X once centred."""

    count: int
    means: np.ndarray
    factor: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> MultivariateStats:
        """The cloud of a matrix with one row per point."""
        means = points.mean(axis=0)
        means += (points - means).mean(axis=0)
        return cls(len(points), means, _triangular_factor(points - means))

    @classmethod
    def of_record(cls, record: dict) -> MultivariateStats:
        """The cloud in a row with the `CLOUD_FIELDS`."""
        return cls(
            record["count"], np.array(record["means"]), np.array(record["factor"])
        )

    @classmethod
    def merged(cls, clouds: Sequence[MultivariateStats]) -> MultivariateStats:
        """The cloud of all points of several."""
        counts = np.array([cloud.count for cloud in clouds])
        shifts = np.array([cloud.means - clouds[0].means for cloud in clouds])
        centre = counts / counts.sum() @ shifts
        parts = [cloud.factor for cloud in clouds] + [
            np.sqrt(counts)[:, None] * (shifts - centre)
        ]
        return cls(
            int(counts.sum()),
            clouds[0].means + centre,
            _triangular_factor(np.vstack(parts)),
        )

    def record(self) -> dict:
        """The values of the `CLOUD_FIELDS`."""
        return {
            "count": self.count,
            "means": self.means,
            "factor": self.factor.tolist(),
        }

    def spans(self, columns: int) -> bool:
        """Whether the first so many columns vary independently by more than their own rounding."""
        factor = self.factor[:columns, :columns]
        means = self.means[:columns]
        lengths = np.hypot(np.hypot.reduce(factor), np.sqrt(self.count) * means)
        if self.count <= columns or not (np.isfinite(lengths) & (lengths > 0)).all():
            return False
        return (
            np.linalg.svdvals(factor / lengths)[-1] > 8 * columns * np.finfo(float).eps
        )


def collect_group_stats(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> dict:
    """The `Cloud` of null-free `columns` for each of a few groups, by the tuple of its keys."""
    schema = pa.schema(
        [*to_arrow_schema(rows.select(*by).schema), *STATS_FIELDS.items()]
    )
    capacity = settings.get_rows_per_task(rows.sparkSession)

    def of_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, MultivariateStats]]:
        for chunk in chunks(batches, capacity):
            keys, order, starts = group_rows(chunk, by)
            points = np.column_stack([chunk[name].to_numpy() for name in columns])
            for key, own in zip(keys.to_pylist(), np.split(order, starts[1:])):
                yield tuple(key.values()), MultivariateStats.of_points(points[own])

    def of_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, MultivariateStats]]:
        for record in (record for batch in batches for record in batch.to_pylist()):
            yield tuple(record[name] for name in by), MultivariateStats.of_record(
                record
            )

    def in_task(batches: Iterable[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
        clouds = _merge_by_key(read(batches)).items()
        records = [dict(zip(by, key)) | cloud.record() for key, cloud in clouds]
        yield pa.RecordBatch.from_pylist(records, schema)

    layout = from_arrow_schema(schema)
    parts = rows.select(*by, *columns).mapInArrow(
        partial(in_task, read=of_rows), layout
    )
    parts = parts.repartition(F.pmod(F.xxhash64("means"), F.lit(_MERGE_TASKS)))
    merged = parts.mapInArrow(partial(in_task, read=of_records), layout)
    return _merge_by_key(of_records(merged.toArrow().to_batches()))


def _merge_by_key(
    clouds: Iterable[tuple[tuple, MultivariateStats]],
) -> dict[tuple, MultivariateStats]:
    held = defaultdict(list)
    for key, cloud in clouds:
        held[key] = [MultivariateStats.merged([*held[key], cloud])]
    return {key: cloud for key, [cloud] in held.items()}


def _triangular_factor(rows: np.ndarray) -> np.ndarray:
    factor = np.linalg.qr(rows, mode="r")
    return np.pad(factor, ((0, rows.shape[1] - len(factor)), (0, 0)))

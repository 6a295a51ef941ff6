"""Means, variances and covariances of pairs of columns.

NumPy reduces each chunk of rows to centred moments, which are merged using the formula of Chan,
Golub and LeVeque (1979). Spark's built-in `covar_samp` gives the same results, but seven columns
need too many aggregation buffers for whole-stage codegen, which makes it several times slower.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.numbers import clamp, finite
from skyledger.operators.batches import chunks, group_rows
from skyledger.schemas import to_ddl

# Columns produced by `compute_segment_moments` and consumed by `merge_moments`.
PARTIAL_MOMENT_FIELDS = {
    "pair_count": pa.int64(),
    **{
        f"{stat}_{side}": pa.float64()
        for stat in ("mean", "low", "high")
        for side in "ab"
    },
    **{f"product_{sides}": pa.float64() for sides in ("aa", "bb", "ab")},
}


def compute_pairwise_moments(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the `merge_moments` statistics per group and column pair (`measure_a`, `measure_b`).

    Each chunk shuffles one row per group, holding either the moments of all pairs or the group's
    raw values, whichever is smaller. Shuffle size therefore never exceeds input size, regardless of
    how groups are interleaved.
    """
    schema = to_ddl(
        dict(df.select(*by).dtypes) | {"reduced": "boolean", "numbers": "array<double>"}
    )
    capacity = settings.get_rows_per_task(df.sparkSession)
    aggregate_partition = partial(
        _aggregate_batches, by=list(by), columns=list(columns), capacity=capacity
    )
    partials = df.select(*by, *columns).mapInArrow(aggregate_partition, schema)
    partials = partials.repartition(*by).sortWithinPartitions(*by)
    merged = partials.mapInArrow(
        partial(_merge_sorted, by=list(by), width=len(columns)), schema
    )

    pairs = F.posexplode(
        F.array([F.lit(list(pair)) for pair in combinations(columns, 2)])
    )
    offset = F.col("pos") * len(PARTIAL_MOMENT_FIELDS)
    fields = {
        name: F.get("numbers", offset + index)
        for index, name in enumerate(PARTIAL_MOMENT_FIELDS)
    }

    def sample_covariance(x: str, y: str) -> Column:
        both_vary = (fields[f"low_{x}"] < fields[f"high_{x}"]) & (
            fields[f"low_{y}"] < fields[f"high_{y}"]
        )
        return F.when(
            both_vary, fields[f"product_{x}{y}"] / (fields["pair_count"] - 1)
        ).otherwise(0.0)

    return merged.select(*by, "numbers", pairs).select(
        *by,
        *[
            F.col("col")[index].alias(f"measure_{side}")
            for index, side in enumerate("ab")
        ],
        fields["pair_count"].cast("bigint").alias("pair_count"),
        *[
            F.when(fields["pair_count"] > 0, fields[f"mean_{x}"]).alias(f"mean_{x}")
            for x in "ab"
        ],
        *[sample_covariance(side, side).alias(f"variance_{side}") for side in "ab"],
        sample_covariance("a", "b").alias("covariance"),
    )


def compute_segment_moments(
    a: np.ndarray, b: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the `PARTIAL_MOMENT_FIELDS` per segment of two arrays, skipping pairs with a NaN."""
    is_valid = ~(np.isnan(a) | np.isnan(b))
    lengths = np.diff(starts, append=len(a))
    counts = np.add.reduceat(is_valid, starts, dtype=np.int64)
    moments, deviations = {"pair_count": counts}, {}
    for side, values in (("a", a), ("b", b)):
        masked = np.where(is_valid, values, np.nan)
        moments[f"low_{side}"] = np.fmin.reduceat(masked, starts)
        moments[f"high_{side}"] = np.fmax.reduceat(masked, starts)
        masked[~is_valid] = 0
        moments[f"mean_{side}"] = np.add.reduceat(masked, starts) / np.maximum(
            counts, 1
        )
        deviations[side] = (
            masked - np.repeat(moments[f"mean_{side}"], lengths)
        ) * is_valid
    for x, y in ("aa", "bb", "ab"):
        moments[f"product_{x}{y}"] = np.add.reduceat(
            deviations[x] * deviations[y], starts
        )
    return moments


def merge_moments(
    partials: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial moments into one row per group.

    Returns pair_count, mean_a, mean_b, variance_a, variance_b, covariance and `extra_aggregates`.
    Variances and covariance are sample statistics. They are exactly 0 for a constant column,
    including in single-row groups.
    """
    count = F.col("pair_count")
    group_window = Window.partitionBy(*by)
    overall_means = {
        f"overall_{side}": F.try_divide(
            F.sum(count * F.col(f"mean_{side}")).over(group_window),
            F.sum(count).over(group_window),
        )
        for side in "ab"
    }

    def has_variance(side: str) -> Column:
        low, high = (
            F.when(count > 0, F.col(f"{bound}_{side}")) for bound in ("low", "high")
        )
        return F.min(low) < F.max(high)

    def sample_covariance(x: str, y: str) -> Column:
        delta_x, delta_y = (
            F.col(f"mean_{side}") - F.col(f"overall_{side}") for side in (x, y)
        )
        comoment = F.sum(F.col(f"product_{x}{y}") + count * delta_x * delta_y)
        return F.when(
            has_variance(x) & has_variance(y), comoment / (F.sum(count) - 1)
        ).otherwise(0.0)

    return (
        partials.withColumns(overall_means)
        .groupBy(*by)
        .agg(
            F.sum(count).alias("pair_count"),
            *[F.max(f"overall_{side}").alias(f"mean_{side}") for side in "ab"],
            *[sample_covariance(side, side).alias(f"variance_{side}") for side in "ab"],
            sample_covariance("a", "b").alias("covariance"),
            *extra_aggregates,
        )
    )


def correlation() -> Column:
    """Return the Pearson correlation from merged moments, or null if either column is constant."""
    stddev_product = F.sqrt("variance_a") * F.sqrt("variance_b")
    return clamp(F.try_divide(finite("covariance"), finite(stddev_product)), -1.0, 1.0)


def _aggregate_batches(
    batches: Iterable[pa.RecordBatch], by: list[str], columns: list[str], capacity: int
) -> Iterator[pa.RecordBatch]:
    break_even_rows = (len(columns) - 1) * len(PARTIAL_MOMENT_FIELDS) // 2
    for chunk in chunks(batches, capacity):
        keys, order, starts = group_rows(chunk, by)
        values = np.column_stack([chunk[name].to_numpy()[order] for name in columns])
        lengths = np.diff(starts, append=len(order))
        group_values = _to_list_array(values, lengths * len(columns))
        is_large = lengths > break_even_rows
        yield from _parts(
            keys.filter(~is_large), False, group_values.filter(~is_large)
        ).to_batches()
        yield from _moments_to_batches(
            keys.filter(is_large),
            _compute_moments(group_values.filter(is_large), len(columns)),
        )


def _merge_sorted(
    batches: Iterable[pa.RecordBatch], by: list[str], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted partial results into one row per group.

    The last group of each batch is carried over, because it may continue in the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        partials = pa.Table.from_batches([*carryover, batch])
        is_reduced = partials["reduced"].to_numpy()
        new_moments = _compute_moments(partials["numbers"].filter(~is_reduced), width)
        moments = np.empty((len(partials), *new_moments.shape[1:]))
        precomputed = pc.list_flatten(partials["numbers"].filter(is_reduced)).to_numpy()
        moments[~is_reduced], moments[is_reduced] = new_moments, precomputed.reshape(
            -1, *new_moments.shape[1:]
        )
        keys, order, starts = group_rows(partials, by)
        input_order = np.argsort(order[starts])
        merged = _moments_to_batches(
            keys.take(input_order),
            _combine_moments(moments[order], starts)[input_order],
        )
        merged = pa.Table.from_batches(merged).cast(batch.schema)
        carryover = merged[-1:].to_batches()
        yield from merged[:-1].to_batches()
    yield from carryover


def _compute_moments(
    group_values: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Compute the `PARTIAL_MOMENT_FIELDS` from flattened rows, shaped (group, column pair, field)."""
    columns = pc.list_flatten(group_values).to_numpy().reshape(-1, width).T.copy()
    lengths = pc.list_value_length(group_values).to_numpy() // width
    starts = lengths.cumsum() - lengths
    pair_moments = [
        compute_segment_moments(*pair, starts) for pair in combinations(columns, 2)
    ]
    return np.array(
        [[moments[name] for name in PARTIAL_MOMENT_FIELDS] for moments in pair_moments]
    ).transpose(2, 0, 1)


def _combine_moments(moments: np.ndarray, starts: np.ndarray) -> np.ndarray:
    partials = dict(zip(PARTIAL_MOMENT_FIELDS, moments.T))
    lengths = np.diff(starts, append=len(moments))
    segment_sum = partial(np.add.reduceat, indices=starts, axis=1)
    count, delta = partials["pair_count"], {}
    combined = {"pair_count": segment_sum(count)}
    for x in "ab":
        combined[f"mean_{x}"] = segment_sum(count * partials[f"mean_{x}"]) / np.maximum(
            segment_sum(count), 1
        )
        combined[f"low_{x}"] = np.fmin.reduceat(partials[f"low_{x}"], starts, axis=1)
        combined[f"high_{x}"] = np.fmax.reduceat(partials[f"high_{x}"], starts, axis=1)
        delta[x] = partials[f"mean_{x}"] - combined[f"mean_{x}"].repeat(lengths, axis=1)
    for x, y in ("aa", "bb", "ab"):
        combined[f"product_{x}{y}"] = segment_sum(
            partials[f"product_{x}{y}"] + count * delta[x] * delta[y]
        )
    return np.array([combined[name] for name in PARTIAL_MOMENT_FIELDS]).T


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values.ravel()
    )


def _parts(keys: pa.Table, is_reduced: bool, numbers: pa.ListArray) -> pa.Table:
    flags = np.full(len(keys), is_reduced)
    return keys.append_column("reduced", [flags]).append_column("numbers", numbers)


def _moments_to_batches(keys: pa.Table, moments: np.ndarray) -> list[pa.RecordBatch]:
    lengths = np.full(len(moments), np.prod(moments.shape[1:]))
    return _parts(keys, True, _to_list_array(moments, lengths)).to_batches()

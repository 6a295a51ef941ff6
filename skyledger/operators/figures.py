"""Metrics that support two-phase aggregation: partial before a join and final after it.

Observations are pre-aggregated per location before being joined to the location table. The join
then processes a few rows per location, regardless of the number of readings, and needs no broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact


@dataclass(frozen=True)
class Metric:
    """A metric defined by its partial aggregates and the functions that merge and finalise them."""

    parts: Sequence[Column]
    merge: Callable[[str], Column] = F.sum
    finish: Callable[..., Column] = lambda x: x


def row_count() -> Metric:
    """Return a metric that counts rows."""
    return Metric([F.count("*")])


def value_count(value: Column | str) -> Metric:
    """Return a metric that counts non-null values."""
    return Metric([F.count(value)])


def total(value: Column | str) -> Metric:
    """Return a sum metric, which is null if there are no values."""
    return Metric([F.sum(value)])


def mean(value: Column | str) -> Metric:
    """Return a row-level mean metric (not a mean of means), which is null if there are no values."""
    return Metric([F.sum(value), F.count(value)], finish=F.try_divide)


def max_metric(value: Column | str) -> Metric:
    """Return a maximum metric, which is null if there are no values."""
    return Metric([F.max(value)], merge=F.max)


def exact_sum_metric(name: str, places: int | None = None) -> Metric:
    """Return a sum metric for finite values, exact to six decimals and optionally rounded to `places`."""
    return Metric(
        _exact_partial_sums(name),
        finish=lambda *sums: exact.exact_ratio(*sums, F.lit(1), places),
    )


def exact_mean(name: str, places: int | None = None) -> Metric:
    """Return a mean metric for finite values, exact to six decimals and optionally rounded to `places`."""
    partial_aggs = [*_exact_partial_sums(name), F.count(name)]
    return Metric(partial_aggs, finish=lambda *sums: exact.exact_ratio(*sums, places))


def summarise(df: DataFrame, by: Sequence[str], **metrics: Metric) -> DataFrame:
    """Compute the named metrics per group in a single aggregation."""
    aggregates = [
        metric.finish(*metric.parts).alias(name) for name, metric in metrics.items()
    ]
    return df.groupBy(*by).agg(*aggregates)


def partial_aggregates(metrics: Mapping[str, Metric]) -> list[Column]:
    """Return the expressions for the first phase of a two-phase aggregation."""
    return [
        partial_agg.alias(f"{name}_{index}")
        for name, metric in metrics.items()
        for index, partial_agg in enumerate(metric.parts)
    ]


def final_aggregates(metrics: Mapping[str, Metric]) -> list[Column]:
    """Return the expressions that merge the output of `partial_aggregates` into the named metrics."""
    columns = []
    for name, metric in metrics.items():
        merged = [metric.merge(f"{name}_{index}") for index in range(len(metric.parts))]
        columns.append(metric.finish(*merged).alias(name))
    return columns


def _exact_partial_sums(name: str) -> list[Column]:
    value = F.col(name)
    return [F.sum(exact.whole_part(value)), F.sum(exact.millionths_part(value))]

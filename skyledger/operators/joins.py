"""Broadcast and salted joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from skyledger import settings

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Salt buckets are hash-partitioned, so some land in the same task. Smaller buckets balance the load.
_SALT_BUCKETS_PER_TASK = 8

# Expected number of rows in the skew detection sample for a key that exactly fills one task.
_SAMPLES_PER_TASK = 500


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold.

    Runs one Spark job to measure the size. Returns False if any column has a non-atomic type.
    """
    threshold = settings.get_broadcast_threshold(df.sparkSession)
    fields = df.schema.fields
    if threshold < 0 or not all(
        isinstance(field.dataType, AtomicType) for field in fields
    ):
        return False
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(fields)).cast("bigint")
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Intended for joins on unskewed keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it fits and using `salted_join` otherwise."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, salt_by, how, num_partitions)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Shuffle join to a lookup table, salting each skewed key of `df` across as many tasks as needed.

    Lookup rows are replicated only for skewed keys. `salt_by` names a column that varies within a
    join key. Salting by its hash instead of at random keeps partitioning deterministic on retries.
    `num_partitions` sets the number of join partitions, which is otherwise left to Spark.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copied lookup rows more than once"
        )
    key_hash = F.xxhash64(*on).alias("_key")
    plan = _build_salting_plan(df.select(key_hash))

    def sort_merge_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if num_partitions:
            left = left.repartition(num_partitions, *join_keys)
            right = right.repartition(num_partitions, *join_keys)
        return left.join(right.hint("merge"), join_keys, how)

    if plan is None:
        return sort_merge_join(df, lookup, list(on))
    num_buckets = F.coalesce("_shards", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_plan = side.select("*", key_hash).join(F.broadcast(plan), "_key", "left")
        return with_plan.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, F.pmod(F.xxhash64(salt_by), num_buckets))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return sort_merge_join(salted, replicated_lookup, [*on, "_salt"]).drop("_salt")


def split_skewed_keys(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (unskewed, skewed), where a skewed key has too many rows for one task.

    The second element is None if no key is skewed.
    """
    key_hash = F.xxhash64(*by)
    plan = _build_salting_plan(df.select(key_hash.alias("_key")))
    if plan is None:
        return df, None
    skewed_keys = F.broadcast(plan)
    join_condition = key_hash == F.col("_key")
    return df.join(skewed_keys, join_condition, "left_anti"), df.join(
        skewed_keys, join_condition, "left_semi"
    )


def _build_salting_plan(keys: DataFrame) -> DataFrame | None:
    """Return the number of salt buckets for each skewed key, or None if no key is skewed.

    Bucket size scales with the total number of skewed rows, so each task gets a fixed number of
    buckets. A key that fits in one bucket needs no salting and is omitted. The plan is broadcast,
    and this bounds its size by the number of tasks. The counts are sampled estimates and never
    affect which rows match.
    """
    spark = keys.sparkSession
    rows_per_task = settings.get_rows_per_task(spark)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample_counts = keys.sample(fraction, seed=0).groupBy("_key").count()
    skewed_keys = sample_counts.filter(F.col("count") > rows_per_task * fraction)
    skewed_total = skewed_keys.agg(F.sum("count")).scalar()
    target_per_task = F.greatest(
        skewed_total / settings.get_shuffle_partitions(spark),
        F.lit(rows_per_task * fraction),
    )
    num_buckets = F.ceil(
        F.col("count") / target_per_task * _SALT_BUCKETS_PER_TASK
    ).alias("_shards")
    plan = (
        skewed_keys.select("_key", num_buckets).filter(F.col("_shards") > 1).toArrow()
    )
    return spark.createDataFrame(plan) if plan.num_rows else None

"""Test generic operators against brute force, with thresholds lowered to force partitioning."""

import math
import random
import statistics
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.numbers import ceil_div
from skyledger.operators import clouds, joins, moments, selection
from skyledger.operators.asof import asof_join
from skyledger.operators.components import connected_components
from skyledger.operators.numbering import with_row_index
from skyledger.operators.sampling import stratified_sample
from tests.brute_force import group_by_label, linked_groups
from tests.compare import assert_rows, to_tuples


def create_dataframe(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns)
    ).repartition(5)


@pytest.fixture
def lopsided(spark):
    """Return skewed rows (half have key 0) and a lookup with missing keys and a duplicate key."""
    skewed_df = create_dataframe(
        spark, [(n, 0 if n % 2 else n % 50 or None) for n in range(8000)], "id", "key"
    )
    return skewed_df, create_dataframe(
        spark, [(key, f"name {key}") for key in [*range(30), 2]], "key", "name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, as_if_huge, how):
    skewed_df, lookup_df = lopsided
    expected = to_tuples(skewed_df.join(lookup_df, "key", how))
    assert_rows(joins.lookup_join(skewed_df, lookup_df, ["key"], "id", how), expected)


def test_salting_distributes_hot_key_across_partitions(spark, lopsided, as_if_huge):
    with settings.overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(*lopsided, ["key"], "id")
        hot_key_counts = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("key") == 0)
        )
        assert max(count for _, count in hot_key_counts.collect()) < 4000 / 3


def test_salting_plan_includes_every_key_exceeding_shard_size(spark):
    keys_df = spark.range(36_000).select((F.col("id") % 12_000).alias("_key"))
    overrides = {settings.ROWS_PER_TASK: "2", "spark.sql.shuffle.partitions": "2000"}
    with settings.overridden(spark, overrides):
        assert joins._build_salting_plan(keys_df).count() == 12_000


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(lopsided):
    with pytest.raises(ValueError, match="more than once"):
        joins.salted_join(*lopsided, ["key"], "id", "full")


def test_broadcast_depends_on_measured_bytes(spark):
    names_df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("name"))
    for threshold, expected in (("1m", True), ("50kb", False), ("-1", False)):
        with settings.overridden(
            spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": threshold}
        ):
            assert joins.fits_broadcast(names_df) is expected


def test_row_index_is_contiguous_across_partitions(spark):
    keys = random.Random(0).sample(range(10**9), 3000)
    with settings.overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = with_row_index(
            create_dataframe(spark, [(key,) for key in keys], "key"), ["key"]
        )
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows(indexed_df, [(key, index) for index, key in enumerate(sorted(keys))])


def test_order_statistics_of_groups_too_large_for_one_task(spark, as_if_huge):
    rng = random.Random(1)
    groups = {
        "small": [3.0, 1.0],
        "single": [7.0],
        "smooth": [rng.gauss(0, 1) for _ in range(3001)],
        "far apart": [
            rng.random() + offset for offset in (-1e9, 1e9) for _ in range(600)
        ],
        "outliers": [1 + n * 2e-16 for n in range(900)]
        + [-1.7e308, 1.7e308, 1e100, -1e10],
        "infinite": [rng.random() for _ in range(500)] + [math.inf, -math.inf],
        "ties": [5.0] * 2000 + [rng.uniform(0, 10) for _ in range(1000)],
    }
    df = create_dataframe(
        spark, [(g, value) for g in groups for value in groups[g]], "g", "value"
    )
    value_counts = df.groupBy("g", "value").agg(F.count("*").alias("weight"))
    expected_medians = {
        name: statistics.median(values) for name, values in groups.items()
    }
    assert (
        dict(to_tuples(selection.median(value_counts, ["g"], "median")))
        == expected_medians
    )
    expected_p10 = {
        name: sorted(values)[(len(values) - 1) // 10] for name, values in groups.items()
    }
    result = selection.kth_smallest(
        value_counts, ["g"], lambda n: ceil_div(n, 10), "tenth"
    )
    assert dict(to_tuples(result)) == expected_p10


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(1, 900)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)
    ]
    labels = to_tuples(connected_components(create_dataframe(spark, edges, "a", "b")))
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert group_by_label(labels) == linked_groups(nodes, edges)


def test_asof_join_within_and_across_seconds(spark, as_if_huge):
    rng = random.Random(3)
    start = datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC)

    def generate_rows(count):
        times = [
            start + timedelta(milliseconds=250 * rng.randrange(90))
            for _ in range(count)
        ]
        return [(rng.choice("aaab"), time, row_id) for row_id, time in enumerate(times)]

    rows = generate_rows(600)
    events = generate_rows(60)
    expected = []
    for key, time, row_id in rows:
        candidates = [
            event[1:] for event in events if event[0] == key and event[1] <= time
        ]
        expected += [(row_id, max(candidates)[1])] if candidates else []
    input_dfs = [
        create_dataframe(spark, records, "key", "time", "id")
        for records in (rows, events)
    ]
    joined_df = asof_join(*input_dfs, ["key"], "time", "id")
    assert_rows(joined_df.select("id", F.col("event.id").alias("event")), expected)


def test_moments_are_numerically_stable_with_large_offset_and_constant_column(
    spark, as_if_huge
):
    values = np.random.default_rng(4).normal(size=(900, 3)) * [1, 2, 0] + [1e8, 0, 0.1]
    df = create_dataframe(
        spark, [("g", *row) for row in values.tolist()], "g", "x", "y", "z"
    )
    expected_cov = np.cov(values.T)
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        result = moments.compute_pairwise_moments(df, ["g"], "xyz")
        result = result.select("measure_b", "pair_count", "variance_b", "covariance")
        zero_variance_rows = [("z", 900, 0.0, 0.0)] * 2
        assert_rows(
            result,
            [("y", 900, expected_cov[1, 1], expected_cov[0, 1]), *zero_variance_rows],
            tolerance=1e-8,
        )
    stats = clouds.collect_group_stats(df, ["g"], "xyz")["g",]
    assert stats.count == 900
    assert stats.means == pytest.approx(values.mean(axis=0))
    assert stats.factor.T @ stats.factor / 899 == pytest.approx(expected_cov, abs=1e-8)
    assert stats.spans(2) and not stats.spans(3)


def test_matrix_rank_is_scale_invariant():
    points = np.random.default_rng(5).normal(size=(100_000, 2))
    assert clouds.MultivariateStats.of_points(points * [1e12, 1e-12]).spans(2)
    assert not clouds.MultivariateStats.of_points(
        points[:, :1] * [1e-3, 3] + [1e6, 0.1]
    ).spans(2)


def test_stratified_sample_has_exact_sizes_regardless_of_partitioning(spark):
    stratum_sizes = {"large": 4001, "ten": 10, "one": 1}
    rows = [
        (name, f"{name}{n}")
        for name, size in stratum_sizes.items()
        for n in range(size)
    ]
    df = create_dataframe(spark, rows, "stratum", "key")
    sample_df = stratified_sample(df, "stratum", "key", 10)
    sample_counts = sample_df.groupBy("stratum", "row_count").agg(
        F.count("*"), F.count_distinct("key")
    )
    assert_rows(
        sample_counts, [("large", 4001, 401, 401), ("ten", 10, 1, 1), ("one", 1, 1, 1)]
    )
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            stratified_sample(df.repartition(2), "stratum", "key", 10),
            to_tuples(sample_df),
        )

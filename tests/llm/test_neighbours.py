"""Tests for multi-probe LSH against exact nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import pstable
from skyledger.llm.neighbours import nearest_neighbours
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.work import measured


def search_neighbours(spark, rows, every=20, **options):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    embeddings = with_conflicting_columns(spark.createDataFrame(table).repartition(3))
    return nearest_neighbours(embeddings, F.col("vec_id") % every == 0, **options)


def generate_clustered_vectors(rng, size, dimensions=24):
    centres = rng.normal(size=(size // 50, dimensions))
    points = centres[rng.integers(len(centres), size=size)]
    points += rng.normal(size=points.shape) / 10
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "unequal lengths", "a third are copies"]
)
def test_meets_recall_target_with_exact_scores(spark, shape):
    rng = np.random.default_rng(0)
    vectors = (
        generate_clustered_vectors(rng, 4000)
        if shape == "clustered"
        else rng.normal(size=(4000, 24))
    )
    if shape == "unequal lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    if shape == "a third are copies":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    result = search_neighbours(
        spark, enumerate(vectors.tolist()), sample_queries=64, cell_values=8000
    )
    result = result.toPandas().sort_values(["query_id", "rank"])
    assert result["rank"].tolist() == list(range(1, 21)) * 200

    hits = 0
    for query_id, rows in result.groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert list(rows.vec_id) == sorted(
            set(rows.vec_id), key=lambda n: (-scores[n], n)
        )
        hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:20]))
    assert hits / len(result) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (4, [-1]),
        (10, [0, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = (
        valid_rows
        + [(20 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)]
        + [(None, [9, 9])]
    )
    expected = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 10, 0.0), (0, 4, 4, -1.0)]
    expected += [(10, 1, 3, 5.0), (10, 2, 0, 0.0), (10, 3, 4, 0.0), (10, 4, 2, -5.0)]
    assert_rows(search_neighbours(spark, rows, every=10), expected)


def test_ranks_many_duplicate_vectors_exactly_with_bounded_shuffle(spark):
    rows = [(n, [1.0, 0.0]) for n in range(20_000)] + [(1, [1.0]), (20_001, [2.0, 1.0])]
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 20_000, 1000)
        for rank, vec_id in enumerate(
            [20_001, *(n for n in range(4) if n != query_id)][:4], 1
        )
    ]
    with measured(spark) as metrics:
        assert_rows(
            search_neighbours(spark, rows, every=1000, k=4, recall=1.0).drop("score"),
            expected,
        )
    # Each row is shuffled twice: once by the test's repartition and once by deduplication.
    assert metrics.shuffled < 2.1 * len(rows)


def test_query_among_lowest_id_duplicates_still_gets_k_neighbours(spark):
    result = search_neighbours(spark, [(n, [1.0]) for n in range(9)], every=8, k=2)
    assert_rows(result.drop("score"), [(0, 1, 1), (0, 2, 2), (8, 1, 0), (8, 2, 1)])


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, None)]]
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    result = search_neighbours(spark, rows)
    assert result.collect() == [] and result.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_falls_back_to_exact_search_with_too_few_candidates(spark, monkeypatch):
    narrow_family = pstable.HashFamily(3, tables=1, hashes=8, width=1e-3, probes=1)
    monkeypatch.setattr(pstable, "tune", lambda *_, **__: narrow_family)
    rows = [(n, [math.cos(n / 10), math.sin(n / 10)]) for n in range(15)]
    assert_rows(
        search_neighbours(spark, rows, k=2).drop("score"), [(0, 1, 1), (0, 2, 2)]
    )


def test_probes_are_distinct_and_ordered_by_hit_rate():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(4000, 8))
    points = queries + rng.normal(size=queries.shape) / 12
    family = pstable.HashFamily(8, tables=2, hashes=6, width=1.0, probes=64)
    probes = family.probe_sequences(queries)
    assert len(set(probes[0].ravel())) == 128
    hits = probes == family.buckets(points)[..., None]
    first_hit_ranks = np.where(hits.any(axis=-1), hits.argmax(axis=-1) + 1, np.inf)
    assert (first_hit_ranks == family.turns(queries, points)).all()
    hit_rates = [
        chunk.mean() for chunk in np.split(hits, [1, 2, 4, 8, 16, 32], axis=-1)
    ]
    assert hit_rates == sorted(hit_rates, reverse=True)


def test_tuning_yields_few_candidates_for_clustered_vectors():
    points = generate_clustered_vectors(np.random.default_rng(2), 20_000)
    neighbour_indices = np.argsort(-points[:300] @ points.T)[:, 10]
    sample = points[:300], points[neighbour_indices], points[-300:]
    family = pstable.tune(*sample, n_points=len(points), tables=4, recall=0.95, seed=0)
    buckets = family.buckets(points)
    probes = family.probe_sequences(points[:50])
    assert (
        np.mean([np.isin(buckets, query_probes).any(axis=1) for query_probes in probes])
        < 0.03
    )

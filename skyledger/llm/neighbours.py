"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate gives every vector the same norm as the longest, which reduces maximum inner
product search to minimum distance search (Neyshabur and Srebro, 2015). Every row is hashed into
several tables whose buckets are partitioned into cells of bounded size. A query is sent once to
each cell containing buckets it probes and scored exactly against their rows, then the per-cell
top-k lists are merged. Duplicate vectors tie for every query, so they are ranked once up front.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import pstable
from skyledger.llm.arrays import (
    to_list_array,
    groups,
    list_lengths,
    to_matrix,
    run_starts,
)
from skyledger.llm.blocks import apply_to_block_pairs
from skyledger.llm.pstable import HashFamily
from skyledger.llm.shortlist import TOP_K_SCHEMA, TopKScorer, merge_top_k, explode_top_k
from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin

_PROBES_PER_BATCH = 2**19


@dataclass(frozen=True)
class _VectorSpace:
    """Summary statistics of the indexed vectors, used to map vectors onto the unit sphere."""

    n_points: int
    dimensions: int
    longest: float

    def lift_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
        )

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))
        )


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 4,
    sample_queries: int = 128,
    cell_values: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Find the `k` nearest other rows for each row (`vec_id`, `embedding`) matching `is_query`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision inner product.
    Ties go to the smaller id. The hash count, bucket width and probe count are tuned so that a
    sample of `sample_queries` queries reaches `recall` against an exact search. A query whose
    buckets contain fewer than `k` rows falls back to exact search. `cell_values` is the target
    number of vector components per cell.

    Rows are ignored if their id is null, or their vector is null, empty, zero or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows count once; different vectors
    with the same id are separate candidates, but share one result list when used as queries.
    """
    rows, space = _prepare_embeddings(embeddings, is_query)
    queries = rows.filter("is_query")
    points, space = _cap_duplicate_vectors(rows, space, k)
    sample = queries.orderBy(_sampling_hash(seed)).limit(sample_queries).toArrow()
    family = _fit_hash_family(points, sample, space, k, recall, tables, seed)
    if family is None:
        return explode_top_k(embeddings.sparkSession.createDataFrame([], TOP_K_SCHEMA))
    search = partial(_search, points, space, k, max(cell_values // space.dimensions, 1))
    results = pin(search(queries, family)).filter(
        F.size("scores") >= min(k, space.n_points - 1)
    )
    completed_ids = results.select(F.col("query_id").alias("vec_id"))
    fallback_queries = pin(queries.join(completed_ids, "vec_id", "left_anti"))
    if not fallback_queries.isEmpty():
        results = results.union(
            search(fallback_queries, pstable.single_bucket_family(family.dimensions))
        )
    return explode_top_k(results)


def _prepare_embeddings(
    embeddings: DataFrame, is_query: Column
) -> tuple[DataFrame, _VectorSpace]:
    """Drop invalid and duplicate rows, zero-pad vectors to equal length and add a unique `lot`."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), "embedding", is_query.alias("is_query")
    ).filter(F.col("vec_id").isNotNull())
    rows = rows.groupBy("vec_id", "embedding").agg(
        F.bool_or("is_query").alias("is_query")
    )
    rows = pin(
        rows.withColumns(
            {"norm": F.sqrt(squared_norm), "lot": F.monotonically_increasing_id()}
        )
    )
    rows = rows.filter((F.col("norm") > 0) & (F.col("norm") < math.inf))
    space = _VectorSpace(
        *rows.agg(F.count("*"), F.max(F.size("embedding")), F.max("norm")).first()
    )
    padding = F.array_repeat(
        F.lit(0).cast("float"), (space.dimensions or 0) - F.size("embedding")
    )
    return (
        rows.withColumn("embedding", F.concat("embedding", padding)).drop("norm"),
        space,
    )


def _cap_duplicate_vectors(
    rows: DataFrame, space: _VectorSpace, k: int
) -> tuple[DataFrame, _VectorSpace]:
    """Keep only the k + 1 smallest ids for each distinct vector.

    This does not affect results: ties go to the smaller id and a query excludes only its own id,
    so at least k of the retained ids always rank ahead of any dropped duplicate.
    """
    hash_cols = {
        "high": F.xxhash64("embedding"),
        "low": F.xxhash64(F.lit(1), "embedding"),
    }
    hashed = rows.withColumns(hash_cols)
    # Spark applies rank limits of up to 1,000 before the shuffle, which avoids skew from duplicates.
    rank = F.dense_rank().over(Window.partitionBy(*hash_cols).orderBy("vec_id"))
    cutoff_rows = hashed.select(*hash_cols, "vec_id", rank.alias("turn")).filter(
        F.col("turn") == k + 2
    )
    cutoffs = pin(
        cutoff_rows.groupBy(*hash_cols).agg(F.min("vec_id").alias("first_beaten"))
    )
    if cutoffs.isEmpty():
        return rows, space
    joined = lookup_join(hashed, cutoffs, list(hash_cols), "lot", "left")
    below_cutoff = F.isnull("first_beaten") | (F.col("vec_id") < F.col("first_beaten"))
    points = pin(joined.filter(below_cutoff).select(*rows.columns))
    return points, replace(space, n_points=points.count())


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "vec_id", "embedding")


def _fit_hash_family(
    points: DataFrame,
    sample: pa.Table,
    space: _VectorSpace,
    k: int,
    recall: float,
    tables: int,
    seed: int,
) -> HashFamily | None:
    """Tune a hash family on the sample's exact neighbours, or return None if there are none."""
    if not sample.num_rows:
        return None
    query_ids = sample["vec_id"].to_numpy()
    queries = to_matrix(sample["embedding"])

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TopKScorer(query_ids, queries, k)
        for batch in filter(len, batches):
            scorer.offer(
                np.arange(len(queries)), batch[0].to_numpy(), to_matrix(batch[1])
            )
        yield scorer.table()

    vectors = points.select("vec_id", "embedding")
    ground_truth = explode_top_k(
        merge_top_k(vectors.mapInArrow(score_partition, TOP_K_SCHEMA), k)
    )
    pairs = vectors.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    pairs = pairs.agg(F.min("embedding").alias("embedding")).toArrow()
    if not pairs.num_rows:
        return None
    pairs = pairs.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
    index_by_id = {query_id: i for i, query_id in enumerate(query_ids.tolist())}
    pair_queries = queries[
        [index_by_id[query_id] for query_id in pairs["query_id"].to_pylist()]
    ]
    random_points = (
        vectors.orderBy(_sampling_hash(seed).desc())
        .limit(len(pairs))
        .toArrow()["embedding"]
    )
    return pstable.tune(
        space.lift_queries(pair_queries),
        space.lift_points(to_matrix(pairs["embedding"])),
        space.lift_points(np.resize(to_matrix(random_points), pair_queries.shape)),
        n_points=space.n_points,
        tables=tables,
        recall=recall,
        seed=seed,
    )


def _search(
    points: DataFrame,
    space: _VectorSpace,
    k: int,
    cell_rows: int,
    queries: DataFrame,
    family: HashFamily,
) -> DataFrame:
    n_cells = math.ceil(space.n_points * family.tables / cell_rows)
    vector_type = points.schema["embedding"].dataType.simpleString()

    @F.arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = family.buckets(space.lift_points(to_matrix(vectors)))
        return to_list_array(
            bucket_ids.ravel(), np.full(len(bucket_ids), family.tables)
        )

    index = pin(points.withColumn("buckets", assign_buckets("embedding")))
    entries = index.select(
        "vec_id", "embedding", "lot", F.explode("buckets").alias("bucket")
    )
    entries = entries.withColumn(
        "group", F.pmod(F.shiftright("bucket", 16), F.lit(n_cells))
    )
    probes = queries.select("vec_id", "embedding", "lot").mapInArrow(
        partial(_route_probes, space=space, family=family, n_cells=n_cells),
        f"vec_id bigint, embedding {vector_type}, lot bigint, group bigint, buckets array<bigint>",
    )
    kernel = partial(_search_cell, k=k)
    cell_results = apply_to_block_pairs(
        pin(probes), entries, kernel, TOP_K_SCHEMA, 2 * cell_rows
    )
    return merge_top_k(cell_results, k)


def _route_probes(
    batches: Iterable[pa.RecordBatch],
    space: _VectorSpace,
    family: HashFamily,
    n_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, listing the buckets to probe in that cell."""
    chunk_size = max(_PROBES_PER_BATCH // (family.tables * family.probes * 8), 1)
    for batch in batches:
        for queries in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            bucket_ids = family.probe_sequences(
                space.lift_queries(to_matrix(queries["embedding"]))
            )
            bucket_ids = bucket_ids.reshape(len(queries), -1)
            routing_keys = (
                np.arange(len(queries))[:, None] * n_cells
                + (bucket_ids >> 16) % n_cells
            ).ravel()
            order = np.argsort(routing_keys, kind="stable")
            starts = run_starts(routing_keys[order])
            rows, cells = np.divmod(routing_keys[order[starts]], n_cells)
            buckets = to_list_array(
                bucket_ids.ravel()[order], np.diff(starts, append=len(order))
            )
            yield queries.take(rows).append_column("group", cells).append_column(
                "buckets", buckets
            )


def _search_cell(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    if not len(probes) or not len(entries):
        return pa.table(TopKScorer(np.zeros(0, np.int64), np.zeros(0), k).table())
    scorer = TopKScorer(probes["vec_id"].to_numpy(), to_matrix(probes["embedding"]), k)
    query_idx = np.repeat(np.arange(len(probes)), list_lengths(probes["buckets"]))
    bucket_ids = probes["buckets"].combine_chunks().flatten().to_numpy()
    order = np.argsort(bucket_ids)
    query_idx = query_idx[order]
    bucket_ids = bucket_ids[order]
    vec_ids = entries["vec_id"].to_numpy()
    vectors = to_matrix(entries["embedding"])
    # Score large buckets first to raise the top-k cutoff for the remaining buckets.
    buckets = sorted(
        groups(entries["bucket"].to_numpy()).items(), key=lambda item: -len(item[1])
    )
    for bucket, rows in buckets:
        bucket_queries = query_idx[
            bucket_ids.searchsorted(bucket) : bucket_ids.searchsorted(bucket, "right")
        ]
        scorer.offer(bucket_queries, vec_ids[rows], vectors[rows])
    return pa.table(scorer.table())

"""Top-k candidate selection per query, computed within each task and merged across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_list_array, list_lengths, run_starts

TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"

_SCORE_BATCH_SIZE = 2**19


class TopKScorer:
    """Computes exact scores for a set of queries, pruning candidates that cannot be in the top k."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._floors = np.full(len(queries), -np.inf)
        self._held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def offer(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score `vectors` against the queries at `query_indices` and buffer the top-k candidates."""
        step = max(_SCORE_BATCH_SIZE // len(vectors), 1)
        for indices in (
            query_indices[start : start + step]
            for start in range(0, len(query_indices), step)
        ):
            # Unlike matmul, vecdot gives a pair a bit-identical score in any batch, preserving ties.
            scores = np.vecdot(self._queries[indices, None], vectors)
            not_self = self._query_ids[indices, None] != vec_ids
            is_candidate = (scores >= self._floors[indices, None]) & not_self
            if np.count_nonzero(is_candidate) > self._k * len(indices):
                kth_scores = np.partition(
                    np.where(not_self, scores, -np.inf), -self._k
                )[:, -self._k]
                self._floors[indices] = np.maximum(self._floors[indices], kth_scores)
                is_candidate &= scores >= kth_scores[:, None]
            rows, columns = np.nonzero(is_candidate)
            self._held.append((indices[rows], vec_ids[columns], scores[rows, columns]))
            self._unsorted += len(rows)
            if self._unsorted > self._k * len(self._queries):
                self._trim()

    def table(self) -> pa.RecordBatch:
        """Return one `TOP_K_SCHEMA` row for each query with at least one candidate."""
        query_indices, vec_ids, scores = self._trim()
        return _to_record_batch(self._query_ids[query_indices], vec_ids, scores)

    def _trim(self) -> tuple[np.ndarray, ...]:
        query_indices, vec_ids, scores, ranks = _select_top_k(self._held, self._k)
        self._floors[query_indices[ranks == self._k - 1]] = scores[ranks == self._k - 1]
        self._held, self._unsorted = [(query_indices, vec_ids, scores)], 0
        return self._held[0]


def merge_top_k(partial_top_k: DataFrame, k: int) -> DataFrame:
    """Merge partial top-k lists into one per query.

    The lists are streamed, so a query may have any number of them.
    """

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            query_ids = np.repeat(
                batch["query_id"].to_numpy(), list_lengths(batch["scores"])
            )
            candidates = (
                batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
            )
            *top_k, _ = _select_top_k([*pending, (query_ids, *candidates)], k)
            is_last_query = top_k[0] == query_ids[-1]
            pending = [[column[is_last_query] for column in top_k]]
            yield _to_record_batch(*[column[~is_last_query] for column in top_k])
        yield from (_to_record_batch(*columns) for columns in pending)

    partitioned = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return partitioned.mapInArrow(merge_partition, TOP_K_SCHEMA)


def explode_top_k(top_k: DataFrame) -> DataFrame:
    """Explode top-k lists into rows of (query_id, rank, vec_id, score)."""
    exploded = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
    return exploded.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids vec_id", "col.scores score"
    )


def _select_top_k(chunks: list, k: int) -> tuple[np.ndarray, ...]:
    """Return the top k distinct (query, vec_id, score) rows per query as columns, with 0-based ranks."""
    queries, vec_ids, scores = map(np.concatenate, zip(*chunks))
    order = np.lexsort((vec_ids, -scores, queries))
    is_first_occurrence = np.arange(len(order)) == 0
    for column in (queries, vec_ids, scores):
        is_first_occurrence[run_starts(column[order])] = True
    order = order[is_first_occurrence]
    ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    order = order[ranks < k]
    return queries[order], vec_ids[order], scores[order], ranks[ranks < k]


def _to_record_batch(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    starts = run_starts(query_ids)
    lengths = np.diff(starts, append=len(query_ids))
    columns = [
        query_ids[starts],
        to_list_array(vec_ids, lengths),
        to_list_array(scores, lengths),
    ]
    return pa.record_batch(columns, names=["query_id", "vec_ids", "scores"])

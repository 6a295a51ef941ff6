"""A paged hash table of counters for a context-mixing model, sized to the corpus.

All counters for a context are stored in the same page. Pages can therefore be built independently,
and a table too large for one task can be queried with a distributed lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.arrays import to_binary_array, from_binary_array
from skyledger.llm.blocks import apply_to_block_pairs
from skyledger.llm.context_mixing import (
    CONTEXT_BITS,
    ORDERS,
    build_counter_page,
    read_page,
)
from skyledger.sources.workspace import pin

_MIN_PAGES = 509


@dataclass(frozen=True)
class CounterTable:
    """Counter pages stored as (`page`, `counters`) rows. Pages with no contexts are omitted."""

    pages: DataFrame
    n_pages: int
    page_size: int

    @classmethod
    def build(cls, grams: DataFrame, n_counters: int, page_size: int) -> CounterTable:
        """Aggregate the `count` of each `gram` into a table of at least `n_counters` counters."""

        def build_page(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            page = build_counter_page(batches, page_size).tobytes()
            yield pa.record_batch({"page": [key[0].as_py()], "counters": [page]})

        n_pages = _next_prime(max(math.ceil(n_counters / page_size), _MIN_PAGES))
        next_byte = F.shiftright("gram", CONTEXT_BITS).alias("byte")
        pages = (
            grams.select(
                F.explode(_gram_contexts()).alias("context"), next_byte, "count"
            )
            .groupBy("context", "byte")
            .agg(F.sum("count").alias("count"))
            .withColumn("page", F.col("context") % n_pages)
            .groupBy("page")
            .applyInArrow(build_page, "page bigint, counters binary")
        )
        return cls(pin(pages), n_pages, page_size)

    @property
    def n_bytes(self) -> int:
        """The in-memory size of the full table in bytes."""
        return 2 * self.n_pages * self.page_size

    def to_array(self) -> np.ndarray:
        """Collect the full table to the driver as an array with one row per page."""
        counters = np.zeros((self.n_pages, self.page_size), np.uint16)
        for page_id, page in self.pages.collect():
            counters[page_id] = np.frombuffer(page, np.uint16)
        return counters

    def visit(self, grams: DataFrame) -> DataFrame:
        """Look up counters for distinct grams, returning (`gram`, `seen`) rows for `unpack_seen`.

        Short contexts are hot keys shared by many grams, so their pages are replicated across tasks.
        """
        probes = grams.select(
            "gram", F.posexplode(_gram_contexts()).alias("order", "context")
        )
        probe_results = apply_to_block_pairs(
            probes.withColumns(
                {"group": F.col("context") % self.n_pages, "lot": F.col("gram")}
            ),
            self.pages.selectExpr("page AS group", "page AS lot", "counters"),
            partial(_look_up_probes, page_size=self.page_size),
            "gram bigint, order int, seen binary",
            settings.get_rows_per_task(grams.sparkSession),
        )
        by_order = (
            F.max(F.when(F.col("order") == n, F.col("seen")))
            for n in range(len(ORDERS))
        )
        return probe_results.groupBy("gram").agg(F.concat(*by_order).alias("seen"))


def unpack_seen(rows: pa.RecordBatch) -> np.ndarray:
    """Unpack the `seen` column into counters indexed by (order, gram, bit)."""
    return (
        from_binary_array(rows["seen"], np.uint16)
        .reshape(-1, len(ORDERS), 8)
        .swapaxes(0, 1)
        .copy()
    )


def _gram_contexts() -> Column:
    """Return a gram's context for each order. A leading 1 bit distinguishes the orders."""
    full_context = (
        F.col("gram").bitwiseAND(2**CONTEXT_BITS - 1).bitwiseOR(2**CONTEXT_BITS)
    )
    return F.array(
        [F.shiftright(full_context, CONTEXT_BITS - 8 * order) for order in ORDERS]
    )


def _look_up_probes(probes: pa.Table, pages: pa.Table, page_size: int) -> pa.Table:
    page_bytes = pages["counters"][0].as_py() if len(pages) else bytes(2 * page_size)
    contexts = probes["context"].to_numpy()
    next_bytes = probes["gram"].to_numpy() >> CONTEXT_BITS
    counters = read_page(np.frombuffer(page_bytes, np.uint16), contexts, next_bytes)
    return probes.select(["gram", "order"]).append_column(
        "seen", to_binary_array(counters)
    )


def _next_prime(minimum: int) -> int:
    """Return the first prime >= `minimum`. A prime modulus spreads contexts evenly over pages."""
    return next(
        n for n in count(minimum) if all(n % d for d in range(2, math.isqrt(n) + 1))
    )

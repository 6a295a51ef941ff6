"""Tests for the blocking, join and batching helpers that limit data skew and batch size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import corpus, lookup
from skyledger.llm.blocks import apply_to_block_pairs
from tests.compare import assert_rows
from tests.llm.corpus import create_documents_df


def test_splits_skewed_group_into_bounded_blocks_covering_all_pairs(spark, as_if_huge):
    def create_skewed_df(n_rows):
        group = (
            F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 10).alias("group")
        )
        return spark.range(n_rows).select(group, F.col("id").alias("lot"))

    def count_block_rows(left, right):
        return pa.table({"lefts": [len(left)], "rights": [len(right)]})

    blocks = apply_to_block_pairs(
        create_skewed_df(1000),
        create_skewed_df(600),
        count_block_rows,
        "lefts long, rights long",
        100,
    )
    sizes = blocks.toPandas()
    assert (sizes.lefts * sizes.rights).sum() == 500 * 300 + 5 * 100 * 60
    assert sizes.max().max() < 140


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_lookup_joins_are_correct_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(lookup, "_FILTER_WORDS", filter_words)
    rows = [(n or None, "marked" if n % 2 else None) for n in range(400)] + [
        (None, "marked")
    ] * 2
    docs = create_documents_df(spark, rows)
    lookup_table = (
        lookup.select_key_and_text(docs)
        .dropna()
        .select("key", F.lit(1).alias("fact"))
        .distinct()
    )
    joined = lookup.left_join_by_key(docs, lookup_table).select("row.*", "fact")
    assert_rows(joined, [(*row, row[1] and 1) for row in rows])
    assert_rows(
        lookup.anti_join_by_key(docs, lookup_table), [row for row in rows if not row[1]]
    )
    assert_rows(
        lookup.join_one_document_per_key(docs, lookup_table).select("row.*"),
        [*{row for row in rows if row[1]}],
    )


def test_splits_batches_by_text_size(monkeypatch):
    monkeypatch.setattr(corpus, "_KERNEL_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", "efgh", "x" * 50, "", "ijk"]})
    assert [
        len(chunk) for chunk in corpus.split_batches_by_size([batch[:0], batch])
    ] == [2, 1, 2]

"""Tests for quartile bucket fingerprints and their difference score."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from skyledger.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    fingerprint,
    fingerprint_similarity,
)
from tests.compare import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    replace_random_words,
    create_documents_df,
    generate_text,
    generate_vocabulary,
)


def reference_difference(left, right):
    def decode_quartiles(digest):
        high, low = (
            f"{int(bit_plane, 16):0256b}" for bit_plane in (digest[8:72], digest[72:])
        )
        return [int(a + b, 2) for a, b in zip(high, low)]

    bucket_diffs = [
        abs(a - b) for a, b in zip(decode_quartiles(left), decode_quartiles(right))
    ]
    header_diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((4, 6), (6, 7), (7, 8))
    ]
    total = sum(6 if diff == 3 else diff for diff in bucket_diffs) + (
        left[:4] != right[:4]
    )
    return min(
        total + sum(6 * diff if diff > 1 else diff for diff in header_diffs),
        MAX_DIFFERENCE,
    )


def compare_pairs(spark, pairs):
    df = create_documents_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "other"
    )
    df = df.select("doc_id", fingerprint().alias("a"), fingerprint("other").alias("b"))
    return sorted(
        to_tuples(
            df.select("*", difference("a", "b"), fingerprint_similarity("a", "b"))
        )
    )


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(0)
    edit_counts = (0, 3, 30, 150)
    texts = [
        generate_text(rng, 400, generate_vocabulary(f"aeiou{letters}"))
        for letters in ("bdg", "klm", "prs")
    ]
    pairs = [
        (text, replace_random_words(rng, text, n_edits))
        for n_edits in edit_counts
        for text in texts
    ]
    rows = compare_pairs(spark, pairs + list(zip(texts, texts[1:] + texts[:1])))
    means = [
        statistics.mean(row[-1] for row in rows[start : start + 3])
        for start in range(0, 15, 3)
    ]
    assert means == sorted(set(means), reverse=True)
    assert means[0] == 1 and means[1] > 0.9 and means[-1] < 0.5
    assert [row[3] for row in rows] == [reference_difference(*row[1:3]) for row in rows]


def test_buckets_are_evenly_distributed_across_quartiles(spark):
    [(_, digest, *_)] = compare_pairs(
        spark, [(generate_text(random.Random(1), 20_000), "")]
    )
    high = int(digest[8:72], 16)
    low = int(digest[72:], 16)
    for quartile_mask in (high & low, high & ~low, ~high & low):
        assert quartile_mask.bit_count() == pytest.approx(64, abs=2)


def test_long_text_is_not_truncated(spark):
    prefix, rng = "a" * 2_000_000, random.Random(2)
    [row] = compare_pairs(
        spark,
        [(prefix + generate_text(rng, 50), prefix + generate_text(rng, 50).upper())],
    )
    assert row[-1] < 0.5


def test_fingerprint_handles_edge_cases(spark):
    rows = to_tuples(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).select(
            "text", fingerprint()
        )
    )
    digest_by_text = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(digest_by_text)
    assert digest_by_text[None] == digest_by_text[""] == "0" * 136
    assert len(set(digest_by_text.values())) == len(digest_by_text) - 1
    assert create_documents_df(spark, []).select(fingerprint()).collect() == []


def test_difference_is_capped_and_propagates_nulls(spark):
    min_digest = F.lit("0" * 136)
    max_digest = F.lit("f" * 136)
    null_digest = F.lit(None).cast("string")
    actual = (
        spark.range(1)
        .select(difference(min_digest, max_digest), difference(min_digest, null_digest))
        .first()
    )
    assert tuple(actual) == (MAX_DIFFERENCE, None)

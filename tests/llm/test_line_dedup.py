"""Tests for the perfect hash and for line deduplication against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.perfect_hash import PerfectHash
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


@pytest.fixture(params=["index sent to the documents", "probes sent to the shards"])
def either_plan(request):
    if request.param.startswith("probes"):
        request.getfixturevalue("as_if_huge")


def brute_force(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(doc_ids) < min_documents
            or doc_id == min(doc_ids - {None})
        )

    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return expected


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_and_perfect(size):
    high, low = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype=np.uint64
    )
    high[: size // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * size + 256


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(*np.ones((2, 2), np.uint64))


def test_removes_lines_duplicated_across_documents(spark, either_plan):
    rows = [
        (2, "own words here\n  TEN LETTER\r\nninechars\nééééééééé\nÉcole Normale\n"),
        (1, "ten letter\nninechars\nten letter\nééééééééé\nécole normale"),
        (3, "ten letter"),
        (4, "said twice here\nsaid twice here"),
    ]
    expected = [
        (2, "own words here\nninechars\nééééééééé\nÉcole Normale\n", 6, 1),
        (*rows[1], 5, 0),
        (3, "", 1, 1),
        (*rows[3], 2, 0),
    ]
    assert_rows(drop_repeated_lines(create_documents_df(spark, rows)), expected)
    docs = create_documents_df(spark, [*rows, (5, None), (6, " \nten letter\n\t")])
    remaining_ids = drop_repeated_lines(docs, keep_emptied=False).select("doc_id")
    assert_rows(remaining_ids, [(1,), (2,), (4,), (5,)])


def test_updates_n_chars_only_when_lines_are_removed(spark):
    rows = [
        (1, "ten letter", 99),
        (2, "雨天 ☂\nten letter", 15),
        (3, "ten letter", None),
        (4, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    cleaned = drop_repeated_lines(docs, with_counts=False)
    assert cleaned.dtypes == docs.dtypes
    assert_rows(cleaned, [rows[0], (2, "雨天 ☂", 4), (3, "", 0), rows[3]])


@pytest.mark.parametrize("min_documents", [2, 4])
def test_matches_brute_force_with_skewed_lines_and_edge_cases(
    spark, either_plan, min_documents
):
    rng = random.Random(0)
    line_pool = [generate_text(rng, rng.randrange(6)) for _ in range(900)] + [
        "Accept all cookies"
    ] * 600
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=5))) for n in range(700)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, line_pool[-1]),
        (900, "\n".join(line_pool * 20)),
        (901, EDGE_CASE_ROWS[3][1]),
        rows[9],
    ]
    cleaned = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows)),
        min_documents=min_documents,
    )
    assert_rows(cleaned.select(*RESULT_COLUMNS), brute_force(rows, min_documents))


def test_empty_input_preserves_schema(spark, either_plan):
    docs = with_conflicting_columns(create_documents_df(spark, []))
    cleaned = drop_repeated_lines(docs, with_counts=False)
    assert cleaned.collect() == [] and cleaned.dtypes == docs.dtypes

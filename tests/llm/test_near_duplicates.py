"""Tests for the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import Mock

import pytest

from skyledger.llm import near_duplicates
from skyledger.llm.chosen_path import required_tree_count
from skyledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.brute_force import linked_groups
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    replace_random_words,
    split_lowercase_words,
    create_documents_df,
    generate_text,
)


def shingles(text):
    words = split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(rows, threshold_percent):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap
        >= threshold_percent * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    expected = []
    for component in linked_groups(range(len(rows)), edges):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        expected += [
            (rows[i][0], len(shingle_sets[i]), component_id, rows[i][0] == component_id)
            for i in component
        ]
    return expected


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_brute_force_on_duplicates_chains_and_edge_cases(spark, percent):
    rng, texts = random.Random(percent), []
    for _ in range(40):
        original = generate_text(rng, rng.choice([8, 60, 120, 400]))
        edit_counts = rng.choices(range(5), k=rng.randint(1, 5))
        texts += [replace_random_words(rng, original, count) for count in edit_counts]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[: len(long_text) // 2] + generate_text(rng, 15_000),
    ]
    texts += [
        "Few  Words",
        "few\nwords",
        "words few",
        "A TEXT that has no id at all",
        "É",
        "é",
    ]
    rows = assign_random_ids(texts) + EDGE_CASE_ROWS
    result = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)),
        threshold=percent / 100,
    )
    assert_rows(result, brute_force(rows, percent))


def test_similarity_threshold_is_exact(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = enumerate(
        [
            make_text("a", 2000),
            make_text("a", 1700),
            make_text("b", 2000),
            make_text("b", 1699),
        ]
    )
    result = near_duplicate_groups(create_documents_df(spark, rows), threshold=0.85)
    assert_rows(
        result.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_matches_brute_force_on_dense_clusters_near_threshold(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_ROWS", 40)
    rng = random.Random(1)
    texts = [generate_text(rng, 150)]
    for _ in range(350):
        texts.append(
            replace_random_words(rng, rng.choice(texts[:25]), rng.randint(1, 4))
        )
    rows = assign_random_ids(texts[1:] + [texts[5]] * 300)
    result = near_duplicate_groups(
        create_documents_df(spark, rows), threshold=0.85, leaf_size=8
    )
    assert_rows(result, brute_force(rows, 85))


def test_large_groups_and_templated_texts_need_few_comparisons(spark, monkeypatch):
    confirm_spy = Mock(side_effect=near_duplicates._confirm)
    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = random.Random(2)
    original = generate_text(rng, 200)
    template = generate_text(rng, 100)
    texts = [replace_random_words(rng, original, 1) for _ in range(1500)]
    texts += [
        f"{template} {replace_random_words(rng, generate_text(rng, 20), 20)}"
        for _ in range(1500)
    ]
    result = near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    assert_rows(
        result.select("component_id"), [(0,)] * 1500 + [(n,) for n in range(1500, 3000)]
    )
    n_pairs = sum(
        call.args[0].select("a", "b").distinct().count()
        for call in confirm_spy.call_args_list
    )
    assert n_pairs < 10 * 1500


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(random.Random(3), 200)
    rows = [
        (9, text),
        (7, f"{text} more"),
        (8, text.upper()),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(7, f"{text} more"), *dict.fromkeys(EDGE_CASE_ROWS)]
    assert_rows(
        deduplicated.select("doc_id", "text", "key"),
        [(*row, "key") for row in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    result = near_duplicate_groups(create_documents_df(spark, rows))
    assert_rows(result, [(doc_id, 0, doc_id, True) for doc_id, _ in rows])


def test_higher_recall_or_lower_threshold_requires_more_trees(spark):
    assert (
        required_tree_count(1.0, 0.9999)
        == 1
        < required_tree_count(0.85, 0.9)
        < required_tree_count(0.85, 0.9999)
    )
    assert required_tree_count(0.85, 0.9999) < required_tree_count(0.7, 0.9999)
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(create_documents_df(spark, []), threshold=85)
    with pytest.raises(ValueError, match="recall"):
        required_tree_count(0.05, 0.9999)

"""Tests for Bradley-Terry quality scoring and filtering, using deliberately corrupted texts."""

import random

import numpy as np
import pytest

from skyledger.llm.quality import (
    PASS_SCORE,
    drop_low_quality,
    fit_bradley_terry,
    score_quality,
)
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)

TEXT_CORRUPTIONS = [
    lambda words: "### ".join(words),
    lambda words: "!! ".join(words[:20] * 5).upper(),
    lambda words: " ".join(word for word in words[:8] for _ in range(20)),
]


def is_good(doc_id):
    return doc_id % 5 > 0


def make_rows(count):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(count)]
    texts[::5] = [
        TEXT_CORRUPTIONS[i % 3](text.split()) for i, text in enumerate(texts[::5])
    ]
    return list(enumerate(texts))


ROWS = make_rows(600)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.02, 0])
    differences = rng.normal(size=(20_000, 3)) * [1, 50, 1]
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights * [1, 50, 1] == pytest.approx([1.5, -1, 0], abs=0.08)


@pytest.mark.parametrize("wrong_every", [10**6, 17])
def test_held_out_accuracy_is_robust_to_label_noise(spark, wrong_every):
    label_rows = [(n, int(is_good(n) != (n % wrong_every == 1))) for n in range(2, 300)]
    scored = score_quality(
        create_documents_df(spark, ROWS),
        labels=labels(spark, label_rows),
        max_pairs=1000,
    ).toPandas()
    held_out = scored[scored.doc_id >= 300]
    assert (held_out.passes == held_out.doc_id.map(is_good)).mean() >= 0.98
    assert (
        scored.passes == (scored.score >= PASS_SCORE)
    ).all() and scored.score.between(0, 1).all()


@pytest.mark.parametrize("share", [0, 0.1, 0.5])
def test_explicit_preferences_with_exact_quantile_threshold(spark, as_if_huge, share):
    pairs = [(n + 1, n) for n in range(0, 300, 5)] + [(None, 1), (3, 3), (10**6, 1)]
    preferences = spark.createDataFrame(pairs, "winner bigint, loser bigint")
    scored = score_quality(
        create_documents_df(spark, ROWS), preferences=preferences, reject_share=share
    )
    scored = scored.toPandas().sort_values("strength")
    assert (
        scored.passes == (scored.strength >= scored.strength.iloc[int(share * 600)])
    ).all()
    assert not scored.doc_id[:110].map(is_good).any()


def test_filter_keeps_exactly_the_passing_rows(spark):
    rows = [
        *ROWS[:200],
        *EDGE_CASE_ROWS,
        (500, ROWS[0][1]),
        (500, ROWS[1][1]),
        (None, ROWS[5][1]),
    ]
    training_labels = labels(
        spark, [(n, int(is_good(n))) for n in range(200)] * 2 + [(None, 1), (3, None)]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored = score_quality(docs, labels=training_labels)
    filtered = drop_low_quality(docs, labels=training_labels)
    assert filtered.dtypes == docs.dtypes and scored.count() == len(rows)
    assert_rows(
        filtered.select("doc_id"), to_tuples(scored.where("passes").select("doc_id"))
    )
    assert_rows(
        filtered.where("doc_id = 500").select("text", "score"), [(ROWS[1][1], "score")]
    )
    scores = dict(to_tuples(scored.select("doc_id", "score")))
    assert 0 <= scores[-5] == scores[-4] <= 1


@pytest.mark.parametrize("given", [[], [(1, 1)], [(0, 0)]])
def test_all_documents_pass_without_training_pairs(spark, given):
    assert (
        drop_low_quality(
            create_documents_df(spark, ROWS[:10]), labels=labels(spark, given)
        ).count()
        == 10
    )


def test_handles_empty_input_and_requires_labels_or_preferences(spark):
    assert (
        score_quality(
            create_documents_df(spark, []), labels=labels(spark, [(1, 1), (2, 0)])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="Give labels"):
        score_quality(create_documents_df(spark, []))

"""Tests for error-correcting output codes, decoding and held-out accuracy on synthetic languages."""

import random

import numpy as np
import pytest

from skyledger.llm import language_id
from skyledger.llm.language_id import (
    decoding_losses,
    identify_languages,
    make_codewords,
    purity,
    train_language_id,
)
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    generate_vocabulary,
)

ALPHABETS = "aeibdgkl aeibdgkm aoubdgrs aeéèlmnr aäöüßsch аеиклмнр αεικλμνρ 雨天風雲山川日月".split()
LANGUAGES = {
    f"l{index}": generate_vocabulary(alphabet, 500)
    for index, alphabet in enumerate(ALPHABETS)
}


def generate_documents(seed, languages, docs_per_language):
    rng = random.Random(seed)
    samples = [
        (generate_text(rng, rng.randint(8, 80), LANGUAGES[lang]), lang)
        for lang in languages * docs_per_language
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(samples)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_id(
        create_documents_df(
            spark, generate_documents(0, ["l0", "l3", "l5"], 100), "lang"
        )
    )


@pytest.mark.parametrize("count", [2, 4, 8])
def test_held_out_accuracy_with_class_imbalance(spark, count):
    languages = list(LANGUAGES)[:count]
    training = create_documents_df(
        spark, generate_documents(1, languages + ["l0"] * 9, 100), "lang"
    )
    held_out = create_documents_df(spark, generate_documents(2, languages, 50), "lang")
    trained_model = train_language_id(training, per_language=100)
    predictions = identify_languages(held_out, trained_model, keep=["lang"]).toPandas()
    assert (predictions.lang == predictions.lang_pred).mean() >= 0.97
    assert predictions.score.between(0, 1).all()


@pytest.mark.parametrize(("count", "errors"), [(4, 1), (6, 7), (50, 7)])
def test_decoding_corrects_bit_errors(count, errors):
    codewords = make_codewords(count)
    rng = np.random.default_rng(0)
    for language, codeword in enumerate(codewords):
        margins = 3.0 * codeword
        margins[rng.choice(len(margins), errors, replace=False)] *= -1
        assert (
            decoding_losses(margins, codewords, np.ones(codewords.shape)).argmin()
            == language
        )


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -3.0])
    assert decoding_losses(margins, codewords, np.ones((2, 2))).argmin() == 1
    assert (
        decoding_losses(margins, codewords, np.array([[1.8, 0.2], [1, 1]])).argmin()
        == 0
    )


def test_evenly_mixed_texts_are_ambiguous(spark, model):
    rng = random.Random(3)
    first, second = (
        generate_text(rng, 200, LANGUAGES[lang]).split() for lang in ("l0", "l3")
    )
    mixed_rows = [
        (n_replaced, " ".join(first[n_replaced:] + second[:n_replaced]))
        for n_replaced in range(201)
    ]
    predictions = (
        identify_languages(create_documents_df(spark, mixed_rows), model)
        .toPandas()
        .set_index("doc_id")
    )
    ambiguous = predictions[predictions.ambiguous]
    assert len(ambiguous) and 50 < ambiguous.index.min() and ambiguous.index.max() < 150
    assert ambiguous.score.max() < 0.75 and predictions.score[0] > 0.99
    assert (predictions.lang_pred[0], predictions.lang_pred[200]) == ("l0", "l3")


def test_flags_mixed_texts_but_not_short_texts_or_related_languages(spark):
    languages, rng = list(LANGUAGES), random.Random(7)
    trained_model = train_language_id(
        create_documents_df(spark, generate_documents(1, languages, 100), "lang")
    )
    monolingual = identify_languages(
        create_documents_df(spark, generate_documents(2, languages, 50), "lang"),
        trained_model,
    ).toPandas()
    assert monolingual.ambiguous.mean() <= 0.03

    def generate_mixed_text():
        first, second = (LANGUAGES[lang] for lang in rng.sample(languages[:5], 2))
        return f"{generate_text(rng, 120, first)} {generate_text(rng, 80, second)}"

    mixed = identify_languages(
        create_documents_df(spark, [(n, generate_mixed_text()) for n in range(200)]),
        trained_model,
    ).toPandas()
    assert mixed.ambiguous.mean() >= 0.9 and mixed.score[mixed.ambiguous].max() < 0.75


@pytest.mark.parametrize(
    ("gaps", "expected"),
    [([0, 10, 80, 40], 1), ([0, 1, 8, 4], 1), ([0, 10, 8, 40], 0.1), ([0, 0, 0, 0], 0)],
)
def test_purity_matches_known_values(gaps, expected):
    assert purity(np.array(gaps), np.array([0, 10, 80, 40])) == pytest.approx(expected)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(4)
    long_text = f"{generate_text(rng, 5000, LANGUAGES['l0'])} {generate_text(rng, 100_000, LANGUAGES['l5'])}"
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + ½ ☂"), (2, long_text)])
    )
    predictions = identify_languages(docs, model, keep=["doc_id", "score"])
    assert predictions.count() == len(EDGE_CASE_ROWS) + 2
    expected = [(doc_id, "und", 0.0, False) for doc_id in (-5, -4, -3, None, 1)]
    assert_rows(predictions.where("lang_pred = 'und'"), expected)
    assert predictions.where("doc_id = 2").first().lang_pred == "l5"
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "words", None), (2, None, "xx"), (3, "42", "yy")], ("und", 0.0)),
        ([(1, "words", "en"), (2, None, "xx")], ("en", 1.0)),
    ],
)
def test_handles_zero_or_one_training_language(spark, training, expected):
    trained_model = train_language_id(
        with_conflicting_columns(create_documents_df(spark, training, "lang"))
    )
    assert_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), trained_model),
        [(1, *expected, False)],
    )


def test_sample_is_bounded_and_model_is_independent_of_partitioning(spark, model):
    docs = create_documents_df(
        spark, generate_documents(0, ["l0", "l3", "l5"], 100), "lang"
    )
    sample, _ = language_id._sample_per_language(docs, per_language=20, seed=0)
    assert all(
        10 < count <= 20 for _, count in to_tuples(sample.groupBy("lang").count())
    )
    retrained_model = train_language_id(docs.repartition(5))
    assert np.array_equal(retrained_model.classifiers.value, model.classifiers.value)


def test_sampling_excludes_duplicates_and_texts_without_letters(spark):
    minority_rows = generate_documents(5, ["l5"], 10)
    noise_rows = [minority_rows[0], (1, None, "l5"), (2, "404", "l5")] * 2000
    docs = create_documents_df(
        spark,
        [*generate_documents(6, ["l0"], 100), *minority_rows, *noise_rows],
        "lang",
    )
    sample, languages = language_id._sample_per_language(docs, per_language=20, seed=0)
    assert languages == ["l0", "l5"]
    assert_rows(sample.groupBy("lang").count(), [("l0", 20), ("l5", 10)])

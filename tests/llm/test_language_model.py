"""Tests for the context-mixing model on held-out text and the unigram model against reference counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm import context_mixing, language_model
from skyledger.llm.context_mixing import Mixer, StreamScorer, Stream, pack_streams
from skyledger.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from skyledger.llm.word_counts import count_words, compute_unigram_scores
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    split_lowercase_words,
    create_documents_df,
    generate_text,
)

RNG = random.Random(0)
TRAINING = [(doc_id, generate_text(RNG, 300)) for doc_id in range(200)]
HELD_OUT = generate_text(RNG, 2000)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(create_documents_df(spark, TRAINING + EDGE_CASE_ROWS)),
        page_bits=12,
    )


def bits_per_byte(spark, model, *texts):
    scored = score_texts(create_documents_df(spark, enumerate(texts)), model)
    return [
        bpb for _, bpb in sorted(to_tuples(scored.select("doc_id", "bits_per_byte")))
    ]


def test_bits_per_byte_increases_from_repeated_to_natural_to_shuffled_text(
    spark, model
):
    noise = "".join(random.Random(1).sample(HELD_OUT, len(HELD_OUT)))
    natural_bpb, shuffled_bpb, repeated_bpb = bits_per_byte(
        spark, model, HELD_OUT, noise, noise[:300] * 40
    )
    assert repeated_bpb < 0.6 < natural_bpb < 2.0 and shuffled_bpb > 4


def test_learned_weights_outperform_uniform_weights(spark, model):
    uniform_model = LanguageModel(model.counters, Mixer().parameters, model.fold)
    [learned_bpb], [uniform_bpb] = (
        bits_per_byte(spark, lm, HELD_OUT) for lm in (model, uniform_model)
    )
    assert learned_bpb < 0.95 * uniform_bpb


def test_next_byte_probabilities_sum_to_one(model):
    scorer = StreamScorer(model.counters.value, Mixer(model.parameters))
    prefix = (HELD_OUT[:150] * 3).lower().encode()[:400]

    def score_without_end_marker(text):
        [stream] = pack_streams([text])
        stream.grams[len(text) :] = stream.grams[-1]
        return scorer.bits(Stream(stream.grams, stream.steps, stream.rows))[0]

    prefix_bits = score_without_end_marker(prefix)
    next_byte_bits = [
        score_without_end_marker(prefix + bytes([byte])) - prefix_bits
        for byte in {*range(256)} - {254}
    ]
    assert sum(0.5**bits for bits in next_byte_bits) == pytest.approx(1, abs=1e-3)


def test_counters_store_bit_counts_per_context(spark):
    docs = create_documents_df(spark, enumerate(["rainy"] * 3 + ["RAINS"] * 2))
    counters = train_language_model(docs).counters.value
    [stream] = pack_streams([b"rainy"])
    packed_counts = context_mixing.look_up_counters(counters, stream.grams[4:5])[:, 0]
    # "y" is 01111001 and "s" is 01110011, so they first differ at the fifth bit.
    expected = [[5, 0], [0, 5], [0, 5], [0, 5], [2, 3], [3, 0], [3, 0], [0, 3]]
    assert np.stack(np.divmod(packed_counts, 256), axis=-1).tolist() == [expected] * 5


def test_scores_are_independent_of_partitioning_and_other_texts(spark, model):
    retrained_model = train_language_model(
        create_documents_df(spark, TRAINING + EDGE_CASE_ROWS).repartition(5),
        page_bits=12,
    )
    full_batch_scores = score_texts(
        create_documents_df(spark, TRAINING).coalesce(1), model
    ).where("doc_id < 5")
    assert_rows(
        score_texts(create_documents_df(spark, TRAINING[:5]), retrained_model),
        to_tuples(full_batch_scores),
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} zzqx")]
    scored = score_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).toPandas()
    assert sorted(scored.n_bytes) == sorted(
        len(b" ".join(split_lowercase_words(t))) + 1 for _, t in rows
    )
    assert np.isfinite(scored.score).all() and (scored.score < 0).all()
    assert scored.score.to_numpy() == pytest.approx(-scored.bits * math.log10(2))
    bits = scored.set_index("doc_id").bits
    assert bits[-5] == bits[-4] == bits[-3] and bits[2] > bits[1] + 10


def test_empty_training_set_gives_uniform_bit_probabilities(spark):
    empty_model = train_language_model(create_documents_df(spark, []), page_bits=8)
    assert bits_per_byte(spark, empty_model, "abc") == pytest.approx([8])
    assert bits_per_byte(spark, empty_model) == []


def test_counter_table_scales_with_corpus_to_preserve_accuracy(spark):
    small_df, large_df = (
        create_documents_df(spark, rows) for rows in (TRAINING[:20], TRAINING)
    )
    small_model, large_model = (
        train_language_model(docs, page_bits=8) for docs in (small_df, large_df)
    )
    undersized_model = train_language_model(large_df, page_bits=8, counters_per_gram=0)
    assert large_model.counters.value.size > 3 * small_model.counters.value.size
    [large_bpb], [undersized_bpb] = (
        bits_per_byte(spark, lm, HELD_OUT) for lm in (large_model, undersized_model)
    )
    assert large_bpb < 0.95 * undersized_bpb


def test_paged_model_matches_broadcast_model_scores(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *TRAINING[:9],
        (300, HELD_OUT),
        (301, generate_text(random.Random(2), 120_000)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    keep_cols = ["doc_id", "row", "score"]
    with settings.overridden(spark, {settings.ROWS_PER_TASK: "5000"}):
        training = create_documents_df(spark, TRAINING + EDGE_CASE_ROWS)
        paged_model = train_language_model(
            training, page_bits=12, broadcast_bytes=200_000
        )
        actual = score_texts(docs, paged_model, keep_cols)
    assert (
        0
        < sum(part.nbytes for part in paged_model.counters.frequent.value.values())
        <= 200_000
    )
    expected = score_texts(docs, model, keep_cols)
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, to_tuples(expected))


def test_paged_model_handles_empty_pages_and_empty_input(spark):
    empty_model = train_language_model(
        create_documents_df(spark, []), broadcast_bytes=0
    )
    assert bits_per_byte(spark, empty_model, "abc") == pytest.approx([8])
    assert bits_per_byte(spark, empty_model) == []


@pytest.mark.parametrize("frequent_bytes", [0, 3000, 2**24])
@pytest.mark.parametrize(
    "training", [TRAINING[:40] + EDGE_CASE_ROWS[2:], []], ids=["some", "none"]
)
def test_unigram_scores_match_reference(spark, training, frequent_bytes):
    counts = Counter(
        word for _, text in training for word in [*split_lowercase_words(text), None]
    )
    rows = TRAINING[30:60] + EDGE_CASE_ROWS
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[word] for word in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                score,
            )
        )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    word_counts = count_words(create_documents_df(spark, training))
    assert_rows(
        compute_unigram_scores(docs, word_counts, frequent_bytes=frequent_bytes),
        expected,
    )


def test_repeat_rows_emits_each_index_once_for_frequent_ngrams(spark):
    counts = [1, 2**16, 2**16 + 1, 200_000]
    ngrams = spark.createDataFrame([(count,) for count in counts], "count bigint")
    grouped = language_model._repeat_rows(ngrams, F.col("count")).groupBy("count")
    actual = grouped.agg(F.count("*"), F.count_distinct("portion"), F.max("portion"))
    assert_rows(actual, [(count,) * 4 for count in counts])

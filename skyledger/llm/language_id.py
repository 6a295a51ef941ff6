"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit has a binary logistic classifier trained on
hashed byte n-grams. The predicted language is the one whose codeword has the lowest total loss.
Each bit's loss is weighted by its training accuracy for that language (loss-weighted decoding:
Escalera, Pujol and Radeva, 2008), which limits the impact of weak classifiers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import add_tallies, hash_multipliers, value_counts
from skyledger.llm.corpus import map_texts, text_string
from skyledger.sources.workspace import pin

UNDETERMINED = "und"

# Fail the job above this many distinct labels, which suggests the wrong column was passed.
MAX_LANGUAGES = 2048

_HASH_BITS = 16
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIERS = hash_multipliers(len(_NGRAM_MASKS), seed=7).astype(np.uint32)[
    :, None
]
_NGRAMS_PER_BATCH = 2**18
_SAMPLE_HASH_RANGE = 2**53
_TRAINING_TASKS = 4
_LEARNING_RATE = 1.0
_MIN_PURITY = 0.45

# Train on excerpts as well as the full text to improve accuracy on short texts.
_EXCERPT_CHARS = (10, 20, 40, 80)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language identification model. Its arrays have one row per language.

    `codewords` contains 1 and -1, and `trust` holds the weight of each bit. `usual_gaps` holds each
    codeword's loss minus that of the correct codeword, for an average text in the language.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    usual_gaps: np.ndarray
    classifiers: Broadcast


def train_language_id(
    docs: DataFrame, *, per_language: int = 2000, seed: int = 0
) -> LanguageIdModel:
    """Train on `text` and `lang`, using at most `per_language` distinct texts per language.

    Texts are sampled by hash. Rows with a null `lang` or no letters are ignored.
    """
    sample, languages = _sample_per_language(docs, per_language, seed)
    codewords = make_codewords(len(languages), seed)
    codes = dict(zip(languages, codewords))

    classifiers = np.zeros((2**_HASH_BITS, codewords.shape[1]), np.float32)
    train_df = sample.repartitionById(_TRAINING_TASKS, F.col("learner").cast("int"))
    train_df = train_df.sortWithinPartitions("lot", "lang").select(
        "lang", "lot", "text"
    )
    task_weights = train_df.mapInArrow(
        partial(_train_partition, codes=codes), "classifiers binary"
    ).collect()
    for (weights,) in task_weights:
        classifiers += np.frombuffer(weights, np.float32).reshape(
            classifiers.shape
        ) / len(task_weights)
    classifiers_bc = docs.sparkSession.sparkContext.broadcast(classifiers)

    kernel = partial(_margins, classifiers=classifiers_bc)
    margins_df = map_texts(
        sample, F.col("text"), kernel, "margins array<float>", ["lang"]
    )
    by_lang_and_bit = margins_df.select("lang", F.posexplode("margins")).groupBy(
        "lang", "pos"
    )
    bit_weights, mean_margins = np.zeros((2, *codewords.shape))
    for lang, bit, mean_sign, margin in by_lang_and_bit.agg(
        F.avg(F.signum("col")), F.avg("col")
    ).collect():
        index = languages.index(lang), bit
        bit_weights[index], mean_margins[index] = (
            max((1 + mean_sign * codes[lang][bit]) / 2, 0.01),
            margin,
        )
    bit_weights *= codewords.shape[1] / np.maximum(
        bit_weights.sum(axis=1, keepdims=True), 0.01
    )
    baseline_gaps = np.zeros((len(languages), len(languages)))
    for lang_index, margins in enumerate(mean_margins):
        losses = decoding_losses(margins, codewords, bit_weights)
        baseline_gaps[lang_index] = losses - losses[lang_index]
    return LanguageIdModel(
        languages, codewords, bit_weights, baseline_gaps, classifiers_bc
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    *,
    min_gap: float = 1.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns with `lang_pred`, its `score` (0 to 1) and an `ambiguous` flag.

    A text is ambiguous if the second-best loss is less than `min_gap` above the best, or if its
    `purity` is low. Low purity takes about 30% of a second language and also lowers the score.

    Ties go to the language that sorts first. Null texts and texts without letters are labelled
    "und", with score 0 and `ambiguous` false, as are all texts if the model has no languages.
    """
    result_schema = "lang_pred string, score double, ambiguous boolean"
    kernel = partial(_identify_batch, model=model, min_gap=min_gap)
    return map_texts(docs, text_string(), kernel, result_schema, keep)


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or the best of several random codes for more."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    balanced_signs = np.resize([1, -1], n_languages)
    rng = np.random.RandomState(seed)
    n_bits = math.ceil(10 * math.log2(n_languages))
    candidates = (
        np.stack([rng.permutation(balanced_signs) for _ in range(n_bits)], 1)
        for _ in range(20)
    )
    return min(
        candidates,
        key=lambda code: np.triu(code.astype(float) @ code.T + n_bits, 1).max(),
    )


def decoding_losses(
    margins: np.ndarray, codewords: np.ndarray, bit_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted logistic loss of the classifier margins for each codeword."""
    positive_loss = np.logaddexp(0, -margins)
    negative_loss = np.logaddexp(0, margins)
    return (bit_weights * np.where(codewords > 0, positive_loss, negative_loss)).sum(
        axis=1
    )


def purity(gaps: np.ndarray, baseline_gaps: np.ndarray) -> float:
    """Score a text from 0 (an even mix of two languages) to 1 (monolingual).

    Both arrays hold each codeword's loss minus that of the predicted language. Short texts have
    smaller gaps to all other languages, but mixed texts only to their second language, so the
    smallest relative gap is compared with the median of the rest. Returns 1 below three languages.
    """
    relative_gaps = np.sort(gaps / np.maximum(baseline_gaps, 1))[1:]
    if len(relative_gaps) < 2:
        return 1.0
    median_gap = relative_gaps[(len(relative_gaps) + 1) // 2]
    return float(relative_gaps[0] / median_gap) if median_gap else 0.0


def _sample_per_language(
    docs: DataFrame, per_language: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return the distinct texts with the lowest hashes per language, and the sorted language labels."""
    labelled = (
        docs.select(F.col("lang").cast("string"), text_string().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn(
            "lot", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_SAMPLE_HASH_RANGE))
        )
    )
    hashes = pin(labelled.select("lang", "lot").distinct())
    lang_counts = pin(hashes.groupBy("lang").count())
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    # Prefilter by expected rank to keep window partitions small, even for common languages.
    expected_rank = F.col("lot") / _SAMPLE_HASH_RANGE * F.col("count")
    candidates = hashes.join(F.broadcast(lang_counts), "lang").filter(
        expected_rank < 2 * per_language + 64
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sampled_hashes = candidates.withColumn("turn", rank).filter(
        F.col("turn") <= per_language
    )
    hash_cutoffs = pin(
        sampled_hashes.groupBy("lang").agg(F.max("lot").alias("last_lot"))
    )
    sample = labelled.join(F.broadcast(hash_cutoffs), "lang").filter(
        F.col("lot") <= F.col("last_lot")
    )
    sample = pin(sample.dropDuplicates(["lang", "lot"]))
    # Common languages have the lowest sampled hashes, so rehash to randomize the training order.
    sort_key = F.xxhash64("lot").alias("lot")
    sample = sample.select(
        "lang", "text", sort_key, (F.col("lot") % _TRAINING_TASKS).alias("learner")
    )
    return sample, sorted(row.lang for row in hash_cutoffs.collect())


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all 1- to 4-byte n-grams and their square-root relative frequencies."""
    data = f" {text.lower()}    ".encode()
    ngrams = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    chunks = (
        ngrams[start : start + _NGRAMS_PER_BATCH]
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH)
    )
    hashed = (
        (chunk.copy() & _NGRAM_MASKS) * _HASH_MULTIPLIERS >> (32 - _HASH_BITS)
        for chunk in chunks
    )
    buckets, counts = reduce(
        add_tallies, (value_counts(chunk.ravel()) for chunk in hashed)
    )
    return buckets, np.sqrt(
        counts / (len(ngrams) * len(_NGRAM_MASKS)), dtype=np.float32
    )


def _train_partition(
    batches: Iterable[pa.RecordBatch], codes: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Train all bit classifiers with one AdaGrad pass over a partition."""
    if not codes:
        return
    n_bits = len(next(iter(codes.values())))
    weights, squared_grad_sums = np.zeros((2, 2**_HASH_BITS, n_bits), np.float32)
    for row in (row for batch in batches for row in zip(*batch.columns)):
        lang, text_hash, text = (value.as_py() for value in row)
        starts = [text_hash // size % len(text) for size in _EXCERPT_CHARS]
        excerpts = [
            text[start : start + size] for start, size in zip(starts, _EXCERPT_CHARS)
        ]
        for buckets, values in map(_extract_features, [*excerpts, text]):
            errors = (codes[lang] - np.tanh(values @ weights[buckets] / 2)) / 2
            gradients = np.outer(values, errors.astype(np.float32))
            squared_grad_sums[buckets] = updated_sums = (
                squared_grad_sums[buckets] + gradients**2
            )
            weights[buckets] += (
                _LEARNING_RATE * gradients / np.sqrt(updated_sums + 1e-3)
            )
    if squared_grad_sums.any():
        yield pa.record_batch({"classifiers": [weights.tobytes()]})


def _bit_margins(text: str, classifiers: np.ndarray) -> np.ndarray:
    buckets, values = _extract_features(text)
    return values @ classifiers.take(buckets, axis=0)


def _margins(texts: pa.Array, classifiers: Broadcast) -> Iterator[dict]:
    yield {"margins": [_bit_margins(text.as_py(), classifiers.value) for text in texts]}


def _identify_batch(
    texts: pa.Array, model: LanguageIdModel, min_gap: float
) -> Iterator[dict]:
    def predict_language(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        margins = _bit_margins(text, model.classifiers.value)
        losses = decoding_losses(margins, model.codewords, model.trust)
        gaps = losses - losses.min()
        best_index = losses.argmin()
        purity_score = purity(gaps, model.usual_gaps[best_index])
        # Cap the score by purity, as the softmax is overconfident in a mixed text's dominant language.
        score = min(1 / np.exp(-gaps).sum(), 0.5 + purity_score**2)
        ambiguous = purity_score < _MIN_PURITY or np.count_nonzero(gaps < min_gap) > 1
        return model.languages[best_index], score, ambiguous

    predictions = [predict_language(text.as_py()) for text in texts]
    yield dict(zip(("lang_pred", "score", "ambiguous"), zip(*predictions)))

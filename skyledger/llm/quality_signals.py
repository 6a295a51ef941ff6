"""Language-agnostic text features for distinguishing prose from low-quality content."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from skyledger.llm.arrays import to_list_array, value_counts
from skyledger.llm.corpus import map_texts, text_bytes

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": set(string.punctuation) - set(_PROSE_PUNCTUATION),
    "control_codes": set(map(chr, [*range(32), 127])) - set(string.whitespace),
}
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)

SIGNALS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_pairs",
    "doubled_words",
    "commonest_word",
    "repeated_lines",
)

# Smooth ratios with this pseudocount of typical words so that very short texts are not outliers.
_PRIOR_WORDS = 4


def quality_signals(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keep` columns and a `signals` array of finite values, in `SIGNALS` order."""
    return map_texts(
        docs, text_bytes(), _compute_batch_signals, "signals array<float>", keep
    )


def _compute_batch_signals(texts: pa.Array) -> Iterator[dict]:
    signals = np.array([_compute_signals(text.as_py()) for text in texts], np.float32)
    yield {
        "signals": to_list_array(signals.ravel(), np.full(len(signals), len(SIGNALS)))
    }


def _compute_signals(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    word_counts = value_counts(hashes)[1]
    bigram_counts = value_counts(hashes[:-1] * 3 + hashes[1:])[1]
    n_words = len(words) + _PRIOR_WORDS
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_BYTE_CLASS_MASKS @ byte_counts / (len(text) + 6 * _PRIOR_WORDS)),
        math.log(n_words),
        math.log((lengths.sum() + 5 * _PRIOR_WORDS) / n_words),
        (np.count_nonzero(lengths <= 3) + _PRIOR_WORDS / 3) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (bigram_counts - 1).sum() / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        (word_counts.max(initial=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]

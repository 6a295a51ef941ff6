"""Vectorized logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted from the preceding data:

1. Five predictors hash the last one to five bytes, plus the current partial byte, to look up
   counts of the zeros and ones that followed in the corpus.
2. A mixer sums their weighted log odds. Weights are gated by the counts of the longest contexts.
3. An adaptive probability map (APM) corrects the mixed log odds, indexed by their binned value
   and the current partial byte.
4. A final mixer learns online within each text. It combines the corpus prediction with a match
   model, which predicts the byte that last followed the same five bytes in this text.

Steps 1 to 3 depend only on a gram: five context bytes and the next byte, packed into an integer
with the oldest byte in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import mix64, hash_multipliers, offsets

ORDERS = (1, 2, 3, 4, 5)
CONTEXT_BITS = 8 * ORDERS[-1]

# Log odds assigned to padding so that it adds no loss.
CERTAIN = 1000

# Neither byte occurs in UTF-8. One terminates a text, and the other pads it to whole steps.
_END, _FILL = b"\xff", b"\xfe"
_STEP_BYTES = 128
_STREAM_BYTES = 2**19
_MAX_PARALLEL_TEXTS = 48

# A counter packs two one-byte counts quantized to these levels: exact when small, then 9% apart.
_COUNTS = np.concatenate([np.arange(24), 24 * 1.09 ** np.arange(232)])
_ZEROS, _ONES = (_COUNTS[levels] for levels in np.divmod(np.arange(2**16), 256))
_LOG_ODDS = np.log((_ONES + 0.25) / (_ZEROS + 0.25)).astype(np.float32)
_CONFIDENCE_LEVELS = 6
_CONFIDENCE = np.digitize(_ZEROS + _ONES, [1, 3, 10, 50, 500]).astype(np.uint8)
_GATED_ORDERS = 3
_LOG_ODDS_BINS = 24

# Indexed by (byte, bit position): the bit value, and the preceding bits prefixed with a 1 bit.
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1
_NODES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.int32)

# Indexed by predicted byte XOR actual byte (256 means no prediction): 1 for each leading bit that
# matches, -1 for the first mismatch, and 0 after it.
_AGREEMENT = np.vstack([(1 - 2 * _BITS) * (_BITS.cumsum(axis=1) == _BITS), np.zeros(8)])
_AGREEMENT = _AGREEMENT.astype(np.float32)

_CACHE_BITS = 20
_CACHE_HASH = hash_multipliers(1, seed=6)


@dataclass(frozen=True)
class Stream:
    """Concatenated texts, each padded to whole steps, with their input row indices."""

    grams: np.ndarray
    steps: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, data: bytes, steps: np.ndarray, rows: np.ndarray) -> Stream:
        """Build a stream from concatenated padded texts."""
        padded = b"".join([_FILL * ORDERS[-1], data, bytes(2)])
        windows = np.ndarray((len(data),), "<i8", padded, strides=(1,))
        return cls(windows & (2 ** (CONTEXT_BITS + 8) - 1), steps, rows)

    def data(self) -> bytes:
        """Return the concatenated padded texts."""
        return (self.grams >> CONTEXT_BITS).astype(np.uint8).tobytes()

    def text_grams(self) -> np.ndarray:
        """Return the grams, excluding padding."""
        return self.grams[self.grams >> CONTEXT_BITS != _FILL[0]]


def preprocess_texts(texts: Iterable[pa.Scalar], fold: bool) -> Iterator[bytes]:
    """Yield each text as bytes, lowercasing ASCII and normalizing whitespace if `fold` is set."""
    for text in texts:
        yield b" ".join(text.as_py().lower().split()) if fold else text.as_py()


def pack_streams(texts: Iterable[bytes]) -> Iterator[Stream]:
    """Pack texts into streams of bounded size, splitting oversized texts into separate chunks."""
    chunks, rows, size = [], [], 0
    for row, text in enumerate(texts):
        text += _END
        for start in range(0, len(text), _STREAM_BYTES):
            chunk = text[start : start + _STREAM_BYTES] + _FILL * ORDERS[-1]
            chunks.append(chunk + _FILL * (-len(chunk) % _STEP_BYTES))
            rows.append(row)
            size += len(chunks[-1])
            if size >= _STREAM_BYTES:
                yield _build_stream(chunks, rows)
                chunks, rows, size = [], [], 0
    if chunks:
        yield _build_stream(chunks, rows)


def _build_stream(chunks: list[bytes], rows: list[int]) -> Stream:
    steps = np.array([len(chunk) // _STEP_BYTES for chunk in chunks])
    return Stream.of(b"".join(chunks), steps, np.array(rows))


def build_counter_page(batches: Iterable[pa.RecordBatch], page_size: int) -> np.ndarray:
    """Build one counter page from rows that `count` how often a `byte` followed a `context`."""
    totals = np.zeros(2 * page_size)
    for batch in batches:
        contexts = batch["context"].to_numpy()
        next_bytes = batch["byte"].to_numpy()
        indices = (
            2 * _page_offsets(contexts, _NODES[next_bytes], page_size)
            + _BITS[next_bytes]
        )
        totals += np.bincount(
            indices.ravel(), batch["count"].to_numpy().repeat(8), len(totals)
        )
    totals = totals.reshape(-1, 2)
    totals /= np.maximum(totals.max(axis=1, keepdims=True) / _COUNTS[-1], 1)
    zeros, ones = np.searchsorted((_COUNTS[:-1] + _COUNTS[1:]) / 2, totals).T
    return (zeros << 8 | ones).astype(np.uint16)


def read_page(
    page: np.ndarray, contexts: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    """Look up the counters in one page, indexed by (context, bit of the next byte)."""
    return page.take(_page_offsets(contexts, _NODES[next_bytes], len(page)))


def _page_offsets(
    contexts: np.ndarray, nodes: np.ndarray, page_size: int
) -> np.ndarray:
    base_offsets = (mix64(contexts.view(np.uint64)) >> 34).astype(np.int32)
    return (base_offsets[:, None] + nodes) & (page_size - 1)


def look_up_counters(counters: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Return the counters for the given grams, indexed by (order, gram, bit)."""
    page_size = counters.shape[1]
    nodes = _NODES[grams >> CONTEXT_BITS]
    gram_counters = np.empty((len(ORDERS), len(grams), 8), np.uint16)
    # A leading 1 bit distinguishes contexts of different orders.
    full_contexts = grams & (2**CONTEXT_BITS - 1) | 2**CONTEXT_BITS
    for order_counters, order in zip(gram_counters, ORDERS):
        contexts = full_contexts >> (CONTEXT_BITS - 8 * order)
        page_starts = (contexts % len(counters) * page_size)[:, None]
        order_counters[:] = counters.take(
            page_starts + _page_offsets(contexts, nodes, page_size)
        )
    return gram_counters


class Mixer:
    """Gated mixer weights and APM corrections, stored in a single parameter vector."""

    def __init__(self, parameters: np.ndarray | None = None):
        n_weights = len(ORDERS) * _CONFIDENCE_LEVELS**_GATED_ORDERS
        defaults = np.append(
            np.full(n_weights, 1 / len(ORDERS)), np.zeros(256 * _LOG_ODDS_BINS)
        )
        self.parameters = (defaults if parameters is None else parameters).astype(
            np.float32
        )
        self._weights = self.parameters[:n_weights].reshape(len(ORDERS), -1)
        self._corrections = self.parameters[n_weights:]
        self._squares = np.ones(len(self.parameters))

    def margins(self, counters: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Return the predicted log odds of each observed bit, indexed by (gram, bit)."""
        next_bytes = grams >> CONTEXT_BITS
        logits = self._predict(counters, next_bytes)[0]
        logits *= (2 * _BITS - 1).astype(np.float32)[next_bytes]
        logits[next_bytes == _FILL[0]] = CERTAIN
        return logits

    def learn(
        self, counters: np.ndarray, grams: np.ndarray, weights: np.ndarray
    ) -> None:
        """Run one AdaGrad step on corpus grams, using leave-one-out counts for each prediction."""
        next_bytes = grams >> CONTEXT_BITS
        increments = np.where(_BITS, 1, 256).astype(np.uint16)[next_bytes]
        level = np.where(increments == 1, counters & 255, counters >> 8)
        counters = counters - increments * ((level > 0) & (level <= 24))
        logits, inputs, gates, apm_indices = self._predict(counters, next_bytes)
        errors = (
            (_BITS[next_bytes] - 0.5 - np.tanh(logits / 2) / 2) * weights[:, None]
        ).ravel()
        n_gates, gates = self._weights.shape[1], gates.ravel()
        gradient_parts = [
            np.bincount(gates, errors * x.ravel(), n_gates) for x in inputs
        ]
        gradient_parts.append(
            np.bincount(apm_indices.ravel(), errors, len(self._corrections))
        )
        gradient = np.concatenate(gradient_parts)
        self._squares += gradient**2
        self.parameters += 0.08 * gradient / np.sqrt(self._squares)

    def _predict(
        self, counters: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs, gates = _LOG_ODDS.take(counters), np.zeros(counters.shape[1:], np.uint8)
        for confidence in _CONFIDENCE.take(counters[-_GATED_ORDERS:]):
            gates = gates * _CONFIDENCE_LEVELS + confidence
        gates = gates.astype(np.intp)
        logits = sum(
            weights.take(gates) * x for weights, x in zip(self._weights, inputs)
        )
        logit_bins = (
            (logits + _LOG_ODDS_BINS / 2).clip(0, _LOG_ODDS_BINS - 1).astype(np.int32)
        )
        apm_indices = _NODES[next_bytes] * _LOG_ODDS_BINS + logit_bins
        return logits + self._corrections.take(apm_indices), inputs, gates, apm_indices


class StreamScorer:
    """Computes the log loss of texts, caching corpus predictions for recent grams."""

    def __init__(self, counters: np.ndarray, mixer: Mixer):
        self._counters, self._mixer = counters, mixer
        self._grams = np.full(2**_CACHE_BITS, -1)
        self._margins = np.zeros((2**_CACHE_BITS, 8), np.float32)

    def bits(self, stream: Stream) -> np.ndarray:
        """Return the log loss of each text in bits."""
        return stream_bits(stream, self._corpus_margins(stream.grams))

    def _corpus_margins(self, grams: np.ndarray) -> np.ndarray:
        slots = _cache_slots(grams)
        margins = self._margins.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._grams.take(slots) != grams)
        uncached, inverse = np.unique(grams[cache_misses], return_inverse=True)
        parts = np.array_split(uncached, len(uncached) // 2048 + 1)
        computed = np.concatenate(
            [
                self._mixer.margins(look_up_counters(self._counters, part), part)
                for part in parts
            ]
        )
        margins[cache_misses] = computed[inverse]
        slots, first_indices = np.unique(_cache_slots(uncached), return_index=True)
        self._grams[slots], self._margins[slots] = (
            uncached[first_indices],
            computed[first_indices],
        )
        return margins


def stream_bits(stream: Stream, margins: np.ndarray) -> np.ndarray:
    """Return each text's log loss in bits, given the corpus log odds of every bit in the stream."""
    step_margins = margins.reshape(-1, 8 * _STEP_BYTES)
    residuals = _match_model_residuals(stream).reshape(-1, _STEP_BYTES)
    longest_first = np.argsort(-stream.steps)
    starts = offsets(stream.steps)
    nats = np.zeros(len(longest_first))
    for batch in np.array_split(
        longest_first, len(longest_first) // _MAX_PARALLEL_TEXTS + 1
    ):
        nats[batch] = _compute_adaptive_loss(
            step_margins, residuals, starts[batch], stream.steps[batch]
        )
    return nats / np.log(2)


def _compute_adaptive_loss(
    step_margins: np.ndarray,
    residuals: np.ndarray,
    starts: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Return each text's log loss in nats, updating its mixer weights after every step.

    Texts are processed in lockstep and must be sorted longest first. `corpus_weight` scales the
    corpus log odds, and `match_weight` scales the match model's prediction.
    """
    corpus_weight = np.ones(len(steps), np.float32)
    match_weight = np.zeros(len(steps), np.float32)
    nats = np.zeros(len(steps))
    for step, n_active in enumerate(np.searchsorted(-steps, -np.arange(steps[0]))):
        indices = starts[:n_active] + step
        corpus_weight = corpus_weight[:n_active]
        match_weight = match_weight[:n_active]
        margins = step_margins[indices]
        agreement = _AGREEMENT.take(residuals[indices], 0).reshape(n_active, -1)
        error_odds = margins * -corpus_weight[:, None]
        error_odds -= agreement * match_weight[:, None]
        np.exp(error_odds.clip(-30, 30, out=error_odds), out=error_odds)
        nats[:n_active] += np.log1p(error_odds).sum(axis=1)
        errors = np.divide(error_odds, error_odds + 1, out=error_odds)
        corpus_weight = (corpus_weight + 0.002 * np.vecdot(errors, margins)).clip(
            0.1, 2
        )
        match_weight = (match_weight + 0.05 * np.vecdot(errors, agreement)).clip(0, 12)
    return nats


def _cache_slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * _CACHE_HASH >> (64 - _CACHE_BITS)).view(np.int64)


def _match_model_residuals(stream: Stream) -> np.ndarray:
    """XOR each byte with the last byte to follow its context in the same text; 256 if none did."""
    index_bits = 63 - CONTEXT_BITS
    keys = np.sort(
        (stream.grams & (2**CONTEXT_BITS - 1)) << index_bits
        | np.arange(len(stream.grams))
    )
    positions = keys & (2**index_bits - 1)
    contexts = keys >> index_bits
    text_tags = np.repeat(
        np.arange(len(stream.steps), dtype=np.int32) << 8, stream.steps * _STEP_BYTES
    )
    tagged_bytes = (text_tags | (stream.grams >> CONTEXT_BITS).astype(np.int32)).take(
        positions
    )
    residuals = np.full(len(keys), 256, np.int16)
    adjacent_xor = np.minimum(tagged_bytes[1:] ^ tagged_bytes[:-1], 256)
    residuals[positions[1:]] = np.where(
        contexts[1:] == contexts[:-1], adjacent_xor, 256
    )
    return residuals

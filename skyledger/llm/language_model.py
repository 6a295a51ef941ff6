"""Score texts in bits per byte with a context-mixing model trained on a full corpus.

N-grams are counted across all training documents and aggregated into pages of hashed counters.
Each task then trains a mixer online in one pass over its shuffled counts, and the weights are
averaged. The counter table grows with the corpus. Scoring needs no shuffle while the table can be
broadcast; for larger tables, see `paged_scoring`. The model is implemented in `context_mixing`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import add_tallies, byte_lengths, value_counts
from skyledger.llm.context_mixing import (
    Mixer,
    StreamScorer,
    preprocess_texts,
    look_up_counters,
    pack_streams,
)
from skyledger.llm.corpus import map_texts, text_bytes
from skyledger.llm.counter_table import CounterTable, unpack_seen
from skyledger.llm.paged_scoring import PagedCounters, score_with_paged_counters
from skyledger.sources.workspace import staged

_GRAMS_PER_SORT = 2**21
_GRAMS_PER_TRAINING_TASK = 2**18
_GRAMS_PER_UPDATE = 512
_REPEATS_PER_CHUNK = 2**16
_RESULT_COLUMNS = ("n_bytes", "bits", "bits_per_byte", "score")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the counter table (broadcast or paged) and the mixer parameters."""

    counters: Broadcast | PagedCounters
    parameters: np.ndarray
    fold: bool


def train_language_model(
    docs: DataFrame,
    *,
    fold: bool = True,
    counters_per_gram: int = 8,
    page_bits: int = 15,
    broadcast_bytes: int = 2**27,
) -> LanguageModel:
    """Train on the full text of all documents. With no input, each bit starts at probability 0.5.

    With `fold`, texts are normalized by lowercasing A-Z and joining words with single spaces. The
    table has `counters_per_gram` two-byte counters per distinct six-byte n-gram, in at least 509
    pages of 2**`page_bits`. On a hash collision, the contexts' counts are summed.

    At most `broadcast_bytes` of the model are broadcast. This limit does not affect scores.
    """
    partial_counts = docs.select(text_bytes()).mapInArrow(
        partial(_count_grams, fold=fold), "gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    with staged(total_counts, "gram-counts") as grams:
        table = CounterTable.build(
            grams, counters_per_gram * grams.count(), 2**page_bits
        )
        if table.n_bytes <= broadcast_bytes:
            counters_bc = docs.sparkSession.sparkContext.broadcast(table.to_array())
            mixer = _train_mixer(
                grams,
                lambda batch: look_up_counters(
                    counters_bc.value, batch["gram"].to_numpy()
                ),
            )
            return LanguageModel(counters_bc, mixer.parameters, fold)
        with staged(
            grams.join(table.visit(grams), "gram"), "gram-counters"
        ) as gram_counters:
            mixer = _train_mixer(gram_counters, unpack_seen)
            paged_counters = PagedCounters.of(
                table, gram_counters, mixer, max(broadcast_bytes, 0)
            )
            return LanguageModel(paged_counters, mixer.parameters, fold)


def score_texts(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns with `n_bytes`, `bits`, `bits_per_byte` and `score` (log10 probability).

    An end-of-text byte is included, so null and empty texts also have a finite cost. The model
    adapts within a text and resets every 512 KiB and between texts, so scores do not depend on row
    order. High bits per byte indicate noise, and very low values indicate repetition.
    """
    passthrough_cols = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    if isinstance(model.counters, PagedCounters):
        scored = score_with_paged_counters(
            docs, model.counters, Mixer(model.parameters), model.fold, passthrough_cols
        )
    else:
        scored = map_texts(
            docs,
            text_bytes(),
            _Scorer(model),
            "n_bytes bigint, bits double",
            passthrough_cols,
        )
    bits, n_bytes = F.col("bits"), F.col("n_bytes")
    return scored.withColumns(
        {"bits_per_byte": bits / n_bytes, "score": -bits * math.log10(2)}
    )


@dataclass(frozen=True)
class _Scorer:
    model: LanguageModel

    def __call__(self, texts: pa.Array) -> Iterator[dict]:
        n_bytes = np.ones(len(texts), np.int64)
        bits = np.zeros(len(texts))
        # Sort by length so that texts in the same stream finish at about the same step.
        order = np.argsort(byte_lengths(texts))

        def iter_texts_recording_lengths() -> Iterator[bytes]:
            for row_index, text in zip(
                order, preprocess_texts(map(texts.__getitem__, order), self.model.fold)
            ):
                n_bytes[row_index] += len(text)
                yield text

        for stream in pack_streams(iter_texts_recording_lengths()):
            np.add.at(bits, order[stream.rows], self._reader.bits(stream))
        yield {"n_bytes": n_bytes, "bits": bits}

    @cached_property
    def _reader(self) -> StreamScorer:
        return StreamScorer(self.model.counters.value, Mixer(self.model.parameters))


def _count_grams(
    batches: Iterable[pa.RecordBatch], fold: bool
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing when the buffer exceeds a fixed size."""
    grams = counts = np.zeros(0, np.int64)
    for chunk in _iter_gram_chunks(
        preprocess_texts((text for batch in batches for text in batch[0]), fold)
    ):
        grams, counts = add_tallies((grams, counts), value_counts(chunk))
        if len(grams) > _GRAMS_PER_SORT:
            yield from pa.table({"gram": grams, "count": counts}).to_batches(2**16)
            grams, counts = grams[:0], counts[:0]
    yield from pa.table({"gram": grams, "count": counts}).to_batches(2**16)


def _iter_gram_chunks(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    buffer = []
    for stream in pack_streams(texts):
        buffer.append(stream.text_grams())
        if sum(map(len, buffer)) >= _GRAMS_PER_SORT:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _train_mixer(
    grams: DataFrame, get_counters: Callable[[pa.RecordBatch], np.ndarray]
) -> Mixer:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n_updates = Mixer(), 0
        for batch in batches:
            for start in range(0, len(batch), _GRAMS_PER_UPDATE):
                minibatch = batch[start : start + _GRAMS_PER_UPDATE]
                mixer.learn(
                    get_counters(minibatch),
                    minibatch["gram"].to_numpy(),
                    minibatch["weight"].to_numpy(),
                )
                n_updates += 1
        if n_updates:
            yield pa.record_batch({"parameters": [mixer.parameters]})

    n_grams, n_bytes = grams.agg(F.count("*"), F.sum("count")).first()
    if not n_grams:
        return Mixer()
    # Split frequent n-grams across several rows so that none dominates a single update or task.
    n_splits = F.ceil(F.col("count") / (4 * n_bytes / n_grams))
    examples = _repeat_rows(
        grams.withColumn("weight", F.col("count") / n_splits), n_splits
    )
    examples = examples.withColumn("lot", F.xxhash64("gram", "portion")).drop(
        "count", "portion"
    )
    train_df = examples.repartition(
        math.ceil(n_grams / _GRAMS_PER_TRAINING_TASK), "lot"
    )
    task_parameters = train_df.sortWithinPartitions("lot").mapInArrow(
        train_partition, "parameters array<float>"
    )
    by_parameter = task_parameters.select(F.posexplode("parameters")).groupBy("pos")
    means = by_parameter.agg(F.avg("col").alias("mean")).toArrow().sort_by("pos")
    return Mixer(means["mean"].to_numpy())


def _repeat_rows(df: DataFrame, n_repeats: Column) -> DataFrame:
    """Repeat each row with `portion` from 1 to `n_repeats`, exploding in chunks to limit array size."""
    chunk_starts = F.sequence(F.lit(1), n_repeats, F.lit(_REPEATS_PER_CHUNK))
    chunks = df.withColumn("first", F.explode(chunk_starts))
    chunk_end = F.least(F.col("first") + _REPEATS_PER_CHUNK - 1, n_repeats)
    return chunks.withColumn("portion", F.explode(F.sequence("first", chunk_end))).drop(
        "first"
    )

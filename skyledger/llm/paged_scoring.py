"""Text scoring with a counter table that is too large to broadcast.

A corpus prediction depends only on the n-gram, so predictions for the most frequent n-grams are
precomputed and broadcast. Each remaining n-gram is looked up once in the paged table, and its
prediction is joined to the text streams that contain it. Scores match those from the full table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    value_counts,
)
from skyledger.llm.context_mixing import (
    CERTAIN,
    Mixer,
    Stream,
    preprocess_texts,
    stream_bits,
    pack_streams,
)
from skyledger.llm.corpus import split_batches_by_size, text_bytes
from skyledger.llm.counter_table import CounterTable, unpack_seen
from skyledger.operators.joins import salted_join
from skyledger.sources.workspace import pin

# An 8-byte n-gram plus float32 log odds for each of its eight predicted bits.
_BYTES_PER_GRAM = 8 + 8 * 4

_STREAM_SCHEMA = (
    "data binary, steps array<bigint>, rare array<bigint>, number array<bigint>, "
    "n_bytes array<bigint>"
)


@dataclass(frozen=True)
class PagedCounters:
    """A counter table in shared storage, with broadcast predictions for its frequent n-grams."""

    table: CounterTable
    frequent: Broadcast

    @classmethod
    def of(
        cls, table: CounterTable, grams: DataFrame, mixer: Mixer, max_bytes: int
    ) -> PagedCounters:
        """Broadcast predictions for the most frequent n-grams (`count`, `seen`), up to `max_bytes`."""
        log_count = F.floor(F.log2("count"))
        max_grams = max_bytes // _BYTES_PER_GRAM
        histogram = grams.groupBy(log_count).count().collect()
        cutoff = next(
            low
            for low in range(65)
            if sum(n for bucket, n in histogram if bucket >= low) <= max_grams
        )
        frequent = _Predictions.of(
            _predict(grams.filter(log_count >= cutoff), mixer).toArrow()
        )
        return cls(table, grams.sparkSession.sparkContext.broadcast(vars(frequent)))


def score_with_paged_counters(
    docs: DataFrame,
    counters: PagedCounters,
    mixer: Mixer,
    fold: bool,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score every row, returning the columns in `keep_cols` plus `n_bytes` and `bits`."""
    row_id = F.monotonically_increasing_id().alias("number")
    rows = docs.select(
        F.struct(*keep_cols).alias("row"), row_id, text_bytes().alias("text")
    )
    schema = StructType.fromDDL(_STREAM_SCHEMA).add(
        "row", ArrayType(rows.schema["row"].dataType)
    )
    packed = rows.mapInArrow(
        partial(_pack_stream_rows, fold=fold, frequent=counters.frequent), schema
    )
    packed = pin(packed.withColumn("stream", F.monotonically_increasing_id()))

    rare_grams = packed.select(
        F.col("stream").alias("asker"), F.explode("rare").alias("gram")
    )
    predictions = _predict(
        counters.table.visit(pin(rare_grams.select("gram").distinct())), mixer
    )
    rare_predictions = salted_join(rare_grams, predictions, ["gram"], "asker")
    cogrouped = (
        packed.select("stream", "data", "steps")
        .groupBy("stream")
        .cogroup(rare_predictions.groupBy("asker"))
    )
    frequent = counters.frequent
    stream_scores = cogrouped.applyInArrow(
        lambda left, right: _score_stream(left, right, frequent),
        "stream bigint, bits array<double>",
    )

    segment_scores = packed.join(stream_scores, "stream").select(
        F.inline(F.arrays_zip("number", "row", "n_bytes", "bits"))
    )
    doc_scores = segment_scores.groupBy("number", "n_bytes").agg(
        F.first("row").alias("row"), F.sum("bits").alias("bits")
    )
    return doc_scores.select("row.*", "n_bytes", "bits")


@dataclass(frozen=True)
class _Predictions:
    """N-grams in ascending order, each with the log odds of its eight predicted bits."""

    grams: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Predictions:
        table = table.sort_by("gram")
        margins = from_binary_array(table["margins"], np.float32).reshape(-1, 8)
        return cls(table["gram"].to_numpy(), margins)

    def holds(self, grams: np.ndarray) -> np.ndarray:
        return self.grams.searchsorted(grams) < self.grams.searchsorted(grams, "right")

    def fill_in(self, grams: np.ndarray, margins: np.ndarray) -> None:
        is_present = self.holds(grams)
        margins[is_present] = self.margins[self.grams.searchsorted(grams[is_present])]


def _predict(grams: DataFrame, mixer: Mixer) -> DataFrame:
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = mixer.margins(unpack_seen(batch), batch["gram"].to_numpy())
            yield pa.record_batch(
                {"gram": batch["gram"], "margins": to_binary_array(margins)}
            )

    return grams.select("gram", "seen").mapInArrow(
        predict, "gram bigint, margins binary"
    )


def _pack_stream_rows(
    batches: Iterable[pa.RecordBatch], fold: bool, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit one row per stream, with its rare n-grams and a list entry for each text segment."""
    frequent_predictions = _Predictions(**frequent.value)
    for batch in split_batches_by_size(batches):
        texts = list(preprocess_texts(batch["text"], fold))
        n_bytes = np.array([len(text) + 1 for text in texts])
        for stream in pack_streams(texts):
            grams, _ = value_counts(stream.text_grams())
            list_values = {
                "steps": stream.steps,
                "rare": grams[~frequent_predictions.holds(grams)],
                "number": batch["number"].take(stream.rows),
                "n_bytes": n_bytes[stream.rows],
                "row": batch["row"].take(stream.rows),
            }
            columns = {
                name: to_list_array(values, [len(values)])
                for name, values in list_values.items()
            }
            yield pa.record_batch({"data": [stream.data()], **columns})


def _score_stream(
    stream_row: pa.Table, rare_predictions: pa.Table, frequent: Broadcast
) -> pa.Table:
    steps = stream_row["steps"][0].values.to_numpy()
    stream = Stream.of(stream_row["data"][0].as_py(), steps, np.arange(len(steps)))
    grams, inverse = np.unique(stream.grams, return_inverse=True)
    margins = np.full((len(grams), 8), CERTAIN, np.float32)
    for predictions in (
        _Predictions(**frequent.value),
        _Predictions.of(rare_predictions),
    ):
        predictions.fill_in(grams, margins)
    return pa.table(
        {
            "stream": stream_row["stream"],
            "bits": [stream_bits(stream, margins[inverse])],
        }
    )

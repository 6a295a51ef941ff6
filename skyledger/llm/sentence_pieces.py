"""Shuffle-free SentencePiece encoding and decoding using the tokenizers library."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    to_list_array,
    byte_lengths,
    list_lengths,
    offsets,
    segment_sums,
    slice_by_size,
)
from skyledger.llm.corpus import map_texts, text_string
from skyledger.llm.piece_model import CONTROL, WORD_BOUNDARY_MARKER, PieceModel
from skyledger.llm.tokenizing import (
    assemble_token_ids,
    make_batch_encoder,
    encode_texts,
    dictionary_encode_words,
    set_tokenizer_threads,
)

_IDS_PER_CALL = 2**16

# Appending this to a model file disables its character map, leading space and space collapsing.
_NO_NORMALISING = bytes.fromhex("1a06 1200 1800 2000")


def encode(
    docs: DataFrame,
    model_path: str,
    *,
    verify: bool = False,
    threads: int | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text and return the `keep` columns, `ids` and `n_tokens`.

    Null text produces no ids. No BOS or EOS id is added, and "<s>" is treated as literal text.
    Each task uses `threads` threads, by default one per task core with a minimum of two.

    `verify` adds two checks per document and makes encoding several times more expensive:

    - `parity`: the normalised text and each word's ids match the sentencepiece library's output.
    - `round_trip`: the ids decode to the original text. This is false if the model's normaliser
      changes the text, or if it contains the word boundary marker U+2581, which decodes as a space.
    """
    codec = _Codec(docs.sparkSession, model_path, threads)
    output_schema = (
        "ids array<int>, n_tokens bigint"
        + ", parity boolean, round_trip boolean" * verify
    )
    return map_texts(
        docs, text_string(), partial(codec.encode, verify=verify), output_schema, keep
    )


def decode(
    df: DataFrame,
    model_path: str,
    *,
    threads: int | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's `ids` and return the `keep` columns and `text`.

    A null list decodes to an empty string. Null and control ids are skipped, invalid UTF-8 bytes
    become U+FFFD, and an out-of-vocabulary id fails the job.
    """
    codec = _Codec(df.sparkSession, model_path, threads)
    return map_texts(df, F.col("ids").alias("_ids"), codec.decode, "text string", keep)


class _Codec:
    """Broadcasts a model to the executors and lazily builds a tokenizer in each task."""

    def __init__(self, spark: SparkSession, model_path: str, threads: int | None):
        model_bytes = Path(model_path).read_bytes()
        self._data = spark.sparkContext.broadcast(model_bytes)
        self._parts = spark.sparkContext.broadcast(vars(PieceModel.parse(model_bytes)))
        self._threads = threads or max(int(spark.conf.get("spark.task.cpus", "1")), 2)

    def encode(self, texts: pa.Array, verify: bool) -> Iterator[dict]:
        words, word_indices, n_words = dictionary_encode_words(texts, self._words)
        ids_by_word = encode_texts(words, make_batch_encoder(self._tokenizer))
        if verify:
            n_mismatches = segment_sums(
                self._differs(words, ids_by_word)[word_indices], n_words, np.int32
            )
        offset = 0
        for ids in assemble_token_ids(ids_by_word, word_indices, n_words):
            chunk = slice(offset, offset + len(ids))
            offset = offset + len(ids)
            result = {"ids": ids, "n_tokens": list_lengths(ids).astype(np.int64)}
            if verify:
                result["parity"] = (n_mismatches[chunk] == 0) & self._normalises_alike(
                    texts[chunk]
                )
                result["round_trip"] = pc.equal(self._texts(ids), texts[chunk])
            yield result

    def decode(self, id_lists: pa.ListArray) -> Iterator[dict]:
        yield {"text": self._texts(id_lists)}

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        if not self._model.adds_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise texts and split them before each run of spaces, if the model allows it."""
        texts = self._normalised(texts)
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        text_offsets = offsets(byte_lengths(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            byte_values = np.frombuffer(data, np.uint8)
            after_space = (byte_values[:-1] == ord(" ")) | (
                byte_values[:-1] == WORD_BOUNDARY_MARKER.encode()[-1]
            )
            is_boundary[1:-1] = (byte_values[1:] == ord(" ")) & ~after_space
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return to_list_array(
            words, np.diff(np.searchsorted(word_offsets, text_offsets))
        )

    def _texts(self, id_lists: pa.ListArray) -> pa.Array:
        texts = []
        for chunk in slice_by_size(list_lengths(id_lists), _IDS_PER_CALL):
            raw_ids = id_lists[chunk].flatten()
            ids = raw_ids.fill_null(0).to_numpy()
            if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_text):
                raise ValueError(
                    f"The model's ids lie between 0 and {len(self._is_text) - 1}"
                )
            text_mask = self._is_text[ids] & np.asarray(raw_ids.is_valid())
            row_offsets = offsets(
                segment_sums(text_mask, list_lengths(id_lists[chunk]))
            )
            sequences = [
                row_ids.tolist()
                for row_ids in np.split(ids[text_mask], row_offsets[1:-1])
            ]
            texts += self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        prefix = WORD_BOUNDARY_MARKER * (
            self._model.adds_prefix or self._model.collapses_spaces
        )
        return pa.array(
            [
                text.removeprefix(prefix).replace(WORD_BOUNDARY_MARKER, " ")
                for text in texts
            ]
        )

    def _differs(self, words: pa.Array, ids: pa.ListArray) -> np.ndarray:
        """Return a mask of normalised words whose ids differ from the sentencepiece library's."""
        reference = SentencePieceProcessor(
            model_proto=self._data.value + _NO_NORMALISING
        )
        expected = encode_texts(words, partial(reference.encode, num_threads=1))
        if expected.equals(ids):
            return np.zeros(len(words), bool)
        return np.array(
            [
                expected_ids != actual_ids
                for expected_ids, actual_ids in zip(expected, ids)
            ]
        )

    def _normalises_alike(self, texts: pa.Array) -> np.ndarray:
        expected = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.string()
        )
        actual = pc.replace_substring(
            self._normalised(texts), " ", WORD_BOUNDARY_MARKER
        )
        return np.asarray(pc.equal(actual, expected))

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(**self._parts.value)

    @cached_property
    def _splits_at_words(self) -> bool:
        return self._model.splits_at_words

    @cached_property
    def _is_text(self) -> np.ndarray:
        return np.array(self._model.kinds) != CONTROL

    @cached_property
    def _normalizer(self):
        return self._model.normalizer()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        set_tokenizer_threads(self._threads)
        return self._model.tokenizer()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._data.value)

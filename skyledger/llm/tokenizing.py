"""Tokenization with the tokenizers library, encoding each distinct word in a batch only once.

The library processes about 1 MB per second per core. Most words in a batch are duplicates, so when
no token spans a word boundary, a per-word lookup is several times faster and gives the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.arrays import (
    to_list_array,
    byte_lengths,
    list_lengths,
    offsets,
    segment_sums,
    slice_by_size,
)

_BYTES_PER_CALL = 2**15
_WORDS_PER_PART = 2**18

# A plain word is Latin-1 letters, optionally followed by punctuation that cannot start a
# contraction or special token.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
_PROBE_TEXTS = [
    "  Two  Words,\tTWO words.\n\nIt's 1,024 Été!! (the U.S.) a.b ",
    "x",
    " ",
]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class JsonEncoder:
    """Encodes texts as token ids using a tokenizer file, without special tokens or truncation.

    The file is read on the driver and broadcast to the executors. Set `by_word` for a BPE
    tokenizer that uses an end-of-word suffix, drops whitespace, ignores case and splits letters
    from punctuation. A tokenizer that fails the compatibility check raises a ValueError.
    """

    def __init__(self, spark: SparkSession, path: str, *, by_word: bool = False):
        definition = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._by_word = by_word
        if by_word and not _WordEncoder.suits(_load_tokenizer(definition)):
            raise ValueError(f"{path} cannot be applied word by word")

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        if self._by_word:
            return _WordEncoder(self._tokenizer).encode(texts)
        chunks = slice_by_size(byte_lengths(texts), 2**20)
        return (
            encode_texts(texts[chunk], make_batch_encoder(self._tokenizer))
            for chunk in chunks
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        set_tokenizer_threads(1)
        return _load_tokenizer(self._definition.value)


def set_tokenizer_threads(n_threads: int) -> None:
    """Limit tokenizer parallelism so that each task does not start one thread per host core."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    if n_threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(n_threads)


def make_batch_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Return a function that encodes a batch of texts as token ids."""
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def encode_texts(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Return each text's token ids, encoding in small chunks to limit live Python objects."""
    encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
    for chunk in slice_by_size(byte_lengths(texts), _BYTES_PER_CALL):
        id_lists = encode(texts[chunk].to_numpy(zero_copy_only=False).tolist())
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        encoded_chunks.append(
            to_list_array(ids, np.fromiter(map(len, id_lists), np.int64))
        )
    return pa.concat_arrays(encoded_chunks)


def assemble_token_ids(
    ids_by_word: pa.ListArray, word_indices: np.ndarray, n_words: np.ndarray
) -> Iterator[pa.ListArray]:
    """Yield each text's token ids in consecutive chunks by looking up its word indices."""
    text_offsets = offsets(n_words)
    for chunk in slice_by_size(n_words, _WORDS_PER_PART):
        id_lists = ids_by_word.take(
            word_indices[text_offsets[chunk.start] : text_offsets[chunk.stop]]
        )
        yield to_list_array(
            id_lists.flatten(), segment_sums(list_lengths(id_lists), n_words[chunk])
        )


def dictionary_encode_words(
    texts: pa.Array, split: Callable[[pa.Array], pa.ListArray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index, and word counts per text."""
    encoded_chunks, n_words = [], []
    for chunk in slice_by_size(byte_lengths(texts), 2**21):
        words = split(texts[chunk])
        encoded_chunks.append(words.flatten().dictionary_encode())
        n_words.append(list_lengths(words))
    encoded_chunks = pa.chunked_array(encoded_chunks).unify_dictionaries().chunks
    word_indices = np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded_chunks]
    )
    return encoded_chunks[0].dictionary, word_indices, np.concatenate(n_words)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordEncoder:
    """Encodes each distinct word once and assembles the texts' token ids from the results.

    "Rain", "rain" and "rain," share one encoded stem. Stems contain only plain letters, so they
    also bypass the normaliser and pre-tokenizer, whose output is precomputed for each letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenizer = tokenizer.pre_tokenizer
        self._spelling = {
            ord(c): pre_tokenizer.pre_tokenize_str(normalize(c))[0][0] for c in _LETTERS
        }
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
            return False
        probe_texts = pa.array(_PROBE_TEXTS)
        expected = encode_texts(probe_texts, make_batch_encoder(tokenizer))
        return next(cls(tokenizer).encode(probe_texts)).equals(expected)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        words, word_indices, n_words = dictionary_encode_words(
            texts, pc.ascii_split_whitespace
        )
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), None
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        stems = stems.dictionary_encode()
        remainders = remainders.dictionary_encode()
        remainder_ids = encode_texts(
            remainders.dictionary, make_batch_encoder(self._tokenizer)
        )
        ids = pa.concat_arrays([remainder_ids, *self._encode_stems(stems.dictionary)])
        indices = pa.concat_arrays(
            [pc.add(stems.indices, np.int32(len(remainder_ids))), remainders.indices]
        )
        paired_ids = ids.take(
            indices.take(np.arange(len(indices)).reshape(2, -1).T.ravel())
        )
        ids_by_word = to_list_array(
            paired_ids.flatten(), list_lengths(paired_ids).reshape(-1, 2).sum(axis=1)
        )
        return assemble_token_ids(ids_by_word, word_indices, n_words)

    def _encode_stems(self, stems: pa.Array) -> Iterator[pa.ListArray]:
        encode = make_batch_encoder(self._model_only)
        for chunk in slice_by_size(byte_lengths(stems), _BYTES_PER_CALL // 8):
            line = " ".join(stems[chunk].to_numpy(zero_copy_only=False)).translate(
                self._spelling
            )
            ids = np.array(encode([line])[0], np.int32)
            yield to_list_array(
                ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            )

"""A unigram model with add-one smoothing, used as the baseline for language model scores.

Texts are split on ASCII whitespace with A-Z lowercased, and one end-of-text token is appended.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_list_array, byte_lengths, list_lengths, segment_sums
from skyledger.llm.corpus import split_batches_by_size, map_texts, text_string
from skyledger.llm.tokenizing import dictionary_encode_words
from skyledger.operators.joins import salted_join
from skyledger.sources.workspace import pin, stage_as_parquet

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct token (`word`) in the documents with its `count`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, word_indices, _ = dictionary_encode_words(batch[0], _words)
            counts = np.append(
                np.bincount(word_indices, minlength=len(words)), len(batch)
            )
            table = pa.table(
                {"word": pa.chunked_array([words, [END]]), "count": counts}
            )
            yield from table.to_batches(2**16)

    partial_counts = docs.select(text_string()).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return stage_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def compute_unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    *,
    keep: Sequence[str] = ("doc_id",),
    frequent_bytes: int = 2**24,
) -> DataFrame:
    """Return the `keep` columns plus `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    The score is the sum of log10((c + 1) / (N + V + 1)) over a text's tokens, where c is the
    token's frequency in `counts`, N the total token count and V the vocabulary size. A null text
    has only the end-of-text token.

    The most frequent words are broadcast, up to `frequent_bytes`, and only the rest are joined.
    This keeps hot keys out of the join. The limit does not affect the results.
    """
    bucket = F.floor(F.log2("count"))
    size_bytes = F.sum(F.octet_length("word") + 12).alias("size")
    bucket_stats = (
        counts.groupBy(bucket.alias("rung"))
        .agg(size_bytes, F.sum("count"), F.count("*"))
        .collect()
    )
    n_tokens, vocab_size = (sum(row[field] for row in bucket_stats) for field in (2, 3))
    min_bucket = next(
        cutoff
        for cutoff in range(65)
        if sum(r.size for r in bucket_stats if r.rung >= cutoff) <= frequent_bytes
    )
    is_frequent = (bucket >= min_bucket) | (F.col("word") == END)
    frequent = docs.sparkSession.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow()
    )

    score_schema = (
        "n_tokens bigint, n_known bigint, base_score double, rare_words array<string>"
    )
    passthrough_cols = [name for name in keep if name.lower() != "train_tokens"]
    scored = map_texts(
        docs,
        text_string(),
        partial(_score_texts, frequent=frequent),
        score_schema,
        passthrough_cols,
    )
    scored = (
        _add_rare_word_scores(scored, counts.filter(~is_frequent))
        if min_bucket
        else scored
    )
    log_denominator = F.col("n_tokens") * math.log10(n_tokens + vocab_size + 1)
    return scored.select(
        *scored.drop("base_score", "rare_words").columns,
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") - log_denominator).alias("base_score"),
    )


def _add_rare_word_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    row = F.struct(*scored.drop("rare_words").columns).alias("row")
    indexed = pin(
        scored.select(
            row, "rare_words", F.monotonically_increasing_id().alias("number")
        )
    )
    tokens = indexed.select("number", F.explode("rare_words").alias("word"))
    rare_scores = salted_join(tokens, counts, ["word"], "number").groupBy("number")
    rare_scores = rare_scores.agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("gain")
    )
    row = F.col("row").withField(
        "n_known", F.col("row.n_known") + F.zeroifnull("known")
    )
    row = row.withField("base_score", F.col("row.base_score") + F.zeroifnull("gain"))
    return (
        indexed.join(rare_scores, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _words(texts: pa.Array) -> pa.ListArray:
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = byte_lengths(parts.flatten()) > 0
    return to_list_array(
        parts.flatten().filter(is_word), segment_sums(is_word, list_lengths(parts))
    )


def _score_texts(texts: pa.Array, frequent: Broadcast) -> Iterator[dict]:
    words, word_indices, n_words = dictionary_encode_words(texts, _words)
    lookup_indices = pc.index_in(
        pa.chunked_array([words, [END]]), frequent.value["word"].combine_chunks()
    )
    counts = frequent.value["count"].take(lookup_indices).fill_null(0).to_numpy()
    is_rare = (counts == 0)[word_indices]
    log_counts = np.log10(counts + 1)
    n_rare = segment_sums(is_rare, n_words, np.int32)
    yield {
        "n_tokens": n_words + np.int64(1),
        "n_known": n_words - n_rare + np.sign(counts[-1]),
        "base_score": segment_sums(log_counts[word_indices], n_words, np.float64)
        + log_counts[-1],
        "rare_words": to_list_array(words.take(word_indices[is_rare]), n_rare),
    }

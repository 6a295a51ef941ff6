"""Join lookup tables to documents, shuffling only the documents that may match.

A lookup table has one row per `key`. A size-bounded Bloom filter over those keys selects the
candidate rows to shuffle. If there are far more keys than bits, the filter saturates and passes
every row, so the join degrades to a regular join with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is broadcast as at most this many rows of two integers.
_FILTER_WORDS = 2**20


def document_key() -> Column:
    """Build a join key from the id and text hash, to distinguish rows with duplicate or null ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("key")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the `key` and `text` of each document."""
    return docs.select(document_key(), "text")


def left_join_by_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return each document as a `row` struct with its lookup columns, which are null if unmatched."""
    flagged = _flag_candidate_matches(docs, lookup_df)
    joined = flagged.filter("suspect").join(lookup_df, "key", "left")
    non_candidates = flagged.filter(~F.col("suspect"))
    return joined.unionByName(non_candidates, allowMissingColumns=True).drop(
        "key", "suspect"
    )


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `keys`."""
    flagged = _flag_candidate_matches(docs, keys)
    false_positives = flagged.filter("suspect").join(keys, "key", "left_anti")
    return false_positives.unionByName(flagged.filter(~F.col("suspect"))).select(
        "row.*"
    )


def join_one_document_per_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Deduplicate documents by key and inner join them to `lookup_df` as a `row` struct."""
    candidates = (
        _flag_candidate_matches(docs, lookup_df)
        .filter("suspect")
        .dropDuplicates(["key"])
    )
    return candidates.join(lookup_df, "key").drop("suspect")


def _flag_candidate_matches(docs: DataFrame, keys: DataFrame) -> DataFrame:
    key_hash = F.xxhash64("key")
    slot = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("word"))
    return (
        docs.select(F.struct("*").alias("row"), document_key())
        .join(F.broadcast(bloom_filter), slot == F.col("slot"), "left")
        .select(
            "row",
            "key",
            F.col("word").bitwiseAND(mask).eqNullSafe(mask).alias("suspect"),
        )
    )

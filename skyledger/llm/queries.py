"""Queries that run each corpus operator with production settings on a data directory's full tables.

Models are trained on all document folds but one, which is flagged as `held_out` in the results.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import lookup, sentence_pieces
from skyledger.llm.corpus import in_fold, read, read_documents
from skyledger.llm.fingerprints import fingerprint
from skyledger.llm.language_id import identify_languages, train_language_id
from skyledger.llm.language_model import score_texts, train_language_model
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.mixing import plan_mix, word_count
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.neighbours import nearest_neighbours
from skyledger.llm.quality import score_quality
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import JsonEncoder, get_tokenizer_path
from skyledger.llm.word_counts import count_words, compute_unigram_scores
from skyledger.sources.workspace import resolve_output_folder, pin

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive fingerprint for each document."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity (>= 0.85) and pick one per cluster."""
    return near_duplicate_groups(read_documents(spark, data_dir), threshold=0.85)


def token_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all token ids to Huffman-coded files, then read back and summarise each document."""
    output_dir = resolve_output_folder(spark, output, "token-files")
    encoder = JsonEncoder(spark, get_tokenizer_path(WORD_TOKENIZER), by_word=True)
    write_token_files(
        read_documents(spark, data_dir), output_dir, encoder=encoder, end_id=END_ID
    )
    decoded = read_token_files(spark, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", _crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    return nearest_neighbours(
        read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document; return line counts and a text hash."""
    deduplicated = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's number of copies in a data mix of 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    sizes = pin(docs.select("doc_id", "source", word_count().alias("words")))
    plan = plan_mix(sizes, **MIX_OPTIONS, size=F.col("words"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a SentencePiece model, and run parity and round-trip checks."""
    docs = read_documents(spark, data_dir)
    return sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL), verify=True)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    docs = docs.select(lookup.document_key(), in_fold(7, 2).alias("held_out"), "text")
    train_docs = docs.filter(~F.col("held_out"))
    baseline_scores = pin(
        compute_unigram_scores(docs, count_words(train_docs), keep=["key", "held_out"])
    )
    model_scores = score_texts(
        docs, train_language_model(train_docs), ["key"]
    ).dropDuplicates(["key"])
    count_cols = "n_tokens", "n_known", "train_tokens"
    score_cols = "base_score", "score", "bits_per_byte"
    return baseline_scores.join(model_scores, "key").select(
        "key.doc_id", "held_out", *count_cols, *score_cols
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, and flag low-confidence predictions."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = train_language_id(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranking model on the quality labels, then score and classify each document."""
    labels = read(spark, data_dir, "labels").filter(~in_fold(5, 0))
    scored = score_quality(read_documents(spark, data_dir), labels=labels)
    predicted = F.col("passes").cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", predicted, "strength"
    )


def _crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of each id list, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            "int64",
        )

    return checksum(ids_col)

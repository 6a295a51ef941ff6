"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the document schema. `sf_dir` is the data directory, which contains the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import sentence_pieces
from skyledger.llm.corpus import read, spread
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import MIX_OPTIONS, PIECE_MODEL
from skyledger.llm.tokenizing import get_tokenizer_path
from skyledger.sources.workspace import stage_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranking model trained on the quality labels."""
    return drop_low_quality(spread(docs), labels=read(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first; drop documents left empty."""
    return drop_repeated_lines(spread(docs), with_counts=False, keep_emptied=False)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(spread(docs), threshold=0.8, shingle_words=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight."""
    return mix_sources(spread(docs), **MIX_OPTIONS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document of the mixed corpus as SentencePiece token IDs."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    return sentence_pieces.encode(spread(docs), model_path, keep=["doc_id", "source"])


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, staging each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs

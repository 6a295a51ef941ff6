"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null and empty texts, whitespace variants, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (None, "a text that has no id at all"),
    (None, None),
    (-2, "One row that is there twice"),
    (-2, "One row that is there twice"),
    (-2, "and another text under its id"),
    (-1, "ÉCOLE İß no break\x85\x1c \x00 é J̌ 雨天 🌧️ <s> <|endoftext|>. <0x41>"),
    (2**62, "x" * 70_000),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row id lot size group count copies target score lines dropped suspect slot word bin "
    "stratum start expected n_lines kept col pos ids signals"
).split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) plus any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_cols), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]]
    )


def generate_vocabulary(
    alphabet: str = "aeioubdgklmnprst", size: int = 3000
) -> list[str]:
    """Generate random words from `alphabet`, which also serves as the seed."""
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(size)]


WORDS = generate_vocabulary()


def generate_text(
    rng: random.Random, n_words: int, vocabulary: list[str] = WORDS
) -> str:
    """Generate random sentences with a Zipf-like word frequency distribution."""
    words = [
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(40):x}"
    return " ".join(words)


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 tokens on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()

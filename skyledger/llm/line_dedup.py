"""Deduplicate lines across documents, such as menus, notices and licence boilerplate.

Lines are counted by their 128-bit hashes, and repeated hashes are partitioned into shards. In each
shard, a minimal perfect hash indexes three arrays: fingerprints that reject unindexed lines,
document counts, and the id of the document that retains each line. This takes 17.4 bytes per line.
Documents probe this index, so individual lines are never shuffled or joined as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger import settings
from skyledger.llm import lookup
from skyledger.llm.arrays import to_list_array, groups, list_lengths, segment_sums
from skyledger.llm.blocks import apply_to_block_pairs
from skyledger.llm.corpus import map_texts, text_bytes
from skyledger.llm.perfect_hash import PerfectHash
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.sources.workspace import pin

# Document counts are stored in one byte and saturate at this value.
MAX_COUNT = 255

_LINES_SCHEMA = "lines array<struct<number: int, high: bigint, low: bigint>>"
_SHARD_SCHEMA = (
    "group bigint, words binary, levels array<bigint>, fingerprints binary, counts binary, "
    "owners binary"
)
_BYTES_PER_LINE = 18


@dataclass(frozen=True)
class LineIndex:
    """An index of lines that occur in multiple documents, with one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 10,
    min_documents: int = 2,
    with_counts: bool = True,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove duplicate lines from `text`. `with_counts` adds `n_lines` and `n_dropped`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least `min_chars` code points that occurs in `min_documents` or more documents is
    retained only in the one with the smallest id, which keeps all its occurrences.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id count as
    one document, as do all rows with a null id, which sorts last. Documents left blank by
    deduplication are dropped unless `keep_emptied` is set. If an integer `n_chars` column exists,
    it is updated to the new length in code points for rows that had lines removed.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {MAX_COUNT}")
    kernel = partial(_hash_texts, min_chars=min_chars)
    hashed = map_texts(
        lookup.select_key_and_text(docs), text_bytes(), kernel, _LINES_SCHEMA, ["key"]
    )
    hashed = pin(hashed.withColumn("lot", F.monotonically_increasing_id()))
    lines = hashed.select("key", "lot", F.inline("lines"))
    index = build_line_index(lines)
    if index.n_lines * _BYTES_PER_LINE <= settings.get_broadcast_threshold(
        docs.sparkSession
    ):
        duplicate_line_numbers = _probe_broadcast_index(index, min_chars, min_documents)
        marked_docs = docs.select(
            F.struct("*").alias("row"), duplicate_line_numbers.alias("dropped")
        )
    else:
        marked_docs = lookup.left_join_by_key(
            docs, _probe_sharded_index(lines, index, min_documents)
        )
    return _remove_marked_lines(marked_docs, with_counts, keep_emptied)


def build_line_index(lines: DataFrame) -> LineIndex:
    """Index the hashes (`high`, `low`) of lines that occur under more than one `key.doc_id`."""
    line_doc_pairs = lines.select("high", "low", "key.doc_id").distinct()
    repeated = pin(
        line_doc_pairs.groupBy("high", "low")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("owner"))
        .filter(F.col("count") > 1)
    )
    spark = lines.sparkSession
    n_lines = repeated.count()
    # Use several shards per task to balance the probes, which far outnumber the indexed lines.
    n_shards = max(
        4 * settings.get_shuffle_partitions(spark),
        n_lines // settings.get_rows_per_task(spark),
    )
    shards = repeated.withColumn("group", _line_shard_id(n_shards)).groupBy("group")
    return LineIndex(
        pin(shards.applyInArrow(_build_shard, _SHARD_SCHEMA)), n_shards, n_lines
    )


def _line_shard_id(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))


def _probe_broadcast_index(
    index: LineIndex, min_chars: int, min_documents: int
) -> Column:
    """Return each row's duplicate line numbers, using an index small enough to broadcast."""
    shards_by_id = {
        shard["group"]: shard for shard in index.shards.toArrow().to_pylist()
    }
    shards_bc = index.shards.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards

    @F.arrow_udf("array<int>")
    def find_duplicate_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        hashed = _hash_lines(texts, min_chars)
        lines = hashed.flatten()
        line_doc_ids = doc_ids.take(pc.list_parent_indices(hashed))
        drop_mask = np.zeros(len(lines), bool)
        for shard_id, indices in groups(
            lines.field("high").to_numpy() % n_shards
        ).items():
            if shard := shards_bc.value.get(shard_id):
                drop_mask[indices] = _is_duplicate_line(
                    shard,
                    lines.take(indices),
                    line_doc_ids.take(indices),
                    min_documents,
                )
        return to_list_array(
            lines.field("number").filter(drop_mask),
            segment_sums(drop_mask, list_lengths(hashed)),
        )

    return find_duplicate_lines("doc_id", text_bytes())


def _probe_sharded_index(
    lines: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return (key, dropped) for an index of any size. Hot shards are replicated to handle skew."""

    def probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        if len(probes) and len(shards):
            probe_lines = probes["line"].combine_chunks()
            doc_ids = pc.struct_field(probes["key"], 0)
            drop_mask = _is_duplicate_line(
                shards.to_pylist()[0], probe_lines, doc_ids, min_documents
            )
        matches = probes.filter(drop_mask)
        return pa.table(
            {
                "key": matches["key"],
                "number": pc.struct_field(matches["line"], "number"),
            }
        )

    line = F.struct("number", "high", "low").alias("line")
    probes = lines.select(
        _line_shard_id(index.n_shards).alias("group"), "lot", "key", line
    )
    duplicates = apply_to_block_pairs(
        probes,
        index.shards.withColumn("lot", F.col("group")),
        probe_shard,
        lines.select("key", "number").schema,
        settings.get_rows_per_task(lines.sparkSession),
    )
    return pin(duplicates.groupBy("key").agg(F.collect_set("number").alias("dropped")))


def _remove_marked_lines(
    marked_docs: DataFrame, with_counts: bool, keep_emptied: bool
) -> DataFrame:
    """Remove the lines listed in `dropped` from `row.text` and flatten the `row` struct."""
    split_docs = marked_docs.withColumn("lines", F.split("row.text", "\n"))
    n_lines = F.greatest(F.array_size("lines"), F.lit(1))
    n_dropped = F.zeroifnull(F.array_size("dropped"))
    retained_indices = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(n_dropped > 0, cleaned_text).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    row_schema = marked_docs.schema["row"].dataType
    if "n_chars" in row_schema.names and isinstance(
        row_schema["n_chars"].dataType, IntegralType
    ):
        n_chars = F.when(
            n_dropped > 0, F.length(cleaned_text).cast(row_schema["n_chars"].dataType)
        )
        row = row.withField("n_chars", n_chars.otherwise(F.col("row.n_chars")))
    if with_counts:
        row = row.withField("n_lines", n_lines.cast("bigint"))
        row = row.withField("n_dropped", n_dropped.cast("bigint"))
    if keep_emptied:
        return split_docs.select(row.alias("row")).select("row.*")
    should_keep = (n_dropped == 0) | F.col("cut.text").rlike(r"\S")
    return (
        with_column_no_pushdown(split_docs, "cut", row)
        .filter(should_keep)
        .select("cut.*")
    )


def _hash_texts(texts: pa.Array, min_chars: int) -> Iterator[dict]:
    yield {"lines": _hash_lines(texts, min_chars)}


def _hash_lines(texts: Iterable[pa.Scalar], min_chars: int) -> pa.ListArray:
    """Return each text's line numbers and hashes, skipping lines shorter than `min_chars`."""
    line_numbers = []
    hashes = bytearray()
    line_counts = []
    for text in texts:
        start_offset = len(line_numbers)
        for line_number, line in enumerate(
            map(bytes.strip, text.as_py().lower().split(b"\n"))
        ):
            # A code point takes at most four bytes, so only short lines need decoding.
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                line_numbers.append(line_number)
                hashes += xxhash.xxh3_128_digest(line)
        line_counts.append(len(line_numbers) - start_offset)
    fields = [
        np.array(line_numbers, np.int32),
        *np.frombuffer(hashes, "<i8").reshape(-1, 2).T,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["number", "high", "low"]), line_counts
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[half].to_numpy().view(np.uint64) for half in ("high", "low"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    shard = {
        "group": lines["group"][0].as_py(),
        "words": perfect_hash.words.tobytes(),
        "levels": perfect_hash.levels,
        "fingerprints": low[slot_order].tobytes(),
        "counts": lines["count"]
        .to_numpy()
        .clip(max=MAX_COUNT)
        .astype("u1")[slot_order]
        .tobytes(),
        "owners": lines["owner"].to_numpy().astype("<i8")[slot_order].tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _is_duplicate_line(
    shard: dict, lines: pa.StructArray, doc_ids: pa.Array, min_documents: int
) -> np.ndarray:
    """Flag lines that are in the shard, meet `min_documents` and are owned by another document."""
    high, low = (
        lines.field(half).to_numpy().view(np.uint64) for half in ("high", "low")
    )
    slots = PerfectHash(np.frombuffer(shard["words"], "<u8"), shard["levels"]).slots(
        high, low
    )
    is_indexed = (slots >= 0) & (
        np.frombuffer(shard["fingerprints"], "<u8")[slots] == low
    )
    is_frequent = np.frombuffer(shard["counts"], "u1")[slots] >= min_documents
    has_other_owner = pc.not_equal(
        doc_ids, np.frombuffer(shard["owners"], "<i8")[slots]
    ).fill_null(True)
    return is_indexed & is_frequent & np.asarray(has_other_owner)

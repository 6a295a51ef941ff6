"""Reads and writes a corpus's token ids as Huffman-coded files, sorted by ascending `doc_id`.

A token directory holds three Parquet tables, so Spark can commit it safely on any file system:

- `codebook`: each distinct token id, with its count and code length.
- `frames`: groups of consecutive whole documents, each encoded as one bitstream with checkpoints
  (see `huffman`). Each file is a shard, and the file names sort in corpus order.
- `shards`: each shard's global token offset. It is written last and serves as a completion marker.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import settings
from skyledger.llm.arrays import to_list_array, list_lengths, offsets, slice_by_size
from skyledger.llm.corpus import split_batches_by_size, text_string
from skyledger.llm.huffman import HuffmanCode, code_lengths
from skyledger.sources import files
from skyledger.sources.workspace import staged

# Takes a batch of texts and yields their token id lists in one or more consecutive chunks.
Encoder = Callable[[pa.Array], Iterable[pa.ListArray]]

# Limits the size of the id-indexed lookup tables that every task holds in memory.
MAX_ID = 2**22 - 1

_PACKED_SCHEMA = "doc_id bigint, n_tokens bigint, packed binary"
_FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(pa.int64()),
        "stream": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    encoder: Encoder | None = None,
    end_id: int | None = None,
    max_bits: int = 18,
    frame_ids: int = 2**18,
    shard_ids: int = 2**27,
) -> None:
    """Write each row's `ids`, or its `text` tokenized by `encoder`, to a new token directory.

    `end_id` is appended to every document. Null texts and lists are treated as empty; an id that
    is null or outside 0 to `MAX_ID` fails the job. Rows with a null `doc_id` sort first. Rows with
    a duplicate `doc_id` are all written, ordered by a hash of their token ids.

    Shards hold at most `shard_ids` ids on average, so the number of shards and tasks scales with
    the corpus while their size stays bounded.
    """
    source = docs.select(
        F.col("doc_id").cast("bigint"), text_string() if encoder else "ids"
    )
    packed = source.mapInArrow(
        partial(_pack_token_ids, encoder=encoder, end_id=end_id), _PACKED_SCHEMA
    )
    with staged(
        packed.withColumn("row", F.monotonically_increasing_id()), "token-ids"
    ) as staged_df:
        _write_encoded(staged_df, path, max_bits, frame_ids, shard_ids)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    shards = spark.read.parquet(files.join(path, "shards")).select("shard", "start")
    codebook = spark.read.parquet(files.join(path, "codebook")).toArrow()
    code = HuffmanCode(codebook["id"].to_numpy(), codebook["length"].to_numpy())
    kernel = partial(_decode_frames, code=code, starts=dict(shards.collect()))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids array<int>"
    return _read_frames(spark, path).mapInArrow(kernel, schema)


def _write_encoded(
    packed: DataFrame, path: str, max_bits: int, frame_ids: int, shard_ids: int
) -> None:
    spark = packed.sparkSession
    counts = packed.select("n_tokens", "packed").mapInArrow(
        _count_ids, "id int, count bigint"
    )
    codebook = (
        counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow().sort_by("id")
    )
    code = HuffmanCode(
        codebook["id"].to_numpy(), code_lengths(codebook["count"].to_numpy(), max_bits)
    )

    sort_keys = "doc_id", F.xxhash64("packed"), "row"
    min_shards = math.ceil(codebook["count"].to_numpy().sum() / shard_ids)
    shards = packed.repartitionByRange(
        max(min_shards, settings.get_shuffle_partitions(spark)), *sort_keys
    )
    shards = shards.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    kernel = partial(_encode_frames, code=code, frame_ids=frame_ids)
    frames = shards.mapInArrow(kernel, from_arrow_schema(_FRAME_SCHEMA))
    frames.write.parquet(files.join(path, "frames"), compression="none")

    _write_metadata_table(
        spark,
        codebook.append_column("length", pa.array(code.lengths)),
        path,
        "codebook",
    )
    lengths = _read_frames(spark, path).select(
        "shard", F.explode("lengths").alias("n_tokens")
    )
    shard_sizes = lengths.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_sizes = shard_sizes.toArrow().sort_by("shard")
    starts = pa.array(offsets(shard_sizes["n_tokens"].to_numpy())[:-1])
    _write_metadata_table(
        spark, shard_sizes.append_column("start", starts), path, "shards"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_FRAME_SCHEMA)).parquet(
        files.join(path, "frames")
    )


def _write_metadata_table(
    spark: SparkSession, table: pa.Table, path: str, name: str
) -> None:
    spark.createDataFrame(table).coalesce(1).write.parquet(files.join(path, name))


def _pack_token_ids(
    batches: Iterable[pa.RecordBatch], encoder: Encoder | None, end_id: int | None
) -> Iterator[pa.RecordBatch]:
    """Pack each document at two or four bytes per id, as Spark transfers binary faster than arrays."""
    suffix = np.array([] if end_id is None else [end_id], np.int64)
    for batch in split_batches_by_size(batches):
        doc_ids, source = batch.columns
        for id_lists in encoder(source) if encoder else [source]:
            lengths = list_lengths(id_lists)
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            sequences = np.split(flat_ids, offsets(lengths)[1:-1])
            packed = pa.array(
                [_ids_to_bytes(np.append(ids, suffix)) for ids in sequences],
                pa.binary(),
            )
            columns = [
                doc_ids[: len(id_lists)],
                lengths.astype(np.int64) + len(suffix),
                packed,
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "packed"])
            doc_ids = doc_ids[len(id_lists) :]


def _ids_to_bytes(ids: np.ndarray) -> bytes:
    largest_id = ids.view(np.uint64).max(initial=0)
    if largest_id > MAX_ID:
        raise ValueError(f"Token ids must lie between 0 and {MAX_ID}")
    return ids.astype("<u2" if largest_id < 2**16 else "<u4").tobytes()


def _unpack_token_ids(
    batches: Iterable[pa.RecordBatch], ids_per_chunk: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of documents totalling about `ids_per_chunk` ids, with their concatenated ids."""
    for batch in batches:
        for chunk in slice_by_size(batch["n_tokens"].to_numpy(), ids_per_chunk):
            rows = batch[chunk]
            packed_docs = zip(rows["packed"].to_pylist(), rows["n_tokens"].to_pylist())
            ids = [
                np.frombuffer(data, f"<u{len(data) // n if n else 2}")
                for data, n in packed_docs
            ]
            yield rows, np.concatenate(ids, dtype=np.int64)


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for _, ids in _unpack_token_ids(batches, 2**18):
        previous_counts = counts
        counts = np.bincount(ids, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
    distinct_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {"id": distinct_ids.astype(np.int32), "count": counts[distinct_ids]}
    )


def _encode_frames(
    batches: Iterable[pa.RecordBatch], code: HuffmanCode, frame_ids: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for rows, ids in _unpack_token_ids(batches, frame_ids):
        stream, checkpoints = code.encode(ids)
        frame = {
            "shard": rows["shard"][0].as_py(),
            "offset": offset,
            "doc_ids": rows["doc_id"].to_pylist(),
            "lengths": rows["n_tokens"].to_pylist(),
            "checkpoints": checkpoints,
            "stream": stream,
        }
        yield pa.RecordBatch.from_pylist([frame], _FRAME_SCHEMA)
        offset += len(ids)


def _decode_frames(
    batches: Iterable[pa.RecordBatch], code: HuffmanCode, starts: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, offset, doc_ids, lengths, checkpoints, stream in zip(*batch.columns):
            lengths = lengths.values.to_numpy()
            ids = code.decode(
                stream.as_py(), checkpoints.values.to_numpy(), int(lengths.sum())
            )
            doc_offsets = starts[shard.as_py()] + offset.as_py() + offsets(lengths)[:-1]
            columns = [
                doc_ids.values,
                doc_offsets,
                lengths,
                to_list_array(ids, lengths),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

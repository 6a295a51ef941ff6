"""Helpers for reading corpus tables and applying Arrow kernels to their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import byte_lengths, slice_by_size
from skyledger.sources.tables import table_path

# Takes an array of texts and yields result columns by name, in one or more consecutive chunks.
Kernel = Callable[[pa.Array], Iterable[Mapping[str, Sequence]]]

_KERNEL_BYTES = 40 * 2**20
_BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small."""
    return spread(read(spark, data_dir, "documents"))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, since Spark would read it in a single task."""
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if size_bytes <= _BROADCAST_THRESHOLD_BYTES
        else docs
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as text, modulo `n_folds`, is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_string() -> Column:
    """Return the `text` column, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def map_texts(
    docs: DataFrame, text: Column, kernel: Kernel, result_ddl: str, keep: Sequence[str]
) -> DataFrame:
    """Apply a kernel to `text` and return the `keep` columns followed by the `result_ddl` columns.

    Each task gets its own copy of the kernel, and calls it on a bounded amount of text at a time.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep_cols = [name for name in keep if name.lower() not in result_schema.names]
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            offset = 0
            for chunk in kernel(batch.columns[-1]):
                result = pa.RecordBatch.from_pydict(dict(chunk), arrow_schema)
                passthrough = batch.slice(offset, result.num_rows).columns[:-1]
                yield pa.record_batch(
                    passthrough + result.columns, names=keep_cols + result_schema.names
                )
                offset += result.num_rows

    projected = docs.select(*keep_cols, text)
    return projected.mapInArrow(
        apply_kernel, StructType(projected.schema.fields[:-1] + result_schema.fields)
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, split to limit the byte size of the texts in the last column."""
    for batch in batches:
        texts = batch.columns[-1]
        if texts.nbytes > _KERNEL_BYTES and not pa.types.is_nested(texts.type):
            yield from (
                batch[part]
                for part in slice_by_size(byte_lengths(texts), _KERNEL_BYTES)
            )
        elif batch.num_rows:
            yield batch
        pa.default_memory_pool().release_unused()

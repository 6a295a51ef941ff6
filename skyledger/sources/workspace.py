"""The shared folder, named by `spark.checkpoint.dir`, that holds intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` if given, otherwise a unique path in the shared folder."""
    return output or files.join(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialise `rows` like `pin`, but as Parquet for column pruning and predicate pushdown."""
    return _write_and_reload(
        rows, resolve_output_folder(rows.sparkSession, None, label)
    )


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage `rows` like `stage_as_parquet`, removing the staging folder when the context exits."""
    folder = resolve_output_folder(rows.sparkSession, None, label)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        files.remove_dir(rows.sparkSession, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

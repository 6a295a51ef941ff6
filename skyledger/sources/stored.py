"""Parquet tables written in numbered batches, for upserts and streaming sinks.

Each batch has its own folder and is committed once Spark writes its success marker. Partial writes
are therefore never visible, and replayed batches are skipped. Concurrent writers to a table are
not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.dates import month_index
from skyledger.operators.joins import broadcast_if_small, lookup_join
from skyledger.schemas import to_ddl
from skyledger.sources import files

DELETED_COLUMN = "deleted"
PARTITION_COLUMN = "part"

# Builds the partition ID expression. Applied to both stored rows and lookup rows.
Partitioning = Callable[[DataFrame], Column]

_LOCATION_BUCKETS = 8

# Sorted files with small Parquet pages let selective key lookups skip the other pages.
_ROWS_PER_PAGE = 1024


def by_month(rows: DataFrame) -> Column:
    """Partition by month, using `obs_date` if present and otherwise `year` and `month`."""
    if "obs_date" in rows.columns:
        return F.year("obs_date") * 12 + F.month("obs_date") - 1
    return month_index()


def by_location(rows: DataFrame) -> Column:
    """Hash-partition by `location_id`, keeping each location's full history in one bucket."""
    return F.pmod(F.xxhash64("location_id"), F.lit(_LOCATION_BUCKETS)).cast("int")


class AppendTable:
    """An append-only table that commits each batch ID exactly once."""

    def __init__(self, spark: SparkSession, path: str, fields: Mapping[str, str]):
        self.spark = spark
        self.path = str(path)
        self.fields = dict(fields)

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(
            self.spark, files.join(self.folder(batch), files.SUCCESS_MARKER)
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch
            for batch in _list_partition_values(self.spark, self.path, "batch")
            if self.has(batch)
        ]

    def version(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def folder(self, batch: int) -> str:
        """Return the path of a batch's folder."""
        return files.join(self.path, f"batch={batch}")

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write a batch unless it has already been committed."""
        if not self.has(batch):
            columns = [F.col(name).cast(dtype) for name, dtype in self.fields.items()]
            writer = self._writer(rows.select(*columns)).option(
                files.MARK_SUCCESS_KEY, True
            )
            writer.parquet(self.folder(batch), mode="overwrite")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` column."""
        return self.read_folders([self.folder(batch) for batch in batches])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of this table, including the `batch` column."""
        fields = {**self.fields, "batch": "bigint"}
        if not folders:
            columns = [
                F.lit(None).cast(dtype).alias(name) for name, dtype in fields.items()
            ]
            return self.spark.range(1).select(*columns).filter(F.lit(False))
        reader = self.spark.read.schema(to_ddl(fields)).option("basePath", self.path)
        return reader.parquet(*folders).select(*fields)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write


class _PartitionedBatches(AppendTable):
    """An append-only table whose batches hold one folder of sorted files per affected partition."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Mapping[str, str], sort_by: str
    ):
        super().__init__(
            spark, path, {**fields, DELETED_COLUMN: "boolean", PARTITION_COLUMN: "int"}
        )
        self.sort_by = sort_by
        self.listed: dict[str, list[int]] = {}

    def parts(self, batch: int) -> list[int]:
        """Return the partition IDs in a committed batch, caching the folder listing."""
        if (folder := self.folder(batch)) not in self.listed:
            self.listed[folder] = _list_partition_values(
                self.spark, folder, PARTITION_COLUMN
            )
        return self.listed[folder]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Unlike a plain repartition, rebalancing splits a large partition across multiple tasks.
        sorted_df = rows.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, self.sort_by
        )
        writer = sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        return writer.partitionBy(PARTITION_COLUMN)


class KeyedTable:
    """A merge-on-read table in which each batch upserts or deletes rows by key.

    A batch stores only its changes, which readers merge with the older rows of the same partition.
    Unchanged partitions are scanned directly. A partition is compacted into a snapshot once it has
    `snapshot_every` change batches. Deleted keys are retained as tombstones with `deleted` set.

    A key must stay in one partition. Files are sorted by `sort_by`, which defaults to the first key
    column. Folders written by this instance are removed `snapshot_every` batches after a snapshot
    supersedes them, so consume a DataFrame from `read` before that many more batches are written.

    `together` optionally names a subset of the key columns with few rows per value in any one
    partition. Large reads co-locate those rows in one task, allowing partial aggregation before
    the next shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        key: Sequence[str],
        partitioning: Partitioning = lambda rows: F.lit(0),
        sort_by: str | None = None,
        snapshot_every: int = 8,
        together: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.fields = dict(fields)
        self.key = list(key)
        self.partitioning = partitioning
        self.sort_by = sort_by or self.key[0]
        self.snapshot_every = snapshot_every
        self.together = list(together or key)
        self._snapshots, self._changes = (
            _PartitionedBatches(spark, files.join(path, name), fields, self.sort_by)
            for name in ("snapshots", "changes")
        )
        self._written: dict[str, tuple[_PartitionedBatches, int]] = {}
        self._replaced_in: dict[str, int] = {}

    def version(self) -> int:
        """Return the latest committed batch ID: 0 after `create`, or -1 before any write."""
        return max(self._snapshots.version(), self._changes.version())

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.version() >= 0

    def partitions(self) -> list[int]:
        """Return the IDs of all written partitions in ascending order."""
        return sorted(self._layers())

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot as batch 0, unless the table already exists."""
        if not self.exists():
            self._write(
                self._snapshots, rows.withColumn(DELETED_COLUMN, F.lit(False)), 0
            )

    def upsert(
        self, rows: DataFrame, batch: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert `rows` by key, deleting the keys of rows for which `deleted` is true.

        Batch IDs start at 1. A batch at or below the current table version is skipped.
        """
        latest_batch = max(self.version(), 0)
        batch = latest_batch + 1 if batch is None else batch
        if batch > latest_batch:
            is_deleted = F.lit(False) if deleted is None else deleted
            self._write(
                self._changes, rows.withColumn(DELETED_COLUMN, is_deleted), batch
            )
            self.compact(self.snapshot_every)
            self._retire(batch - self.snapshot_every)

    def replace(
        self, keys: DataFrame, rows: DataFrame, batch: int | None = None
    ) -> None:
        """Upsert the `rows` that match `keys` and delete unmatched keys. `keys` must be distinct."""
        flagged_df = rows.withColumn("_found", F.lit(True))
        joined_df = keys.select(*self.key).join(flagged_df, self.key, "left")
        self.upsert(joined_df, batch, deleted=F.col("_found").isNull())

    def revise(
        self, before: DataFrame, after: DataFrame, batch: int | None = None
    ) -> None:
        """Replace the stored rows `before` with `after` (one row per key), writing only the diff."""
        old_df, new_df = (
            rows.select(*self.key, F.struct(*self.fields).alias(name))
            for rows, name in ((before, "old"), (after, "new"))
        )
        changed_df = old_df.join(new_df, self.key, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        rows = changed_df.select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("gone")
        )
        self.upsert(rows.select("row.*", "gone"), batch, deleted=F.col("gone"))

    def read(
        self, matching: DataFrame | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current rows. If `matching` is given, filter them as described in `records`."""
        if matching is None:
            current_df = self._merged(self._layers().values())
        else:
            current_df = self._newest(*self._matched(matching, partitions))
        return current_df.filter(~F.col(DELETED_COLUMN)).select(*self.fields)

    def records(
        self, matching: DataFrame, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Return all records that join to `matching`, including old versions and tombstones.

        The join uses the shared columns, which must be immutable for each key and must include
        `sort_by`. Only the given `partitions` are scanned, defaulting to those of `matching`.
        Unlike with `read`, filters on the result are pushed down and can skip most files.
        """
        return self._matched(matching, partitions)[0]

    def compact(self, min_changes: int = 1) -> None:
        """Compact each partition with at least `min_changes` change batches into a snapshot."""
        to_compact = [
            folders for folders in self._layers().values() if len(folders) > min_changes
        ]
        if to_compact and not self._snapshots.has(batch := self.version()):
            self._write(self._snapshots, self._merged(to_compact), batch)
            self._replaced_in |= {
                folder: batch for folders in to_compact for folder in folders
            }

    def superseded_folders(self) -> list[str]:
        """List folders that new readers do not need. Those from earlier runs need manual cleanup."""
        active_folders = {
            folder for folders in self._layers().values() for folder in folders
        }
        return [
            folder for *_, folder in self._folders() if folder not in active_folders
        ]

    def _write(self, store: _PartitionedBatches, rows: DataFrame, batch: int) -> None:
        store.append(rows.withColumn(PARTITION_COLUMN, self.partitioning(rows)), batch)
        self._written[store.folder(batch)] = store, batch

    def _retire(self, cutoff_batch: int) -> None:
        for folder in [
            path for path, batch in self._replaced_in.items() if batch <= cutoff_batch
        ]:
            del self._replaced_in[folder]
            if (parent := folder.rpartition("/")[0]) in self._written:
                files.remove_dir(self.spark, folder)
                self._written[parent][0].listed.pop(parent, None)
        for folder, (store, batch) in list(self._written.items()):
            if batch <= cutoff_batch and not store.parts(batch):
                files.remove_dir(self.spark, folder)
                del self._written[folder], store.listed[folder]

    def _folders(self) -> list[tuple[int, bool, int, str]]:
        """Return (batch, is_snapshot, partition, folder) for all committed writes, oldest first."""
        return sorted(
            (
                batch,
                store is self._snapshots,
                part,
                files.join(store.folder(batch), f"{PARTITION_COLUMN}={part}"),
            )
            for store in (self._changes, self._snapshots)
            for batch in store.batches()
            for part in store.parts(batch)
        )

    def _layers(self) -> dict[int, list[str]]:
        """Map each partition to the folders of its latest snapshot and any later changes."""
        partition_folders = defaultdict(list)
        for _, is_snapshot, part, folder in self._folders():
            partition_folders[part] = (
                [folder] if is_snapshot else [*partition_folders[part], folder]
            )
        return dict(partition_folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        scans = [
            store.read_folders(store_folders)
            for store in (self._snapshots, self._changes)
            if (
                store_folders := [
                    folder for folder in folders if folder.startswith(store.path)
                ]
            )
        ]
        return (
            reduce(DataFrame.union, scans) if scans else self._changes.read_folders([])
        )

    def _matched(
        self, matching: DataFrame, partitions: Iterable[int] | None
    ) -> tuple[DataFrame, int | None]:
        """Return the matching records and the task count for sorting them (None if one suffices)."""
        partition_folders = self._layers()
        if not partition_folders:
            return self._scan([]), None
        join_keys = [name for name in matching.columns if name in self.fields]
        if partitions is None:
            matching, join_keys = matching.withColumn(
                PARTITION_COLUMN, self.partitioning(matching)
            ), [*join_keys, PARTITION_COLUMN]
        partition_ids = (
            F.collect_set(PARTITION_COLUMN)
            if partitions is None
            else F.lit(list(partitions))
        )
        stats_df = matching.agg(
            partition_ids, F.min(self.sort_by), F.max(self.sort_by), F.count("*")
        )
        partition_ids, min_value, max_value, lookup_count = stats_df.first()
        folders = [
            folder
            for part in partition_ids
            for folder in partition_folders.get(part, [])
        ]
        stored_df = self._scan(folders).filter(
            F.col(self.sort_by).between(min_value, max_value)
        )
        if set(self.key) <= set(join_keys):
            matched_df = stored_df.join(
                broadcast_if_small(matching.select(*join_keys)), join_keys, "left_semi"
            )
            return matched_df, self._tasks(lookup_count)
        num_tasks = self._tasks_for_scan(stored_df, folders)
        salted_df = stored_df.withColumn("_spread", F.xxhash64(*self.key))
        matched_df = lookup_join(
            salted_df,
            matching.select(*join_keys),
            join_keys,
            "_spread",
            "left_semi",
            num_tasks,
        )
        return matched_df.drop("_spread"), num_tasks

    def _tasks(self, rows: int) -> int | None:
        fits_one_task = rows <= settings.get_rows_per_task(self.spark)
        return None if fits_one_task else settings.estimate_task_count(self.spark, rows)

    def _tasks_for_scan(self, rows: DataFrame, folders: Sequence[str]) -> int | None:
        """Estimate the task count for a scan, or return None if one task suffices.

        Sorted rows can compress to about a byte each, so counting is skipped only for tiny inputs.
        """
        rows_per_task = settings.get_rows_per_task(self.spark)
        cumulative_bytes = accumulate(
            files.size(self.spark, folder) for folder in folders
        )
        return (
            self._tasks(rows.count())
            if any(size > rows_per_task for size in cumulative_bytes)
            else None
        )

    def _merged(self, partitions: Iterable[list[str]]) -> DataFrame:
        partitions = list(partitions)
        base_only_df = self._scan(
            [folders[0] for folders in partitions if len(folders) == 1]
        )
        to_merge = [folders for folders in partitions if len(folders) > 1]
        if not to_merge:
            return base_only_df
        # The base rows are most of the data and need no shuffle when there are few changes.
        base_df = self._scan([folders[0] for folders in to_merge])
        change_folders = [folder for folders in to_merge for folder in folders[1:]]
        changes_df = self._scan(change_folders)
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        latest_df = self._newest(
            changes_df, self._tasks_for_scan(changes_df, change_folders)
        )
        return base_only_df.unionByName(unchanged_df).unionByName(latest_df)

    def _newest(self, versions: DataFrame, num_tasks: int | None) -> DataFrame:
        if num_tasks:
            versions = versions.repartition(num_tasks, *self.together, PARTITION_COLUMN)
        version_rank = F.rank().over(
            Window.partitionBy(*self.key, PARTITION_COLUMN).orderBy(F.desc("batch"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the sorted integer values of a folder's `<column>=<value>` subfolders."""
    split_names = [name.partition("=") for name in files.list_dir(spark, folder)]
    return sorted(int(value) for prefix, _, value in split_names if prefix == column)

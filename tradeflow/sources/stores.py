"""Output tables with exactly-once writes per batch ID, stored as plain Parquet directories.

Each batch is written to a staging directory and then renamed to ``batch=N``, so commits are atomic
and a replayed batch is detected by its directory. The file system requirements are the same as for
a Structured Streaming checkpoint: atomic renames and a single writer at a time. Data written by a
previous run is never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.sources.folder import Folder

BATCH_COLUMN = "batch"
# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_METADATA_FILE = "_marks.json"


def get_partition_values(df: DataFrame, column: Column) -> list[str]:
    """Return the distinct values of ``column``, formatted as in partition directory names."""
    return [
        value
        for (value,) in df.select(_format_partition_value(column)).distinct().collect()
    ]


def _format_partition_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


class _BatchFolders:
    """A directory of write-once ``batch=N`` subdirectories with an explicit schema."""

    # The subdirectory of a batch that holds its data when the table is unpartitioned.
    _only_partition = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = self._batches = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = partition_by
        self.file_format = file_format
        self.folder.create()

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self._batches.partition_values(BATCH_COLUMN)))

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partition values."""
        df = self._load([self.folder.path])
        if partitions is None:
            return df
        return df.filter(
            _format_partition_value(F.col(self.partition_by)).isin(list(partitions))
        )

    def _batch(self, batch_id: int) -> Folder:
        return self._batches / f"{BATCH_COLUMN}={batch_id}"

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.format(self.file_format).load(paths).select(*self.columns)

    def _publish(
        self, df: DataFrame, batch_id: int, metadata: dict | None = None
    ) -> None:
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        df = df.select(*self.columns)
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by)
        target_dir = (
            staging_dir if self.partition_by else staging_dir / self._only_partition
        )
        df.write.save(
            target_dir.path, format=self.file_format, partitionBy=self.partition_by
        )
        if metadata:
            staging_dir.write_json(_METADATA_FILE, metadata)
        staging_dir.move_to(self._batch(batch_id))


class AppendTable(_BatchFolders):
    """An append-only table, readable by any engine that supports Hive-style partitioning."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless the batch is already committed, and return the committed rows."""
        batch_dir = self._batch(batch_id)
        if not batch_dir.exists():
            self._publish(df, batch_id)
        return self._load([batch_dir.path])

    def read_batch(self, *batch_ids: int) -> DataFrame:
        return self._load([self._batch(batch_id).path for batch_id in batch_ids])

    def stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch contains complete batches, in order."""
        reader = self.spark.readStream.schema(f"{self.schema}, {BATCH_COLUMN} bigint")
        return (
            reader.format(self.file_format).load(self.folder.path).select(*self.columns)
        )


class MergeTable(_BatchFolders):
    """A copy-on-write table. Any reader of Hive-style partitions sees each current row once.

    Rewritten partitions are committed as a batch under ``_log`` and then swapped into the table.
    If a crash interrupts the swap, the next merge completes it. Replaced partitions written by a
    previous run are retained in the log.
    """

    _only_partition = "part=all"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._batches = self.folder / "_log"
        self._batches.create()
        self._own_partitions: set[str] = set()
        self._spent_batch: Folder | None = None

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been applied.

        Only the writer may call this, because it also completes any interrupted partition swap.
        """
        latest_ids = self.batch_ids()[-1:]
        for latest_id in latest_ids:
            self._exchange(self._batch(latest_id))
        return any(latest_id >= batch_id for latest_id in latest_ids)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int,
        touched: Iterable[str] | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        An already applied batch is skipped. Unless ``touched`` lists the affected partitions,
        ``updates_df`` is evaluated twice, so checkpoint it if it is expensive to compute.
        """
        if self.has_applied(batch_id):
            return
        if touched is None and self.partition_by and self._partitions_in(self.folder):
            touched = get_partition_values(updates_df, F.col(self.partition_by))
        self._commit(merge_fn(self.read(touched), updates_df), batch_id)

    def upsert(self, df: DataFrame, keys: list[str], batch_id: int) -> None:
        """Upsert ``df``, replacing all rows that match on ``keys`` in the affected partitions.

        Unchanged partitions are not rewritten.
        """
        if self.has_applied(batch_id):
            return
        partition_col = F.col(self.partition_by)
        df = df.select(*self.columns)
        if self._partitions_in(self.folder):
            existing_df = self.read(get_partition_values(df, partition_col))
            keys_df = df.select(*keys)
            unmatched_df, matched_df = (
                existing_df.join(keys_df, keys, how).select(*self.columns)
                for how in ("left_anti", "left_semi")
            )
            diff_df = df.exceptAll(matched_df).union(matched_df.exceptAll(df))
            changed = get_partition_values(diff_df, partition_col)
            df = unmatched_df.union(df).filter(
                _format_partition_value(partition_col).isin(changed)
            )
        self._commit(df, batch_id)

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        self._publish(df, batch_id)
        if self._spent_batch is not None:
            self._spent_batch.remove()
        batch_dir = self._batch(batch_id)
        written = set(self._partitions_in(batch_dir))
        preexisting = (
            written & set(self._partitions_in(self.folder)) - self._own_partitions
        )
        self._exchange(batch_dir)
        self._own_partitions |= written
        self._spent_batch = None if preexisting else batch_dir

    def _exchange(self, batch_dir: Folder) -> None:
        for partition in self._partitions_in(batch_dir):
            if (self.folder / partition).exists():
                (self.folder / partition).move_to(batch_dir / f"replaced-{partition}")
            (batch_dir / partition).move_to(self.folder / partition)

    def _partitions_in(self, folder: Folder) -> list[str]:
        column = self.partition_by or self._only_partition.partition("=")[0]
        return [f"{column}={value}" for value in folder.partition_values(column)]


class StateTable(_BatchFolders):
    """State persisted between micro-batches: a snapshot of rows plus key-value metadata."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._written: list[int] = []

    def before(self, batch_id: int) -> tuple[DataFrame, dict[str, Any]]:
        """Return the last state rows and metadata saved before ``batch_id``, even on replay."""
        previous_ids = [
            saved_id for saved_id in self.batch_ids() if saved_id < batch_id
        ]
        if not previous_ids:
            return self._load([]), {}
        batch_dir = self._batch(previous_ids[-1])
        return self._load([batch_dir.path]), batch_dir.read_json(_METADATA_FILE) or {}

    def read(self) -> DataFrame:
        """Read the latest state snapshot."""
        return self.before(self.next_batch_id())[0]

    def save(self, df: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Save a batch's state. Only the last batch can be replayed, so two snapshots are kept."""
        if self._batch(batch_id).exists():
            return
        self._publish(df, batch_id, metadata)
        self._written.append(batch_id)
        while len(self._written) > 2:
            self._batch(self._written.pop(0)).remove()

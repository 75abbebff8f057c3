"""Incremental Parquet tables that apply each batch exactly once.

A batch (``delivery`` in paths and error messages) is a streaming micro-batch or one run of an
incremental job. Batch IDs are consecutive from 0, and a table has one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, dayofmonth, month, year
from pyspark.sql.types import StructType

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.joins import filter_by_key_range
from tallyhouse.session import cached, is_small
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import is_complete, write_once, write_table

# Maps a time column name to an integer partition expression that increases with time.
Partitioning = Callable[[str], Column]
# Takes the existing rows of the affected partitions and a batch's changes; returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class BatchOrderError(ValueError):
    """Raised when a batch is submitted before the previous batch has been merged."""


def by_month(column: str) -> Column:
    """Return a monthly partition key, e.g. 202506."""
    return year(column) * 100 + month(column)


def by_day(column: str) -> Column:
    """Return a daily partition key, e.g. 20250618. Use when monthly partitions are too large to rewrite often."""
    return by_month(column) * 100 + dayofmonth(column)


def make_aggregate_merge(keys: Sequence[str], **aggregates: Column) -> MergeFunction:
    """Return a merge function that combines existing and incoming partial aggregates by ``keys``."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        lambda existing_df, changes_df: existing_df.unionByName(changes_df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


class PartitionedTable:
    """A Parquet table under ``<path>/rows``, with one ``part`` folder per value of the integer ``partition``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = partition

    def partitions(self) -> set[int]:
        """Return the existing partition values."""
        return set(
            folders.list_numbered_paths(self.spark, f"{self.path}/rows", "part=")
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        selected = [
            partition
            for partition in self.partitions()
            if partitions is None or partition in partitions
        ]
        if not selected:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, selected))

    def overwrite(self, df: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        old_files = {
            folder: folders.list_names(self.spark, folder)
            for folder in map(self._folder, partitions)
        }
        rebalanced_df = (
            df.to(self.schema)
            .withColumn("part", self.partition)
            .hint("rebalance", "part")
        )
        writer = rebalanced_df.write.partitionBy("part").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.path}/rows", mode="overwrite")
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for folder, file_names in old_files.items():
            if file_names and file_names == folders.list_names(self.spark, folder):
                write_table(self.read(partitions=[]), folder)

    def _folder(self, partition: int) -> str:
        return f"{self.path}/rows/part={partition}"


class MergedTable(PartitionedTable):
    """A result table in which each batch rewrites only the affected partitions.

    Plain Parquet has no transactions, so those partitions are first backed up to ``<path>/before``.
    An interrupted merge restarts from the backup when its batch is retried.
    """

    def is_due(self, batch_id: int) -> bool:
        """Return whether the batch still needs merging. Raise ``BatchOrderError`` if its predecessor is unmerged."""
        if batch_id != 0 and not folders.exists(
            self.spark, f"{self.path}/merged/{batch_id - 1}"
        ):
            raise BatchOrderError(
                f"{self.path} needs delivery {batch_id - 1} before delivery {batch_id}"
            )
        return not folders.exists(self.spark, f"{self.path}/merged/{batch_id}")

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge_fn: MergeFunction,
        onward_from: Column | None = None,
    ) -> None:
        """Merge ``changes_df`` into the affected partitions, unless the batch has already been merged.

        If a change can affect rows outside its own partition, ``onward_from`` gives the earliest
        affected partition. That partition and all later ones are included in the merge.
        """
        if not self.is_due(batch_id):
            return
        start_marker = f"{self.path}/begun/{batch_id}"
        backup_path = f"{self.path}/before"
        # Skip caching for batch 0, often a full backfill: the table is empty, so the batch is read only once.
        with cached(changes_df) if batch_id else nullcontext():
            if not folders.exists(self.spark, start_marker):
                if affected_partitions := self._touched(changes_df, onward_from):
                    write_table(self.read(affected_partitions), backup_path)
                folders.write_marker(
                    self.spark, start_marker, json.dumps(affected_partitions)
                )
            affected_partitions = json.loads(
                folders.read_marker(self.spark, start_marker)
            )
            existing_df = (
                self.spark.read.schema(self.schema).parquet(backup_path)
                if affected_partitions
                else self.read(partitions=[])
            )
            self.overwrite(merge_fn(existing_df, changes_df), affected_partitions)
        folders.write_marker(self.spark, f"{self.path}/merged/{batch_id}")

    def _touched(self, changes_df: DataFrame, onward_from: Column | None) -> list[int]:
        """Return the existing partitions that ``changes_df`` can affect."""
        existing_partitions = sorted(self.partitions())
        if not existing_partitions:
            return []
        if onward_from is None:
            changed_partitions = changes_df.agg(collect_set(self.partition)).first()[0]
            return [
                partition
                for partition in existing_partitions
                if partition in changed_partitions
            ]
        min_partition = changes_df.agg(F.min(onward_from)).first()[0]
        return [
            partition
            for partition in existing_partitions
            if min_partition is not None and partition >= min_partition
        ]


class JoinStateStore:
    """Stores each batch's rows for joining with rows that arrive in any later batch.

    It replaces streaming state that could never be evicted. Rows are stored sorted by
    ``key``, an equi-join key that increases over time, such as a date
    or an order number.

    Every ``fan_in`` batches are compacted into one segment, every ``fan_in`` segments into a larger one, and so
    on. Both the number of folders read per batch and write amplification therefore grow logarithmically
    with the number of batches. Batch 0, which is often a full backfill, is never compacted.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, fan_in: int = 16):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path
        self.key = key
        self.fan_in = fan_in

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return the stored rows."""
        return write_once(
            df.sortWithinPartitions(self.key),
            self._folder(range(batch_id, batch_id + 1)),
        )

    def earlier(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows from before ``batch_id`` that share a join key with ``batch_df``.

        Only row groups within the batch's key range are read. If the batch is small enough
        to broadcast, unmatched rows are filtered out before any shuffle.
        """
        if batch_id == 0:
            return batch_df.limit(0)
        candidates_df = filter_by_key_range(
            self._read(self._spans_before(batch_id), batch_df.schema),
            batch_df,
            self.key,
        )
        keys_df = batch_df.select(self.key)
        return (
            candidates_df.join(keys_df, self.key, "left_semi")
            if is_small(keys_df)
            else candidates_df
        ).select(batch_df.columns)

    def _spans_before(self, batch_id: int) -> list[range]:
        """Compute the fewest segments that cover each earlier batch exactly once, without listing files."""
        segments, end, size = [range(1)], batch_id, 1
        while end > 1:
            if (end - 1) % (size * self.fan_in) == 0:
                size *= self.fan_in
            else:
                segments.append(range(end - size, end))
                end -= size
        return segments

    def _read(self, segments: Sequence[range], schema: StructType) -> DataFrame:
        """Read ``segments``, first building any missing or incomplete segment by compacting its children."""
        for segment in segments:
            if len(segment) > 1 and not is_complete(self.spark, self._folder(segment)):
                child_size = len(segment) // self.fan_in
                children_df = self._read(
                    [
                        range(start, start + child_size)
                        for start in segment[::child_size]
                    ],
                    schema,
                )
                write_table(
                    children_df.hint("rebalance", self.key).sortWithinPartitions(
                        self.key
                    ),
                    self._folder(segment),
                )
        return self.spark.read.schema(schema).parquet(*map(self._folder, segments))

    def _folder(self, segment: range) -> str:
        return (
            f"{self.path}/delivery={segment[0]}"
            if len(segment) == 1
            else f"{self.path}/deliveries-{segment[0]}-{segment[-1]}"
        )

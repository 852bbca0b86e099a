"""Incrementally updated tables that rewrite only the partitions affected by each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.key_sets import (
    BLOCK,
    KEY_SET_SCHEMA,
    intersect_key_sets,
    is_member,
    build_key_set,
    merge_sets,
)
from salesloom.runtime import files
from salesloom.runtime.scratch import materialize
from salesloom.sinks.partitioned import PartitionedTable

# Each partition of the seen-keys table covers 67 million keys in 16 MB.
_BLOCKS_PER_PARTITION = 1 << 20


def checkpoint_batch_result(
    spark: SparkSession, path: str, batch_id: int, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Persist this batch's result, overwriting the previous batch's. A replay returns the same
    rows, even if the source tables have since changed."""
    marker_path = f"{path}.json"
    if not files.exists(spark, marker_path) or files.read_json(spark, marker_path) != {
        "batch": batch_id
    }:
        compute().write.mode("overwrite").parquet(path)
        files.write_json(spark, marker_path, {"batch": batch_id})
    return spark.read.parquet(path)


class IncrementalTable:
    """A table into which each batch is merged exactly once.

    `combine` reduces existing and new rows to one per key. Parquet cannot overwrite several
    partitions atomically, so the merged rows are staged first, and a replay only republishes them.
    """

    def __init__(
        self, table: PartitionedTable, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table = table
        self._combine = combine

    def merge(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Merge a batch and return the updated contents of the affected partitions."""
        return self._replace(
            batch_id, lambda: self.table.with_neighbours(self._combine(batch_df))
        )

    def _replace(
        self, batch_id: int, get_merge_inputs: Callable[[], tuple[DataFrame, DataFrame]]
    ) -> DataFrame:
        def merge_rows() -> DataFrame:
            new_df, existing_df = get_merge_inputs()
            return self.table.grouped(self._combine(existing_df.unionByName(new_df)))

        staged_df = checkpoint_batch_result(
            self.table.spark, f"{self.table.path}_staged", batch_id, merge_rows
        )
        self.table.replace_parts(staged_df, is_grouped=True)
        return staged_df


class StreamDeduplicator(IncrementalTable):
    """Deduplicates a stream by `key`, keeping the first row no matter how late duplicates arrive.

    Rows with the same key must be identical. Seen keys are stored in bitmaps, one bit per key.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        seen_keys_table = PartitionedTable.by_range(
            spark, path, KEY_SET_SCHEMA, BLOCK, _BLOCKS_PER_PARTITION
        )
        super().__init__(seen_keys_table, merge_sets)
        self._key = key

    def of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct rows that were not seen in any earlier batch.

        A replay returns the same rows. The batch is scanned only once.
        """
        return self.among(materialize(batch_df.distinct()), batch_id)

    def among(self, distinct_df: DataFrame, batch_id: int) -> DataFrame:
        """Like `of`, but for a batch that is already distinct and materialized."""
        batch_keys_df, seen_keys_df = self.table.with_neighbours(
            build_key_set(distinct_df, self._key)
        )
        spark = self.table.spark
        path = f"{self.table.path}_again"
        duplicate_keys_df = checkpoint_batch_result(
            spark,
            path,
            batch_id,
            lambda: intersect_key_sets(seen_keys_df, batch_keys_df),
        )
        self._replace(batch_id, lambda: (batch_keys_df, seen_keys_df))
        # The persisted key set has size statistics, so Spark broadcasts it if it is small enough.
        return distinct_df.join(duplicate_keys_df, is_member(self._key), "left_anti")

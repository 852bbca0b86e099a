"""Incrementally update sales and their monthly summary, overwriting only changed partitions."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans.restatements import (
    Restatement,
    with_null_version,
    restate,
    store_month_totals,
)
from salesloom.runtime import files
from salesloom.runtime.scratch import temporary_tables
from salesloom.sinks.partitioned import PARTITION_COLUMN, PartitionedTable

log = logging.getLogger(__name__)


class MonthlySummary:
    """Summary table of sales totals per store and month."""

    _SCHEMA = "year long, month long, store_nbr long, n_rows long, total_sales double"

    def __init__(self, spark: SparkSession, output: str) -> None:
        path = files.join(output, "monthly_summary")
        self.table = PartitionedTable.by_month(spark, path, self._SCHEMA)

    def load(self, sales_df: DataFrame) -> None:
        """Rebuild the summary from deduplicated sales rows with non-null dates."""
        self.table.replace(store_month_totals(sales_df))

    def refresh(self, change: Restatement) -> None:
        """Recompute the changed months. This is idempotent, so retries never double-count."""
        dated_months = [month for month in change.months if month]
        self.table.replace_parts(store_month_totals(change.rows), dated_months)

    def read(self) -> DataFrame:
        return self.table.read()


class SalesStore:
    """Sales table with one row per id, each carrying the version of its latest update.

    Parquet cannot replace multiple partitions atomically, so a merge stages the new data and marks
    the affected months as pending before overwriting any of them. If a merge is interrupted, the
    next one completes it first. Concurrent merges are not supported.
    """

    _SCHEMA = """id long, date date, store_nbr long, family string, sales double,
        onpromotion long, update_id long, received_at timestamp_ntz"""

    def __init__(
        self, spark: SparkSession, output: str, summary: MonthlySummary | None = None
    ) -> None:
        """If a `summary` is given, it is kept in sync with the sales table."""
        self.spark = spark
        self.output = output
        self.summary = summary
        self.table = PartitionedTable.by_date(
            spark, files.join(output, "sales"), self._SCHEMA
        )
        self._pending_path = files.join(output, "sales_pending_merge.json")

    def is_loaded(self) -> bool:
        return files.exists(self.spark, self._pending_path)

    def load(self, sales_df: DataFrame) -> None:
        """Run the initial load from deduplicated sales rows with parsed dates."""
        if self.is_loaded():
            raise FileExistsError(
                f"{self.table.path} is loaded already; merge updates into it"
            )
        self.table.replace(with_null_version(sales_df))
        if self.summary:
            self.summary.load(self.table.read())
        files.write_json(self.spark, self._pending_path, None)

    def merge(self, updates_df: DataFrame) -> list[int]:
        """Merge a batch of update messages by id and return the changed months."""
        self._publish_pending()
        staging_name = f"sales_staged_{uuid.uuid4().hex}"
        staging_path = files.join(self.output, staging_name)
        with temporary_tables():
            months, merged_df = restate(
                self.table.read_with_part(), updates_df, month=PARTITION_COLUMN
            )
            if not months:
                return months
            merged_df.write.options(**files.COMPACT_PARQUET_OPTIONS).parquet(
                staging_path
            )
        files.write_json(
            self.spark, self._pending_path, {"months": months, "staged": staging_name}
        )
        self._publish_pending()
        files.remove_owned_folder(self.spark, staging_path)
        log.info("Merged updates into %d months", len(months))
        return months

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish_pending(self) -> None:
        pending = files.read_json(self.spark, self._pending_path)
        if pending is None:
            return
        months = pending["months"]
        staging_path = files.join(self.output, pending["staged"])
        staged_df = self.spark.read.schema(self._SCHEMA).parquet(staging_path)
        self.table.replace_parts(staged_df, months, is_grouped=True)
        if self.summary:
            self.summary.refresh(Restatement(months, staged_df))
        files.write_json(self.spark, self._pending_path, None)

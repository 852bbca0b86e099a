"""Streaming jobs for restated sales. Messages with the same `update_id` are exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    year,
    zeroifnull,
)

from salesloom.operators.column_types import parse_dates
from salesloom.operators.duplicates import COPIES, count_row_occurrences
from salesloom.plans.restatements import VERSION
from salesloom.runtime import files
from salesloom.runtime.scratch import materialize
from salesloom.sinks.partitioned import IDS_PER_PARTITION, PartitionedTable
from salesloom.sources.schemas import SALES_COLUMNS
from salesloom.streaming.base import StreamJob
from salesloom.streaming.running import StreamDeduplicator, IncrementalTable

LATE_AFTER_DAYS = 7


class LatestSales(StreamJob):
    """Upserts the latest version of each id and tracks its version count.

    Each batch rewrites the affected partitions, which span `ids_per_part` ids each. About one
    day of sales is a good partition size; it cannot be changed after the first run.
    """

    def __init__(
        self, spark: SparkSession, output: str, ids_per_part: int = IDS_PER_PARTITION
    ) -> None:
        schema = """id long, date date, store_nbr long, family string, sales double,
            onpromotion long, update_id long, received_at timestamp_ntz, n_versions long"""
        path = files.join(output, "latest_sales")
        super().__init__(
            output, PartitionedTable.by_range(spark, path, schema, "id", ids_per_part)
        )
        self.arrivals = StreamDeduplicator(
            spark, files.join(output, "seen_ids"), "update_id"
        )
        self.versions = IncrementalTable(self.table, self._newest)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = parse_dates(self.arrivals.of(batch_df, batch_id)).withColumn(
            "n_versions", lit(1)
        )
        self.versions.merge(batch_id, updates_df)

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct(*SALES_COLUMNS, "update_id", "received_at"), struct(*VERSION)
        )
        return (
            versions_df.groupBy("id")
            .agg(latest_record.alias("row"), F.sum("n_versions").alias("n_versions"))
            .select("row.*", "n_versions")
        )


class FeedQualityMonitor(StreamJob):
    """Counts total, duplicate, invalid-date, incomplete and late messages per received date."""

    _COUNTS = ("n_rows", "n_duplicates", "n_bad_dates", "n_incomplete", "n_late")

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = ", ".join(
            ["received_date date", *(f"{name} long" for name in self._COUNTS)]
        )
        path = files.join(output, "feed_quality")
        super().__init__(
            output, PartitionedTable(spark, path, schema, year("received_date"))
        )
        self.arrivals = StreamDeduplicator(
            spark, files.join(output, "seen_ids"), "update_id"
        )
        self.days = IncrementalTable(self.table, self._days)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        received_date = to_date("received_at").alias("received_date")
        is_incomplete = isnull("family") | isnull("sales") | isnull("onpromotion")
        is_late = datediff(to_date("received_at"), "date") > LATE_AFTER_DAYS
        # Count every row as a duplicate, then subtract one for each message's first occurrence.
        messages_df = materialize(count_row_occurrences(batch_df))
        row_counts_df = messages_df.select(
            received_date,
            col(COPIES).alias("n_rows"),
            col(COPIES).alias("n_duplicates"),
        )
        quality_counts_df = parse_dates(
            self.arrivals.among(messages_df, batch_id)
        ).select(
            received_date,
            lit(-1).alias("n_duplicates"),
            isnull("date").cast("int").alias("n_bad_dates"),
            is_incomplete.cast("int").alias("n_incomplete"),
            is_late.cast("int").alias("n_late"),
        )
        counts_df = row_counts_df.unionByName(
            quality_counts_df, allowMissingColumns=True
        )
        self.days.merge(batch_id, counts_df)

    @classmethod
    def _days(cls, counts_df: DataFrame) -> DataFrame:
        sums = [zeroifnull(F.sum(name)).alias(name) for name in cls._COUNTS]
        return counts_df.groupBy("received_date").agg(*sums)

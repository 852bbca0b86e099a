"""Streaming jobs for sales rows. Rows with the same id are exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from salesloom.functions.amounts import sum_amounts, ratio
from salesloom.functions.dates import parse_date, year_and_month
from salesloom.operators.column_types import filter_valid_dates
from salesloom.plans.cells import is_promoted, total_sales
from salesloom.plans.lookups import STORE_DAY, ReferenceData, with_store
from salesloom.runtime import files
from salesloom.runtime.concurrency import run_concurrently
from salesloom.runtime.scratch import materialize
from salesloom.sinks.batches import BatchTable
from salesloom.sinks.partitioned import PartitionedTable
from salesloom.streaming.base import StreamJob
from salesloom.streaming.running import StreamDeduplicator, IncrementalTable


class EnrichedSales(StreamJob):
    """Appends deduplicated sales, enriched with store attributes, oil price and a holiday flag.

    Rows without a valid date are also deduplicated, then written to `quarantine` unchanged.
    """

    def __init__(
        self, spark: SparkSession, output: str, reference_data: ReferenceData
    ) -> None:
        common_fields = "store_nbr long, family string, sales double, onpromotion long"
        schema = f"""id long, date date, {common_fields}, city string, state string,
            store_type string, cluster long, dcoilwtico double, is_holiday boolean"""
        super().__init__(
            output, BatchTable(spark, files.join(output, "enriched_sales"), schema)
        )
        self.known = reference_data
        self.arrivals = StreamDeduplicator(spark, files.join(output, "seen_ids"), "id")
        self.quarantine = BatchTable(
            spark,
            files.join(output, "quarantine"),
            f"id long, date string, {common_fields}",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self.arrivals.of(batch_df, batch_id)
        valid_df = filter_valid_dates(deduped_df).withColumn(
            "onpromotion", zeroifnull("onpromotion")
        )
        enriched_df = self.known.of_days(with_store(valid_df, self.known.stores))
        run_concurrently(
            lambda: self.table.put(batch_id, enriched_df),
            lambda: self.quarantine.put(
                batch_id, deduped_df.filter(parse_date(col("date")).isNull())
            ),
        )


class MonthlyFamilySales(StreamJob):
    """Maintains monthly row counts, total sales and promoted sales per product family."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = """year long, month long, family string,
            n_rows long, total_sales double, promo_sales double"""
        path = files.join(output, "monthly_family_sales")
        super().__init__(
            output, PartitionedTable(spark, path, schema, part_of=col("year"))
        )
        self.arrivals = StreamDeduplicator(spark, files.join(output, "seen_ids"), "id")
        self.totals = IncrementalTable(self.table, self._totals)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = filter_valid_dates(
            self.arrivals.of(batch_df.drop("store_nbr"), batch_id)
        ).select(
            *year_and_month(),
            "family",
            lit(1).alias("n_rows"),
            col("sales").alias("total_sales"),
            when(is_promoted(), col("sales")).alias("promo_sales"),
        )
        self.totals.merge(batch_id, increments_df)

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.groupBy("year", "month", "family").agg(
            F.sum("n_rows").alias("n_rows"),
            zeroifnull(sum_amounts("total_sales")).alias("total_sales"),
            zeroifnull(sum_amounts("promo_sales")).alias("promo_sales"),
        )


class DailyTickets(StreamJob):
    """Maintains sales, transaction count and average ticket per store and day.

    Sales and transaction counts may arrive in either order.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        common_fields = "store_nbr long, date date, n_rows long"
        output_schema = (
            f"{common_fields}, total_sales double, transactions long, avg_ticket double"
        )
        state_schema = f"{common_fields}, sales double, transactions long"
        path = files.join(output, "daily_tickets")
        super().__init__(output, PartitionedTable.by_date(spark, path, output_schema))
        self.arrivals = StreamDeduplicator(spark, files.join(output, "seen_ids"), "id")
        # Unlike the output table, this also holds transaction counts with no matching sales yet.
        state_table = PartitionedTable.by_date(
            spark, files.join(output, "store_days"), state_schema
        )
        self.store_days = IncrementalTable(state_table, self._store_days)

    @staticmethod
    def interleave(sales_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
        """Union both streams into the job's input so that they share one checkpoint."""
        return sales_df.withColumn("is_sale", lit(True)).unionByName(
            transactions_df.withColumn("is_sale", lit(False)), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = materialize(batch_df.drop("family", "onpromotion").distinct())
        sales_df = distinct_df.filter("is_sale").select("id", *STORE_DAY, "sales")
        new_sales_df = self.arrivals.among(sales_df, batch_id)
        transactions_df = distinct_df.filter(isnotnull("transactions")).select(
            *STORE_DAY, "transactions"
        )
        combined_df = new_sales_df.withColumn("n_rows", lit(1)).unionByName(
            transactions_df, allowMissingColumns=True
        )
        self.table.replace_parts(
            self.store_days.merge(batch_id, filter_valid_dates(combined_df))
            .filter(isnotnull("n_rows"))
            .withColumn("transactions", zeroifnull("transactions"))
            .select(*STORE_DAY, "n_rows", total_sales(), "transactions")
            .withColumn("avg_ticket", ratio("total_sales", "transactions")),
            is_grouped=True,
        )

    @staticmethod
    def _store_days(df: DataFrame) -> DataFrame:
        """Aggregate sales and transactions by store and day; `n_rows` is null without sales."""
        return df.groupBy(*STORE_DAY).agg(
            F.sum("n_rows").alias("n_rows"),
            sum_amounts("sales").alias("sales"),
            F.max("transactions").alias("transactions"),
        )

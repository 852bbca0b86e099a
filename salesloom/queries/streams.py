"""Run streaming jobs over all available input and return their output tables.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files.
Set `multi_line` for CSV files with line breaks in quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.queries.inputs import Inputs
from salesloom.runtime.scratch import output_folder
from salesloom.sinks.partitioned import IDS_PER_PARTITION
from salesloom.sources.schemas import SALES, TRANSACTIONS, UPDATES
from salesloom.sources.streams import read_stream
from salesloom.streaming.sales import DailyTickets, EnrichedSales, MonthlyFamilySales
from salesloom.streaming.updates import FeedQualityMonitor, LatestSales


def stream_sales_enrich(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Append deduplicated sales rows enriched with store attributes, oil price and holiday flag."""
    lookups = Inputs(spark, folder).circumstances()
    job = EnrichedSales(spark, output_folder(spark, output, "enriched"), lookups)
    return job.catch_up(read_stream(spark, folder, SALES, multi_line=multi_line))


def stream_monthly_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Incrementally aggregate monthly sales per family."""
    job = MonthlyFamilySales(spark, output_folder(spark, output, "monthly"))
    return job.catch_up(read_stream(spark, folder, SALES, multi_line=multi_line))


def stream_daily_ticket(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Update the average ticket per store and day from the sales and transactions streams."""
    job = DailyTickets(spark, output_folder(spark, output, "tickets"))
    sales_stream = read_stream(spark, folder, SALES, multi_line=multi_line)
    transactions_stream = read_stream(spark, folder, TRANSACTIONS)
    return job.catch_up(job.interleave(sales_stream, transactions_stream))


def stream_latest_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    multi_line: bool = False,
    ids_per_part: int = IDS_PER_PARTITION,
) -> DataFrame:
    """Upsert the latest version of each sales row from the update feed."""
    job = LatestSales(spark, output_folder(spark, output, "latest"), ids_per_part)
    return job.catch_up(read_stream(spark, folder, UPDATES, multi_line=multi_line))


def stream_quality_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Track duplicates, invalid dates, missing values and late rows in the update feed by day."""
    job = FeedQualityMonitor(spark, output_folder(spark, output, "feed"))
    return job.catch_up(read_stream(spark, folder, UPDATES, multi_line=multi_line))

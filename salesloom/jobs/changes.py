"""Capture sales table changes between runs so that replicas can be updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesloom.jobs.etl import SALES_CLEAN
from salesloom.operators.changes import compute_change_set
from salesloom.sinks.folder import Folder

SALES_CHANGES = "sales_changes"


def compare_runs(
    spark: SparkSession, folder: str, previous: str, output: str
) -> DataFrame:
    """Diff the sales table against a previous run, write the change set and return a report.

    `sales_changes` stores all 17 new values of each row, ready for `apply_changes`. The report
    shows each id's change type, changed columns, and old and new date and amount.
    """
    old_df, new_df = (
        Folder(path).read(spark, SALES_CLEAN) for path in (previous, folder)
    )
    changes_df = Folder(output).replace(
        SALES_CHANGES, compute_change_set(old_df, new_df, "id", ["date", "sales"])
    )
    return changes_df.select(
        "id",
        "change_type",
        "changed_columns",
        "old_date",
        col("date").alias("new_date"),
        "old_sales",
        col("sales").alias("new_sales"),
    )

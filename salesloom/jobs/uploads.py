"""Parse uploaded CSV lines into a typed table and quarantine malformed lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from salesloom.runtime.concurrency import run_concurrently
from salesloom.runtime.scratch import materialize, temporary_tables
from salesloom.sinks.folder import Folder
from salesloom.sources.schemas import SALES_COLUMNS
from salesloom.sources.uploads import parse_lines


class IngestedUploads(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def ingest_uploads(lines_df: DataFrame, output: str) -> IngestedUploads:
    """Overwrite `uploaded_sales` (valid rows) and `quarantined_lines` (raw lines and errors)."""
    folder = Folder(output)
    is_valid = isnull("problem")
    with temporary_tables():
        parsed_df = materialize(
            parse_lines(lines_df).withColumn("line", when(~is_valid, col("line")))
        )
        accepted_df = parsed_df.filter(is_valid).select(
            "line_id", "file_name", *SALES_COLUMNS
        )
        rejected_df = parsed_df.filter(~is_valid).select(*lines_df.columns, "problem")
        return IngestedUploads(
            *run_concurrently(
                lambda: folder.replace("uploaded_sales", accepted_df),
                lambda: folder.replace("quarantined_lines", rejected_df),
            )
        )

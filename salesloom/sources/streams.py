"""Read an input table as a streaming file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.sources.catalog import locate_tables
from salesloom.sources.csv_files import CSV_FORMAT
from salesloom.sources.schemas import SCHEMAS


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int = 10_000,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Stream table `name` with its declared schema as new files arrive.

    A backlog is processed `max_files_per_trigger` files at a time, so a restart loses little work.
    Set `multi_line` if quoted CSV fields contain line breaks; each file is then read by one task.
    """
    path = locate_tables(spark, folder, [name])[name]
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # A streaming source path must be a folder or a glob; using a glob also supports a single file.
    parent, _, basename = path.rpartition("/")
    glob_pattern = f"{parent}/{{{basename}}}"
    if path.endswith(".parquet"):
        return reader.parquet(glob_pattern)
    return reader.options(**CSV_FORMAT, mode="FAILFAST", multiLine=multi_line).csv(
        glob_pattern
    )

"""Locate and read the input tables in a folder.

Table `name` resolves to `name.parquet` or `name.csv`, either a file or a folder of files. File
names can be overridden with a `Delivery`, or in the folder's own `file_names.json`
as `{"table": "file"}`. Input folders are never written to.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesloom.runtime import files
from salesloom.runtime.concurrency import map_concurrently
from salesloom.runtime.scratch import materialize
from salesloom.sources.csv_files import read_csv
from salesloom.sources.schemas import (
    EXTRACTS,
    FILE_ORDER,
    HOLIDAYS,
    OIL,
    SCHEMAS,
    STORES,
)

FILE_NAMES = "file_names.json"

_SMALL_TABLE_BYTES = 256 * 1024


class Delivery(str):
    """An input folder path with per-table file name overrides, usable as a plain path string."""

    file_names: Mapping[str, str]

    def __new__(
        cls, folder: str, file_names: Mapping[str, str] | None = None
    ) -> Delivery:
        instance = super().__new__(cls, folder)
        instance.file_names = {
            **getattr(folder, "file_names", {}),
            **(file_names or {}),
        }
        return instance


def locate_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, str]:
    """Return the path of each table, or raise `FileNotFoundError` listing all missing tables."""
    manifest_path = files.join(folder, FILE_NAMES)
    overrides = (
        files.read_json(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else {}
    )
    overrides |= Delivery(folder).file_names
    paths, missing = {}, []
    for name in names:
        candidates = (
            [overrides[name]]
            if name in overrides
            else [f"{name}.parquet", f"{name}.csv"]
        )
        for candidate in candidates:
            if files.exists(spark, path := files.join(folder, candidate)):
                paths[name] = path
                break
        else:
            missing.append(f"{name} (expected {' or '.join(candidates)})")
    if missing:
        raise FileNotFoundError(f"Missing input in {folder}: {'; '.join(missing)}")
    return paths


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return _read(spark, name, locate_tables(spark, folder, [name])[name])


def load_catalog(
    spark: SparkSession, folder: str, names: Iterable[str] = EXTRACTS
) -> dict[str, DataFrame]:
    """Load input tables by name (the five extracts by default), after checking that all exist."""
    paths = locate_tables(spark, folder, names)
    return map_concurrently(paths, lambda name: _read(spark, name, paths[name]))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view for `spark.sql`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is small enough that a single task would read it anyway."""
    return files.estimate_input_bytes(df) <= _SMALL_TABLE_BYTES


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition to avoid a shuffle per aggregation and window."""
    return df.coalesce(1) if is_small(df) else df


def _read(spark: SparkSession, name: str, path: str) -> DataFrame:
    schema = SCHEMAS[name]
    if path.endswith(".parquet"):
        df = spark.read.schema(schema).parquet(path)
    else:
        order_column = FILE_ORDER if name == HOLIDAYS else None
        file_schema = StructType(
            [field for field in schema if field.name != order_column]
        )
        # Jobs scan their input several times, so materialize it to parse the CSV only once.
        df = materialize(read_csv(spark, path, file_schema, order_column))
    return coalesce_if_small(df) if name in (STORES, OIL, HOLIDAYS) else df

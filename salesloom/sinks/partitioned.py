"""A partitioned Parquet table that supports partition-level overwrites."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, pmod

from salesloom.functions.dates import year_month_key
from salesloom.functions.names import quoted
from salesloom.runtime import files
from salesloom.runtime.scratch import materialize_with_metrics
from salesloom.runtime.session import with_settings

PARTITION_COLUMN = "part"

IDS_PER_PARTITION = 1 << 14
# Range indexes are taken modulo this limit, so sparse ids cannot create unbounded partitions.
_MAX_RANGE_PARTITIONS = 4096

# With a single writer, a task first sorts all its rows by partition, which spills on large splits.
# With concurrent writers, it sorts only the rows remaining once it reaches this many partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table with the DDL `schema`, partitioned by the integer expression `part_of`."""

    spark: SparkSession
    path: str
    schema: str
    part_of: Column

    @classmethod
    def by_date(cls, spark: SparkSession, path: str, schema: str) -> PartitionedTable:
        """Create a table with one partition per month of `date`, plus one for null dates."""
        return cls(spark, path, schema, year_month_key())

    @classmethod
    def by_month(cls, spark: SparkSession, path: str, schema: str) -> PartitionedTable:
        """Create a table partitioned by `year` and `month`, with the same layout as `by_date`."""
        return cls(spark, path, schema, col("year") * 100 + col("month"))

    @classmethod
    def by_range(
        cls, spark: SparkSession, path: str, schema: str, column: str, width: int
    ) -> PartitionedTable:
        """Create a table range-partitioned on `column`, so recent rows span few partitions.

        `width` is persisted when the table is first created; later values are ignored.
        """
        layout_path = f"{path}_layout.json"
        if not files.exists(spark, layout_path):
            files.write_json(spark, layout_path, {"width": width})
        range_index = expr(
            f"{quoted(column)} DIV {files.read_json(spark, layout_path)['width']}"
        )
        return cls(spark, path, schema, pmod(range_index, _MAX_RANGE_PARTITIONS))

    def read_with_part(self) -> DataFrame:
        """Read all rows, including the `part` column. The result is empty before the first write."""
        schema = f"{self.schema}, {PARTITION_COLUMN} int"
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if partitions is None:
            return self.read_with_part().drop(PARTITION_COLUMN)
        # Pass explicit paths so Spark does not list the other partitions.
        partition_paths = [
            files.join(self.path, f"{PARTITION_COLUMN}={partition}")
            for partition in partitions
        ]
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        return self.spark.read.schema(self.schema).parquet(*existing_paths)

    def with_neighbours(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `df` materialized, along with the existing rows in its target partitions."""
        materialized_df, (partitions,) = materialize_with_metrics(
            self._with_part(df),
            f"collect_set({PARTITION_COLUMN})",
            without=[PARTITION_COLUMN],
        )
        return materialized_df, self.read(partitions)

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so a small partition gets one file and a large one is split across tasks."""
        return (
            self._with_part(df)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._overwrite(self._for_writing(self.grouped(df)), "static")

    def replace_parts(
        self, df: DataFrame, partitions: Sequence[int] = (), *, is_grouped: bool = False
    ) -> None:
        """Overwrite only the partitions present in `df` or listed in `partitions`.

        Set `is_grouped` to skip the shuffle if `df` is already clustered by partition.
        """
        observation = Observation()
        output_df = self._for_writing(df if is_grouped else self.grouped(df))
        self._overwrite(
            output_df.observe(
                observation, collect_set(PARTITION_COLUMN).alias("parts")
            ),
            "dynamic",
        )
        for partition in set(partitions) - set(observation.get["parts"]):
            # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
            df.limit(0).write.mode("overwrite").parquet(
                files.join(self.path, f"{PARTITION_COLUMN}={partition}")
            )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self.part_of.cast("int"))

    def _for_writing(self, df: DataFrame) -> DataFrame:
        return with_settings(self._with_part(df), _CONCURRENT_WRITER_SETTINGS)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(PARTITION_COLUMN).options(
            **files.COMPACT_PARQUET_OPTIONS
        ).parquet(self.path)

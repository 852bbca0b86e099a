"""A Parquet sink that appends one streaming micro-batch at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesloom.runtime import files

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch id. `schema` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str

    def put(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch to its partition and read it back.

        The partition is overwritten, so retrying a batch does not create duplicates.
        """
        partition_path = files.join(self.path, f"{BATCH_COLUMN}={batch_id}")
        df.write.mode("overwrite").parquet(partition_path)
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def read(self) -> DataFrame:
        """Read all batches, or return an empty DataFrame if none have been written."""
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(self.path).drop(BATCH_COLUMN)

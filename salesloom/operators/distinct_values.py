"""Exact distinct counts, with per-task memory that is independent of table size.

Spark's `count(DISTINCT ...)` over several columns holds every distinct value of a file split in
one task. This module first deduplicates within each batch, which is enough to limit skew from
frequent values, then removes the remaining duplicates with a partition count that scales with the
table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

VALUES_PER_TASK = 2_000_000


def count_distinct_values(df: DataFrame) -> dict[str, int]:
    """Count the distinct non-null values in each column."""

    def split_column_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, column in enumerate(batch.columns):
                non_null = column.drop_null()
                values = (
                    non_null if pa.types.is_nested(non_null.type) else non_null.unique()
                )
                columns = [pa.nulls(len(values), field.type) for field in batch.schema]
                columns[index] = values
                yield pa.record_batch(columns, names=batch.schema.names)

    renamed_df = df.toDF(*(f"value_{index}" for index in range(len(df.columns))))
    n_partitions = 1 + df.count() * len(df.columns) // VALUES_PER_TASK
    values_df = renamed_df.mapInArrow(
        split_column_values, renamed_df.schema.toNullable()
    )
    distinct_df = values_df.repartition(n_partitions, *renamed_df.columns).distinct()
    return dict(
        zip(df.columns, distinct_df.agg(*map(count, renamed_df.columns)).first())
    )

"""Canonicalize labels that differ only in case, leading or trailing spaces, or Unicode form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, min_by, struct
from pyspark.sql.types import StringType

from salesloom.operators.joins import lookup
from salesloom.runtime.scratch import materialize
from salesloom.runtime.shipping import ship_library


def with_most_common_spelling(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add `output_col` with the most frequent spelling of each row's label.

    Ties go to the lexicographically smallest spelling, and nulls are preserved. Spark has no
    Unicode normalization, so a Python UDF is required; it runs only on the distinct spellings.
    """
    ship_library(df.sparkSession)
    normalized_label = arrow_udf(_normalize_labels, StringType())(column)
    counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("_n_rows"))
    )
    spellings = materialize(counts.withColumn("_label", normalized_label))
    most_common = min_by(column, struct(-col("_n_rows"), column)).alias(output_col)
    mapping_df = lookup(
        spellings, spellings.groupBy("_label").agg(most_common), ["_label"]
    )
    return lookup(df, materialize(mapping_df.select(column, output_col)), [column])


def _normalize_labels(texts: pa.Array) -> pa.Array:
    labels = [
        unicodedata.normalize("NFC", text.strip(" ").lower())
        for text in texts.to_pylist()
    ]
    return pa.array(labels, pa.string())

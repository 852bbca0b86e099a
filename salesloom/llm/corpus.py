"""Column expressions and DataFrame helpers shared by all document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField

from salesloom.functions.names import quoted


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def digest(content: Column) -> Column:
    """Return a 128-bit hash of a string or binary column for use as a join key."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def row_key() -> Column:
    """Build the key that joins results to documents. Rows share it only if id and text match."""
    return digest(concat(concat_ws("", doc_id()), lit(":"), text_or_empty())).alias(
        "row_key"
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest the input columns in a `document` struct to avoid name collisions."""
    return docs.select(row_key(), struct(*map(quoted, docs.columns)).alias("document"))


def unwrap_with_text(keyed_docs: DataFrame, new_text: Column) -> DataFrame:
    """Undo `wrap_with_row_key`, updating `text` and `n_chars` where `new_text` is not null."""
    document = col("document")
    edited_text = col("edited")
    updates = {"text": edited_text, "n_chars": length(edited_text)}

    def restore_column(field: StructField) -> Column:
        original = document[field.name]
        if field.name not in updates or not isinstance(field.dataType, AtomicType):
            return original.alias(field.name)
        return coalesce(updates[field.name].cast(field.dataType), original).alias(
            field.name
        )

    fields = keyed_docs.schema["document"].dataType
    return keyed_docs.select(document, new_text.alias("edited")).select(
        *map(restore_column, fields)
    )


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once per row however often `fn` references it."""
    return transform(array(value), lambda x: fn(x))[0]


def sample_by_hash(df: DataFrame, n_rows: int, size: int, *key_cols: str) -> DataFrame:
    """Sample at most `size` of the `n_rows` rows by key hash, independently of partitioning."""
    key_hash = xxhash64(*key_cols)
    return (
        df.filter(pmod(key_hash, lit(max(n_rows, 1))) < 2 * size)
        .orderBy(key_hash)
        .limit(size)
    )

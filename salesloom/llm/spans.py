"""Merge, format, remove and replace document spans, using only built-in functions.

A span has a zero-based `start` offset and an exclusive `end` offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from salesloom.llm.corpus import (
    bind,
    wrap_with_row_key,
    text_or_empty,
    unwrap_with_text,
)
from salesloom.operators.joins import lookup


def merge_spans(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per `row_key`.

    A merged span takes `extra_columns` from its earliest input span, preferring the longest on ties.
    """
    window = Window.partitionBy("row_key").orderBy("start", desc("end"), *extra_columns)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_group_start = coalesce(col("start") > prev_max_end, lit(True))
    last_end = F.max("end").over(Window.partitionBy("row_key"))
    flagged = spans.withColumns(
        {"opens": is_group_start, "reach": prev_max_end, "last_end": last_end}
    )
    merged_end = coalesce(lead("reach").over(window), col("last_end"))
    merged = flagged.filter("opens").withColumn("run_end", merged_end)
    merged_span = struct("start", col("run_end").alias("end"), *extra_columns)
    return merged.groupBy("row_key").agg(
        sort_array(collect_list(merged_span)).alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as `kind:start:end,kind:start:end`."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by `spans`, which must be sorted."""

    def concat_gaps(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        return array_join(_map_gaps(spans, F.length(data), slice_bytes), "").cast(
            "binary"
        )

    return bind(data, concat_gaps)


def replace_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the code points covered by each span in `docs` with the span's `replacement`.

    `spans` has one row per span, keyed by its document's `row_key`. Spans may overlap.
    """
    merged_spans = col("spans")

    def apply_replacements(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            gap_characters = transform(
                sequence(start, end - 1), lambda index: characters[index]
            )
            return when(start < end, array_join(gap_characters, ""))

        gaps = _map_gaps(merged_spans, size(characters), slice_text)
        parts = zip_with(
            gaps, merged_spans.replacement, lambda a, b: concat_ws("", a, b)
        )
        return array_join(parts, "")

    docs_with_spans = lookup(
        wrap_with_row_key(docs), merge_spans(spans, "replacement"), ["row_key"]
    )
    characters = split(text_or_empty("document.text"), "")
    return unwrap_with_text(
        docs_with_spans,
        when(merged_spans.isNotNull(), bind(characters, apply_replacements)),
    )


def _map_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    starts = concat(array(lit(0)), spans.end)
    ends = concat(spans.start, array(length))
    return zip_with(starts, ends, func)

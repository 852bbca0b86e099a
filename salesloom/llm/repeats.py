"""Exact substring deduplication: remove long substrings that occur more than once in the corpus.

No global suffix array is built. Texts are split into content-defined segments (`anchors`), so that
identical windows are shuffled to the same task, where bucket-pointer refinement (`suffix_buckets`)
compares their actual bytes. Hashes are used only for partitioning, so the result is exact.

A segment with a unique anchor cannot contain a duplicate and is never shuffled. If an anchor is
skewed (too frequent for one task), its segments are deduplicated and split again using longer
anchors, up to the full window length.

Matches never cross document boundaries. All occurrences are removed, including the first, so
duplicate rows all become empty. Texts shorter than the window are unchanged.

A passage of many short words can be shorter than any practical byte window, so the same search can
optionally also run over windows of words, delimited by any ASCII whitespace. A duplicate passage
extends from the start of its first word to the end of its last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from salesloom.llm.anchors import (
    Segmenter,
    anchored_segments,
    anchored_word_segments,
    iter_segments,
)
from salesloom.llm.corpus import (
    bind,
    digest,
    doc_id,
    wrap_with_row_key,
    row_key,
    text_or_empty,
    unwrap_with_text,
)
from salesloom.llm.spans import remove_byte_spans, merge_spans
from salesloom.llm.suffix_buckets import (
    QGRAM_LENGTH,
    find_repeated_extents,
    find_repeated_word_extents,
)
from salesloom.llm.tasks import (
    Columns,
    as_columns,
    map_batches,
    map_groups,
    store,
    store_with_metric,
)
from salesloom.operators.joins import lookup
from salesloom.runtime.scratch import temporary_tables

WINDOW = 400
PASSAGE_WORDS = 50
GROUP_SIZE = 1024

_SEGMENT_COLUMNS = (
    "row_key",
    "start",
    "stretch",
    "anchor",
    "crowded",
    "lead",
    "weight",
    "data",
)
_SEGMENT_SCHEMA = (
    "row_key binary, start int, stretch int, anchor long, crowded boolean, lead int, "
    "weight long, data binary"
)


class _Window(NamedTuple):
    """The minimum match length, in bytes or in words."""

    length: int
    in_words: bool = False

    @property
    def cut(self) -> Segmenter:
        return anchored_word_segments if self.in_words else anchored_segments


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    group_size: int = GROUP_SIZE,
    passage_words: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal duplicate `spans` and remaining bytes (`kept`).

    Spans use UTF-8 byte offsets. `group_size` is the maximum number of segments per anchor sent to
    one task. If `passage_words` is set, an extra `passages` column holds the maximal spans of
    duplicate passages with at least that many words. It does not affect the other columns.
    """
    findings = _find_merged_repeats(docs, _Window(window), group_size)
    extra_cols = []
    if passage_words:
        passages = _find_merged_repeats(
            docs, _Window(passage_words, in_words=True), group_size
        )
        findings = findings.join(
            passages.withColumnRenamed("spans", "passages"), "row_key", "full"
        )
        extra_cols = [coalesce("passages", array()).alias("passages")]
    annotated = lookup(
        _select_text_bytes(docs), _with_shuffle_hash_hint(findings), ["row_key"]
    )
    spans = coalesce("spans", array())
    return annotated.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_byte_spans(col("data"), spans).alias("kept"),
        *extra_cols,
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    group_size: int = GROUP_SIZE,
    passage_words: int = 0,
) -> DataFrame:
    """Remove duplicate substrings from `docs` and drop rows that consist entirely of them.

    If `passage_words` is set, duplicate passages with at least that many words are removed too;
    both kinds are detected on the original input. Partially covered characters are removed whole,
    so texts stay valid UTF-8.
    """
    findings = _find_merged_repeats(docs, _Window(window), group_size)
    if passage_words:
        passages = _find_merged_repeats(
            docs, _Window(passage_words, in_words=True), group_size
        )
        findings = store(
            merge_spans(findings.union(passages).select("row_key", inline("spans")))
        )
    spans = col("spans")
    data = text_or_empty("document.text").cast("binary")
    annotated = lookup(
        wrap_with_row_key(docs), _with_shuffle_hash_hint(findings), ["row_key"]
    )
    has_remainder = spans.isNull() | (spans[0].end - spans[0].start < F.length(data))
    remainder = bind(
        data,
        lambda data: remove_byte_spans(data, _align_to_char_boundaries(data, spans)),
    )
    return unwrap_with_text(
        annotated.filter(has_remainder),
        when(spans.isNotNull(), remainder.cast("string")),
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key(), doc_id(), text_or_empty().cast("binary").alias("data")
    )


def _find_merged_repeats(
    docs: DataFrame, window: _Window, group_size: int
) -> DataFrame:
    """Materialise `row_key` and maximal `spans` for the texts that contain a duplicate window."""
    length = window.length
    qgram_length, unit = (1, "words") if window.in_words else (QGRAM_LENGTH, "bytes")
    if not 3 * qgram_length <= length <= 1 << 20:
        raise ValueError(
            f"The window must have between {3 * qgram_length} and {1 << 20} {unit}."
        )
    texts = _select_text_bytes(docs).filter(F.length("data") >= length)
    weighted = texts.select("row_key", "data", lit(1).cast("long").alias("weight"))
    anchor_lengths = (length // 3, length - 2 * qgram_length, length, length)
    with temporary_tables() as keep:
        spans = _find_repeated_spans(weighted, window, anchor_lengths, group_size)
        return keep(store(merge_spans(spans.distinct())))


def _with_shuffle_hash_hint(findings: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with `findings` as the build side.

    Findings grow with the corpus, so they are never broadcast. They are still much smaller than
    the texts, and a hash join avoids sorting the texts.
    """
    return findings.hint("shuffle_hash")


def _find_repeated_spans(
    texts: DataFrame, window: _Window, anchor_lengths: Sequence[int], group_size: int
) -> DataFrame:
    """Return overlapping spans covering all duplicates, counting each text `weight` times."""
    anchor_length, *next_lengths = anchor_lengths
    is_skewed = col("n_segments") > group_size if next_lengths else lit(False)
    segments, has_skew = store_with_metric(
        _find_shared_segments(texts, window, anchor_length, is_skewed),
        "bool_or(crowded)",
    )
    compare = partial(_compare_segments, window=window)
    spans = map_groups(
        segments.filter("NOT crowded"),
        "anchor",
        compare,
        "row_key binary, start int, end int",
    )
    if not has_skew:
        return spans

    skewed_segments = segments.filter("crowded")
    if window.in_words and anchor_length == window.length:
        skewed_segments = _normalize_whitespace(skewed_segments)
    skewed_segments = skewed_segments.withColumn("segment", digest(col("data")))
    grouped = skewed_segments.groupBy(col("segment").alias("row_key"), "data")
    deduped = store(grouped.agg(F.sum("weight").alias("weight")))
    segment_spans = store(
        merge_spans(_find_repeated_spans(deduped, window, next_lengths, group_size))
    )
    joined = skewed_segments.join(
        segment_spans.withColumnRenamed("row_key", "segment"), "segment"
    )
    text_spans = joined.withColumn("span", explode("spans")).selectExpr(
        "row_key", "start + span.start AS start", "start + span.end + stretch AS end"
    )
    return spans.unionByName(text_spans)


def _normalize_whitespace(segments: DataFrame) -> DataFrame:
    """Collapse whitespace so that single-window segments with the same words compare equal.

    Such a segment matches either in full or not at all, so the removed bytes can be added to its
    `stretch` to preserve the end offset.
    """
    data = regexp_replace(col("data").cast("string"), r"[\x20\x09-\x0D]+", " ").cast(
        "binary"
    )
    stretch = col("stretch") + F.length("data") - F.length(data)
    return segments.withColumns({"data": data, "stretch": stretch})


def _find_shared_segments(
    texts: DataFrame, window: _Window, anchor_length: int, is_skewed: Column
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segment_kwargs = {"window": window, "anchor_length": anchor_length}
    schema = "row_key binary, weight long, anchor long, n long"
    anchors = store(
        map_batches(texts, partial(_count_anchors, **segment_kwargs), schema)
    )
    totals = anchors.groupBy("anchor").agg(
        F.sum("n").alias("n_segments"),
        F.sum(col("n") * col("weight")).alias("n_occurrences"),
    )
    shared = store(
        totals.filter("n_occurrences > 1").select("anchor", is_skewed.alias("crowded"))
    )
    anchors_by_row = (
        anchors.join(shared, "anchor")
        .groupBy("row_key")
        .agg(
            collect_set("anchor").alias("shared"),
            collect_set(when(col("crowded"), col("anchor"))).alias("crowded"),
        )
    )
    candidates = texts.join(_with_shuffle_hash_hint(store(anchors_by_row)), "row_key")
    return map_batches(
        candidates, partial(_extract_segments, **segment_kwargs), _SEGMENT_SCHEMA
    )


def _count_anchors(
    batch: pa.RecordBatch, window: _Window, anchor_length: int
) -> Columns:
    anchor_counts = [
        (row, *np.unique(chunk.anchors, return_counts=True))
        for row, data in enumerate(batch["data"].to_pylist())
        for chunk in window.cut(data, window.length, anchor_length)
    ]
    if not anchor_counts:
        return as_columns(("row_key", "weight", "anchor", "n"), [])
    rows, anchors, counts = zip(*anchor_counts)
    row_indices = np.repeat(rows, list(map(len, anchors)))
    return {
        "row_key": batch["row_key"].take(row_indices),
        "weight": batch["weight"].take(row_indices),
        "anchor": np.concatenate(anchors),
        "n": np.concatenate(counts),
    }


def _extract_segments(
    batch: pa.RecordBatch, window: _Window, anchor_length: int
) -> Columns:
    """Extract the segments with a shared anchor, collapsing consecutive duplicates.

    Periodic text produces runs of identical segments. Each run becomes one row, whose `stretch` is
    the distance between its first and last start offsets.
    """
    rows = []
    for record in batch.to_pylist():
        key = record["row_key"]
        data = record["data"]
        weight = record["weight"]
        shared = set(record["shared"])
        skewed = set(record["crowded"])
        previous, run_start, run_weight = None, 0, 0
        segments = iter_segments(data, window.length, anchor_length, window.cut)
        for anchor, start, end, lead in segments:
            if anchor not in shared:
                previous = None
                continue
            segment = data[start:end]
            if segment == previous:
                rows.pop()
            else:
                previous = segment
                run_start = start
                run_weight = 0
            run_weight += weight
            stretch = start - run_start
            rows.append(
                (
                    key,
                    run_start,
                    stretch,
                    anchor,
                    anchor in skewed,
                    lead,
                    run_weight,
                    segment,
                )
            )
    return as_columns(_SEGMENT_COLUMNS, rows)


def _compare_segments(batch: pa.RecordBatch, window: _Window) -> Columns:
    encoded = batch["data"].dictionary_encode()
    unique_segments = encoded.dictionary.to_pylist()
    segment_ids = encoded.indices.to_numpy()
    if window.in_words:
        starts, ends = find_repeated_word_extents(unique_segments, window.length)
    else:
        leads = np.empty(len(unique_segments), np.int64)
        leads[segment_ids] = batch["lead"].to_numpy()
        starts, ends = find_repeated_extents(
            unique_segments, leads.tolist(), window.length
        )

    # Identical segments were sorted only once, so mark them as fully duplicated here.
    is_duplicate = np.bincount(segment_ids, batch["weight"].to_numpy()) > 1
    starts[is_duplicate], ends[is_duplicate] = (
        0,
        np.array(list(map(len, unique_segments)))[is_duplicate],
    )

    matched_rows = np.flatnonzero(ends[segment_ids])
    offsets = batch["start"].to_numpy()[matched_rows]
    return {
        "row_key": batch["row_key"].take(matched_rows),
        "start": offsets + starts[segment_ids[matched_rows]],
        "end": offsets
        + ends[segment_ids[matched_rows]]
        + batch["stretch"].to_numpy()[matched_rows],
    }


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        candidates = array(*(offset + step * distance for distance in range(4)))
        return F.filter(
            candidates, lambda i: ~F.hex(substring(data, i + 1, 1)).rlike("^[89AB]")
        )[0]

    return transform(
        spans,
        lambda span: struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        ),
    )

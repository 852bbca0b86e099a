"""Group near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within Hamming distance `radius` match on at least two of `radius + 2` bit blocks, so
only those that share a pair of blocks are compared, using bit-sliced counters. Fingerprints are
deduplicated first, oversized buckets are split on the bits that vary within them, and each task
returns a spanning forest instead of all matching pairs. These steps preserve connectivity.

A text with no words has fingerprint zero and is matched like any other. A row with a null `doc_id`
is grouped but never supplies the `component_id`, which is null if all ids in the group are null.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from salesloom.llm.bit_slices import bits, find_close_pairs
from salesloom.llm.components import connected_components, find_local_roots
from salesloom.llm.corpus import doc_id, wrap_with_row_key, row_key, text_or_empty
from salesloom.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    store,
    store_with_metric,
)
from salesloom.operators.joins import lookup, union_all
from salesloom.runtime.scratch import temporary_tables

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_SIZE = 4096

_SEED = 42
_HASHES_AT_ONCE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id)."""
    with temporary_tables() as keep:
        members = _assign_groups(docs, shingle_words, radius, bucket_size)
        component_ids = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return keep(lookup(members, component_ids, ["root"]).drop("root", "row_key"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep each group's row with the smallest id, unchanged, breaking ties deterministically."""
    with temporary_tables() as keep:
        members = _assign_groups(docs, shingle_words, radius, bucket_size)
        sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
        first_per_group = members.groupBy("root").agg(
            F.min(sort_key).row_key.alias("row_key")
        )
        selected_keys = keep(store(first_per_group.select("row_key")))
    # Rows with the same id and text share a key; partial aggregation merges them before the shuffle.
    tiebreaker = to_json(col("document").dropFields("text"))
    deduplicated = (
        wrap_with_row_key(docs)
        .groupBy("row_key")
        .agg(min_by("document", tiebreaker).alias("document"))
    )
    return deduplicated.join(selected_keys, "row_key", "left_semi").select("document.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are
    lowercased, and words are split only on ASCII whitespace. A text with fewer than `shingle_words`
    words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hash_iter = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bit_counts += bits(hashes[start : start + _HASHES_AT_ONCE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.int64)[0]
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges `a`, `b` that transitively connect all distinct fingerprints within `radius`."""
    fingerprint_col = col("fingerprint")
    buckets = [
        xxhash64(lit(mask), fingerprint_col.bitwiseAND(lit(mask)))
        for mask in _bucket_masks(radius)
    ]
    entries = fingerprints.select(
        fingerprint_col, explode(array(*buckets)).alias("bucket")
    )
    rebucketed = _split_oversized_buckets(entries, radius, max(bucket_size, 2**radius))
    return map_groups(
        rebucketed, "bucket", partial(_spanning_forest, radius=radius), "a long, b long"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's fingerprint, with the smallest fingerprint in its group as `root`."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return {
            "row_key": batch["row_key"],
            "doc_id": batch["doc_id"],
            "fingerprint": fingerprints,
        }

    texts = docs.select(
        row_key(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    rows = store(
        map_batches(
            texts, compute_fingerprints, "row_key binary, doc_id long, fingerprint long"
        )
    )
    edges = link_fingerprints(
        rows.select("fingerprint").distinct(), radius, bucket_size
    )
    with_roots = lookup(
        rows, connected_components(edges).toDF("fingerprint", "root"), ["fingerprint"]
    )
    return store(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _bucket_masks(radius: int) -> list[int]:
    blocks = np.array_split(np.uint64(1) << np.arange(64, dtype=np.uint64), radius + 2)
    return [
        int((a.sum() | b.sum()).astype(np.int64)) for a, b in combinations(blocks, 2)
    ]


def _split_oversized_buckets(
    entries: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Recursively split buckets until each has at most `bucket_size` entries.

    The bits that vary within an oversized bucket are assigned round-robin to `radius + 1` blocks,
    and each block defines a new set of smaller buckets. Fingerprints within `radius` match on at
    least one block, so they still share a bucket.
    """
    n_blocks = radius + 1
    bit_positions_sql = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    masks_sql = f"""transform(sequence(0, {radius}), block -> aggregate(
        filter({bit_positions_sql}, (place, number) -> number % {n_blocks} = block),
        0L, (mask, place) -> mask | shiftleft(1L, place)))"""
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("n"),
        expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    oversized, n_oversized = store_with_metric(
        bucket_stats.filter(col("n") > bucket_size).selectExpr(
            "bucket", f"{masks_sql} AS masks"
        ),
        "count(*)",
    )
    if not n_oversized:
        return entries
    with_masks = store(lookup(entries, oversized, ["bucket"]))
    rebucketed = with_masks.withColumn("mask", explode("masks")).selectExpr(
        "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
    )
    within_limit = with_masks.filter("masks IS NULL").drop("masks")
    return union_all(
        [within_limit, _split_oversized_buckets(rebucketed, radius, bucket_size)]
    )


def _spanning_forest(batch: pa.RecordBatch, radius: int) -> Columns:
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    pairs = find_close_pairs(fingerprints.view(np.uint64), bucket_ends, radius)
    roots = distinct[
        find_local_roots(len(distinct), ((node_ids[i], node_ids[j]) for i, j in pairs))
    ]
    is_non_root = roots != distinct
    return {"a": distinct[is_non_root], "b": roots[is_non_root]}

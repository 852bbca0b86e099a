"""Find repeated windows in byte strings by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
Suffixes are first bucketed by their leading q-gram. A suffix's pointer is the start index of its
bucket in the suffix array. Each refinement sorts a bucket by the pointers of the suffixes at a
given offset. The next refinement uses the updated pointers, which doubles the sorted prefix length.

Only every q-th suffix is sorted. This is sufficient because the caller aligns the strings so that
equal windows start at the same offset modulo q. For word windows, suffixes start at word boundaries
and words replace q-grams.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from salesloom.llm.anchors import word_bounds

QGRAM_LENGTH = 8


def find_repeated_extents(
    segments: Sequence[bytes], anchor_offsets: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the first repeated window and the end of the last in each segment.

    The end is 0 for a segment with no repeated window. Equal windows must be at the same position
    relative to their segments' `anchor_offsets`.
    """
    paddings = [-anchor_offset % QGRAM_LENGTH for anchor_offset in anchor_offsets]
    padded = [
        b"".join(
            (bytes(left_pad), segment, bytes(-(left_pad + len(segment)) % QGRAM_LENGTH))
        )
        for left_pad, segment in zip(paddings, segments)
    ]
    padded_starts = np.cumsum([0, *map(len, padded)])[:-1]
    segment_starts = padded_starts + paddings
    lengths = np.array([len(segment) for segment in segments])
    text = b"".join(padded)
    qgrams = np.ndarray(len(text) - QGRAM_LENGTH + 1, ">u8", text, strides=(1,))

    # Every window fully covers at least this many aligned q-grams, regardless of its start offset.
    depth = (window - QGRAM_LENGTH + 1) // QGRAM_LENGTH
    pointers, tied_suffixes = build_bucket_pointers(
        qgrams[::QGRAM_LENGTH].astype(np.uint64), depth
    )
    segment_ids = (
        np.searchsorted(padded_starts, tied_suffixes * QGRAM_LENGTH, side="right") - 1
    )
    suffix_offsets = tied_suffixes * QGRAM_LENGTH - segment_starts[segment_ids]
    max_starts = lengths[segment_ids] - window

    # The final refinement compares the window's remaining bytes before and after those q-grams.
    edge_offsets = [
        0,
        *range(window - QGRAM_LENGTH, (depth - 1) * QGRAM_LENGTH, -QGRAM_LENGTH),
    ]
    starts = lengths.copy()
    ends = np.zeros_like(lengths)
    for shift in range(QGRAM_LENGTH):
        in_segment = np.flatnonzero(
            (suffix_offsets >= shift) & (suffix_offsets - shift <= max_starts)
        )
        suffixes = tied_suffixes[in_segment]
        keys = [
            qgrams[suffixes * QGRAM_LENGTH - shift + offset].astype(np.uint64)
            for offset in edge_offsets
        ]
        duplicates = in_segment[_find_duplicate_positions([*keys, pointers[suffixes]])]
        np.minimum.at(
            starts, segment_ids[duplicates], suffix_offsets[duplicates] - shift
        )
        np.maximum.at(
            ends, segment_ids[duplicates], suffix_offsets[duplicates] - shift + window
        )
    return starts, ends


def find_repeated_word_extents(
    segments: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `find_repeated_extents`, for windows of `window` words, ignoring whitespace differences."""
    lengths = np.array([len(segment) for segment in segments])
    segment_starts = np.cumsum(lengths + 1) - lengths - 1
    text = b" ".join(segments)
    word_starts, word_ends = word_bounds(text)
    segment_ids = np.searchsorted(segment_starts, word_starts, side="right") - 1

    word_ids = (
        pa.array(text.split(), pa.binary()).dictionary_encode().indices.to_numpy()
    )
    pointers, tied_suffixes = build_bucket_pointers(word_ids, window)
    in_bounds = tied_suffixes[tied_suffixes + window <= len(word_ids)]
    in_segment = in_bounds[
        segment_ids[in_bounds] == segment_ids[in_bounds + window - 1]
    ]
    duplicates = in_segment[_find_duplicate_positions([pointers[in_segment]])]

    starts = lengths.copy()
    ends = np.zeros_like(lengths)
    np.minimum.at(
        starts,
        segment_ids[duplicates],
        word_starts[duplicates] - segment_starts[segment_ids[duplicates]],
    )
    np.maximum.at(
        ends,
        segment_ids[duplicates],
        word_ends[duplicates + window - 1] - segment_starts[segment_ids[duplicates]],
    )
    return starts, ends


def build_bucket_pointers(
    qgrams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `qgrams` by their first `depth` entries.

    Returns each suffix's bucket pointer, and the suffixes that still share a bucket.
    """
    pointers = np.zeros(len(qgrams) + depth, np.int64)
    # Positions past the end get a sentinel that sorts before every suffix.
    pointers[len(qgrams) :] = -1
    tied_suffixes = _split_buckets(pointers, np.arange(len(qgrams)), qgrams)
    return pointers[: len(qgrams)], _refine_buckets(pointers, tied_suffixes, 1, depth)


def _refine_buckets(
    pointers: np.ndarray, tied_suffixes: np.ndarray, sorted_depth: int, depth: int
) -> np.ndarray:
    if sorted_depth == depth or not len(tied_suffixes):
        return tied_suffixes
    offset = min(sorted_depth, depth - sorted_depth)
    keys = pointers[tied_suffixes] * len(pointers) + pointers[tied_suffixes + offset]
    return _refine_buckets(
        pointers,
        _split_buckets(pointers, tied_suffixes, keys),
        sorted_depth + offset,
        depth,
    )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by key, updating `pointers` in place; return the suffixes that are still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    old_pointers = pointers[suffixes]
    is_run_start = _differs_from_previous(keys[order])
    indices = np.arange(len(suffixes))
    run_starts = np.maximum.accumulate(indices * is_run_start)
    bucket_starts = np.maximum.accumulate(
        indices * _differs_from_previous(old_pointers)
    )
    pointers[suffixes] = old_pointers + run_starts - bucket_starts
    return suffixes[_in_non_singleton_run(is_run_start)]


def _find_duplicate_positions(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices whose composite key occurs more than once."""
    order = np.lexsort(keys)
    is_run_start = np.logical_or.reduce(
        [_differs_from_previous(key[order]) for key in keys]
    )
    return order[_in_non_singleton_run(is_run_start)]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _in_non_singleton_run(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))

"""Split a byte string into segments so that identical windows share the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (its minimizer). A segment
spans the consecutive windows that are anchored at the same substring occurrence. Window and
anchor lengths are measured in bytes or in words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)
_WINDOW_BATCH_SIZE = 1 << 16
_IS_SPACE = bytes(bytes([code]).isspace() for code in range(256))


class Segments(NamedTuple):
    """Segments as parallel arrays. `leads` holds each anchor's offset within its segment."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


Segmenter = Callable[[bytes, int, int], Iterator[Segments]]


def anchored_segments(
    data: bytes, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield segments in bounded-size batches. Every window belongs to exactly one segment."""
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        ngrams = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,))
        yield _build_segments(
            _extend_hashes(ngrams, 8, anchor_length), offset, window, anchor_length
        )


def anchored_word_segments(
    data: bytes, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Like `anchored_segments`, with lengths and `leads` in words. Starts and ends are in bytes."""
    starts, ends = word_bounds(data)
    for offset in range(0, len(starts) - window + 1, _WINDOW_BATCH_SIZE):
        last_idx = min(offset + _WINDOW_BATCH_SIZE + window - 1, len(ends)) - 1
        words = data[starts[offset] : ends[last_idx]].split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        batch = _build_segments(
            _extend_hashes(hashes, 1, anchor_length), offset, window, anchor_length
        )
        yield Segments(
            batch.anchors, starts[batch.starts], ends[batch.ends - 1], batch.leads
        )


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in `data.split()`."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer((b" %b " % data).translate(_IS_SPACE), bool))
    )
    return boundaries[::2], boundaries[1::2]


def iter_segments(
    data: bytes,
    window: int,
    anchor_length: int,
    segmenter: Segmenter = anchored_segments,
) -> Iterator[tuple[int, ...]]:
    """Yield an (anchor, start, end, anchor offset) tuple for each segment from `segmenter`."""
    for batch in segmenter(data, window, anchor_length):
        yield from zip(*(column.tolist() for column in batch))


def _build_segments(
    hashes: np.ndarray, offset: int, window: int, anchor_length: int
) -> Segments:
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    bounds = np.concatenate(
        ([0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)])
    )
    positions = (minimizers[bounds[:-1]] & _POSITION_MASK).view(np.int64)
    anchors = hashes[positions].view(np.int64)
    return Segments(
        anchors,
        offset + bounds[:-1],
        offset + bounds[1:] + window - 1,
        positions - bounds[:-1],
    )


def _extend_hashes(
    hashes: np.ndarray, current_length: int, target_length: int
) -> np.ndarray:
    """Combine substring hashes of `current_length` into substring hashes of `target_length`."""
    for step in _doubling_steps(current_length, target_length):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIER


def _doubling_steps(current_length: int, target_length: int) -> Iterator[int]:
    while current_length < target_length:
        step = min(current_length, target_length - current_length)
        yield step
        current_length += step

"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into bit planes: plane `b` holds bit `b` of every fingerprint, and each
word of a plane covers a block of 64 fingerprints, one per lane. The distance counters use the same
layout, so a few bitwise operations update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_PROBE_BATCH_SIZE = 2048


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs `i < j < ends[i]` within Hamming distance `radius`."""
    planes = _to_bit_planes(fingerprints)
    indices = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    for start in range(0, len(indices), _PROBE_BATCH_SIZE):
        probes, blocks = _blocks_to_scan(
            indices[start : start + _PROBE_BATCH_SIZE], ends
        )
        base = blocks * _LANES
        excluded = _first_lanes_mask(probes + 1 - base) | ~_first_lanes_mask(
            ends[probes] - base
        )
        scan_ids, match_masks = _scan_blocks(
            planes, fingerprints[probes], blocks, excluded, radius
        )
        hits, lanes = np.nonzero(bits(match_masks))
        yield probes[scan_ids[hits]], base[scan_ids[hits]] + lanes


def bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _LANES)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    transposed = np.ascontiguousarray(bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _blocks_to_scan(
    indices: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = (indices + 1) // _LANES
    counts = (ends[indices] - 1) // _LANES - starts + 1
    blocks = np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )
    return np.repeat(indices, counts), blocks


def _first_lanes_mask(counts: np.ndarray) -> np.ndarray:
    low_bits = (
        np.uint64(1) << np.clip(counts, 0, _LANES - 1).astype(np.uint64)
    ) - np.uint64(1)
    return np.where(counts >= _LANES, _ALL_LANES_MASK, low_bits)


def _scan_blocks(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block. Return the indices and lane masks of matching scans."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = np.zeros((counter_width, len(probes)), np.uint64)
    counter_bits[[bool(bias >> shift & 1) for shift in range(counter_width)]] = (
        _ALL_LANES_MASK
    )
    scan_ids = np.arange(len(probes))

    for plane in range(0, len(planes), 2):
        a, b = (
            planes[bit][blocks]
            ^ (probes >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES_MASK
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes into the lowest counter bit, producing one carry.
        half_sum = a ^ b
        carry = a & b | half_sum & counter_bits[0]
        counter_bits[0] ^= half_sum
        for counter_bit in counter_bits[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        excluded = excluded | carry

        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = excluded != _ALL_LANES_MASK
            scan_ids, probes, blocks = scan_ids[active], probes[active], blocks[active]
            counter_bits = counter_bits[:, active]
            excluded = excluded[active]
    return scan_ids, ~excluded

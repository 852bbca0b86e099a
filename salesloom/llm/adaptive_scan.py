"""Maximum inner product search with adaptive dimension sampling.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and
efficient distance comparison operations" (2023). For randomly rotated unit vectors, the squared
distance over the first `d` of `D` dimensions is the full squared distance times a
Beta(d/2, (D-d)/2) variable. After each block of dimensions, a hypothesis test prunes candidates
whose partial distance is too large for them to plausibly be in the query's top k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_CANDIDATE_BATCH_SIZE = 128
# Allow for rounding error in the float32 blocks so that ties are not pruned before exact scoring.
_PRUNING_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Original vectors, their norms, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: Sequence[np.ndarray]


class Matches(NamedTuple):
    """Parallel arrays of query indices, candidate ids and inner products."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> Matches:
        """Return the top `k` matches per query by score, breaking ties by smallest id."""
        order = np.lexsort((self.ids, -self.scores, self.queries))
        queries = self.queries[order]
        ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
        return Matches(*(column[order[ranks < k]] for column in self))


def scan_top_k(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    z_score: float,
) -> Matches:
    """Return each query's top `k` candidates that meet its minimum score, excluding its own id.

    A candidate is pruned if its partial distance is `z_score` standard deviations too large.
    """
    top_scores = np.repeat(min_scores[:, None], k, axis=1)
    matches = []
    for start in range(0, len(candidates.ids), _CANDIDATE_BATCH_SIZE):
        batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
        query_idx, candidate_idx = prune_candidates(
            queries, min_scores, candidates, batch, z_score
        )
        scores = _inner_products(
            queries.originals, query_idx, candidates.originals[batch], candidate_idx
        )

        score_matrix = np.full((len(min_scores), _CANDIDATE_BATCH_SIZE), -np.inf)
        score_matrix[query_idx, candidate_idx] = scores
        top_scores = np.partition(np.hstack([top_scores, score_matrix]), -k, axis=1)[
            :, -k:
        ]
        min_scores = top_scores[:, 0]
        is_match = scores >= min_scores[query_idx]
        matches.append(
            (
                query_idx[is_match],
                candidates.ids[batch][candidate_idx[is_match]],
                scores[is_match],
            )
        )
    return Matches(*map(np.concatenate, zip(*matches))).best(k)


def prune_candidates(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    batch: slice,
    z_score: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and batch-relative candidate indices of the pairs left after pruning."""
    # A pair meets the minimum score if its unit vectors are within this squared distance.
    radii = (
        2
        - 2 * (min_scores / queries.norms)[:, None] / candidates.norms[batch]
        + _PRUNING_TOLERANCE
    )
    is_eligible = (radii >= 0) & (queries.ids[:, None] != candidates.ids[batch])
    query_idx, candidate_idx = np.nonzero(is_eligible)
    radii = radii[is_eligible]
    distances = np.zeros(len(query_idx), np.float32)

    n_dimensions = queries.originals.shape[1]
    n_sampled = 0
    for query_block, candidate_block in zip(queries.blocks, candidates.blocks):
        differences = query_block.take(query_idx, axis=0)
        differences -= candidate_block[batch].take(candidate_idx, axis=0)
        distances += np.einsum("ij,ij->i", differences, differences)
        n_sampled += query_block.shape[1]
        active_idx = np.flatnonzero(
            distances
            <= radii * _max_distance_fraction(n_sampled, n_dimensions, z_score)
        )
        query_idx = query_idx[active_idx]
        candidate_idx = candidate_idx[active_idx]
        radii = radii[active_idx]
        distances = distances[active_idx]
    return query_idx, candidate_idx


def _max_distance_fraction(n_sampled: int, n_dimensions: int, z_score: float) -> float:
    """Return an upper confidence bound on the squared-distance share of `n_sampled` dimensions."""
    mean = n_sampled / n_dimensions
    return min(
        mean + z_score * math.sqrt(2 * mean * (1 - mean) / (n_dimensions + 2)), 1.0
    )


def _inner_products(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products in dimension order so equal vectors score the same in every task."""
    total = np.zeros(len(a_idx))
    for column_a, column_b in zip(a.T, b.T):
        total += column_a[a_idx] * column_b[b_idx]
    return total

"""Estimate a common period index from an unbalanced panel of series.

Each value is modelled as a series level times a period index, such that fitted and observed
totals match for every series and every period. Given the indices, the levels have a closed form,
which leaves a concave optimization problem with one unknown per period.

Each iteration takes a Newton step in a low-dimensional subspace, so it collects only a few values
per period. It also adds two search directions: the iterative proportional fitting correction,
which suits periods that share many series, and a correction along the maximum spanning tree of
the period graph, which suits periods that share few.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_element_at,
)

from salesloom.runtime.scratch import materialize
from salesloom.runtime.shipping import ship_library

_TOLERANCE = 2e-4
_MAX_PASSES = 500
_MAX_DIRECTIONS = 30

_LINK_SCHEMA = "a long, b long, strength double"


class _TreeEdge(NamedTuple):
    """A weighted edge from a period to its parent in the tree rooted at the first period."""

    period: int
    parent: int
    strength: float


def compute_period_index(
    cells: DataFrame,
    keys: Sequence[str],
    period_col: str,
    count_col: str,
    total_col: str,
) -> DataFrame:
    """Return `period_col, count_col, index` for each period.

    `cells` must have one row per series and period, with a positive total. The first period is the
    base and has index 1. Periods not connected to it through shared series get a null index.
    Periods are integers representing calendar units such as months. Driver-side work scales
    linearly with the number of periods, not with the data volume.
    """
    series = materialize(
        cells.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(period_col, count_col, total_col))).alias(
                "cells"
            )
        )
        .select("cells")
    )
    periods = (
        series.select(inline("cells"))
        .groupBy(period_col)
        .agg(F.sum(count_col).alias(count_col))
    )
    (base_period,) = periods.agg(F.min(period_col)).first()
    if base_period is None:
        return periods.withColumn("index", lit(None).cast("double"))

    connected_periods, tree = _build_spanning_tree(
        series, period_col, total_col, base_period
    )
    connected_series = series.filter(
        array_contains(lit(connected_periods), col("cells")[0][period_col])
    )
    index_map = map_from_arrays(
        lit(connected_periods),
        lit(np.exp(_solve_log_index(connected_series, connected_periods, tree))),
    )
    return periods.withColumn(
        "index", try_element_at(index_map, col(period_col).cast("long"))
    )


def _build_spanning_tree(
    series: DataFrame, period_col: str, total_col: str, base_period: int
) -> tuple[np.ndarray, list[_TreeEdge]]:
    """Return the sorted periods connected to `base_period` and their maximum spanning tree.

    Tree edges refer to periods by their position in the returned array.
    """
    cell_pairs = series.selectExpr(
        "inline(arrays_zip(cells, slice(cells, 2, size(cells))))"
    )
    a, b = col("a"), col("b")
    edges = (
        cell_pairs.toDF("a", "b")
        .filter(b.isNotNull())
        .groupBy(
            a[period_col].cast("long").alias("a"), b[period_col].cast("long").alias("b")
        )
        .agg(F.sum(1 / (1 / a[total_col] + 1 / b[total_col])).alias("strength"))
    )
    ship_library(series.sparkSession)
    forests = edges.mapInArrow(_maximum_spanning_forest, _LINK_SCHEMA).repartition(1)
    adjacency = defaultdict(list)
    for src, dst, weight in forests.mapInArrow(
        _maximum_spanning_forest, _LINK_SCHEMA
    ).collect():
        adjacency[src].append((dst, weight))
        adjacency[dst].append((src, weight))

    visited = [_TreeEdge(base_period, base_period, 0.0)]
    for node, parent, _ in visited:
        visited += [
            _TreeEdge(dst, node, weight)
            for dst, weight in adjacency[node]
            if dst != parent
        ]
    positions = {
        period: i for i, period in enumerate(sorted(edge.period for edge in visited))
    }
    tree = [
        _TreeEdge(positions[period], positions[parent], weight)
        for period, parent, weight in visited[1:]
    ]
    return np.array(list(positions)), tree


def _maximum_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Kruskal's algorithm incrementally over batches, retaining fewer edges than periods."""
    forest: list[pa.RecordBatch] = []
    for batch in batches:
        edges = pa.concat_batches([*forest, batch]).sort_by(
            [("strength", "descending")]
        )
        parents: dict[int, int] = {}
        keep_mask = []
        for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
            a = _find_root(parents, a)
            b = _find_root(parents, b)
            keep_mask.append(a != b)
            parents[a] = b
        forest = [edges.filter(pa.array(keep_mask, pa.bool_()))]
    yield from forest


def _find_root(parents: dict[int, int], period: int) -> int:
    while (parent := parents.get(period, period)) != period:
        parents[period], period = parents.get(parent, parent), parent
    return period


def _solve_log_index(
    series: DataFrame, periods: np.ndarray, tree: Sequence[_TreeEdge]
) -> np.ndarray:
    """Solve for each period's log index using damped subspace Newton steps."""
    log_index = np.zeros(len(periods))
    if not tree:
        return log_index
    # Indices usually change slowly, so start with a low-frequency cosine basis.
    angles = np.outer(
        np.linspace(0, np.pi, len(periods)), np.arange(1, _MAX_DIRECTIONS + 1)
    )
    directions = np.cos(angles)
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr((directions - directions[0])[1:, :_MAX_DIRECTIONS])[0]
        basis = np.pad(basis, ((1, 0), (0, 0)))
        residuals, hessian_diag, hessian_products = _residuals_and_derivatives(
            series, periods, log_index, basis
        )
        coefficients = np.linalg.solve(basis.T @ hessian_products, basis.T @ residuals)
        step = basis @ coefficients
        remaining_residuals = residuals - hessian_products @ coefficients
        corrections = [
            remaining_residuals / hessian_diag,
            _solve_on_tree(tree, remaining_residuals),
        ]
        step_size = np.ptp(step)
        if max(step_size, *map(np.ptp, corrections)) < _TOLERANCE:
            return log_index + step
        # This damping guarantees that each step improves the objective, so no line search is needed.
        log_index = log_index + step * (
            np.log1p(step_size) / step_size if step_size else 0
        )
        directions = np.column_stack([*corrections, step, basis])
    raise RuntimeError(f"The period index did not settle in {_MAX_PASSES} passes")


def _solve_on_tree(tree: Sequence[_TreeEdge], residuals: np.ndarray) -> np.ndarray:
    """Return the correction that would zero the residuals if the graph had only the tree's edges."""
    subtree_residuals = residuals.copy()
    correction = np.zeros(len(residuals))
    for period, parent, _ in reversed(tree):
        subtree_residuals[parent] += subtree_residuals[period]
    for period, parent, weight in tree:
        correction[period] = correction[parent] + subtree_residuals[period] / weight
    return correction


def _residuals_and_derivatives(
    series: DataFrame, periods: np.ndarray, log_index: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-period residuals, the Hessian diagonal and Hessian-vector products.

    Residuals are observed minus fitted totals. The other two are the derivatives of each fitted
    total with respect to the period's own log index and along each basis direction.
    """
    index, n_periods = np.exp(log_index), len(periods)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_periods, 2 + basis.shape[1]))
        for batch in batches:
            cells = batch.column("cells")
            period, n_rows, total = (
                field.to_numpy() for field in cells.flatten().flatten()
            )
            series_pos = np.repeat(
                np.arange(len(cells)), cells.value_lengths().to_numpy()
            )
            period_pos = np.searchsorted(periods, period)
            share = n_rows * index[period_pos]
            share /= np.bincount(series_pos, share)[series_pos]
            fitted = share * np.bincount(series_pos, total)[series_pos]
            sums[:, 0] += np.bincount(period_pos, total - fitted, n_periods)
            sums[:, 1] += np.bincount(
                period_pos, fitted * np.maximum(1 - share, 1e-16), n_periods
            )
            for column, direction in enumerate(basis.T, start=2):
                centered = (
                    direction[period_pos]
                    - np.bincount(series_pos, share * direction[period_pos])[series_pos]
                )
                sums[:, column] += np.bincount(period_pos, fitted * centered, n_periods)
        yield pa.record_batch({"place": np.arange(n_periods), "sums": list(sums)})

    totals_sql = ", ".join(
        f"sum(sums[{column}])" for column in range(2 + basis.shape[1])
    )
    partial_sums = series.mapInArrow(
        aggregate_partition, "place long, sums array<double>"
    )
    period_sums = sorted(
        partial_sums.groupBy("place").agg(expr(f"array({totals_sql})")).collect()
    )
    sums = np.array([values for _, values in period_sums])
    return sums[:, 0], sums[:, 1], sums[:, 2:]

"""Connected components, computed within a task for small graphs or distributed for large ones."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from salesloom.llm.tasks import store, store_with_metric
from salesloom.operators.joins import lookup
from salesloom.runtime.scratch import temporary_tables


def find_local_roots(
    n_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each node from 0 to `n_nodes - 1` to the smallest node in its component."""
    roots = np.arange(n_nodes)
    for a, b in edges:
        while (roots_differ := roots[a] != roots[b]).any():
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component.

    Root nodes are omitted. In each iteration, every node hooks onto its smallest neighbour, moves
    its other edges to that neighbour and pointer-jumps to its grandparent, halving long chains.
    High-degree nodes are pre-aggregated and their skewed joins can be split, so no single task
    collects all of a node's neighbours.
    """
    edge_cols = [greatest("a", "b").alias("node"), least("a", "b").alias("parent")]
    with temporary_tables() as keep:
        edges = store(
            input_edges.select(*edge_cols).filter("node != parent").distinct()
        )
        changed = True
        while changed:
            edges, changed = store_with_metric(_hook_and_jump(edges), "bool_or(moved)")
        return keep(edges.select("node", col("parent").alias("root")))


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("hook"))
    with_min_parent = lookup(edges.select("node", "parent"), min_parents, ["node"])
    with_grandparent = lookup(
        with_min_parent, min_parents.toDF("parent", "grandparent"), ["parent"]
    )

    is_min_parent = col("parent") == col("hook")
    src = when(is_min_parent, col("node")).otherwise(col("hook"))
    dst = coalesce("grandparent", "parent")
    changed = ~is_min_parent | col("grandparent").isNotNull()
    next_edges = with_grandparent.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("parent"),
        changed.alias("m"),
    )
    return next_edges.groupBy("node", "parent").agg(bool_or("m").alias("moved"))

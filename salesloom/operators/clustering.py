"""Deterministic k-means clustering of sparse feature vectors.

Vectors and centroids are stored with one row per coordinate, so no task has to hold all members or
all features. Sums use decimal arithmetic and sampling is hash-based, so the results do not depend
on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, sqrt, when

from salesloom.operators.joins import lookup
from salesloom.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

MAX_PASSES = 300
# Convergence threshold: the maximum fraction of members that are closer to another centroid.
MAX_MISPLACED = 0.005

# Squared distances up to this value are treated as rounding error between identical vectors.
_SAME_POINT = 1e-24


def segment(
    features_df: DataFrame,
    key: str,
    feature_column: str,
    value_column: str,
    n_segments: int,
) -> DataFrame:
    """Cluster members with k-means, returning `key`, `segment` and `distance` to the centroid.

    `features_df` has one row per member and feature, with `value_column` between -1 and 1. Missing
    features are 0. The result has `n_segments` non-empty segments, or one per distinct vector if
    there are fewer, numbered from 1 in order of their smallest key. Raises `RuntimeError` if the
    fit does not converge.
    """
    with temporary_tables() as keep:
        points_df = materialize(
            features_df.select(key, feature_column, value_column).toDF(
                "member", "feature", "x"
            )
        )
        assignments_df = points_df.select("member").distinct().withColumn("own", lit(0))
        cluster_sizes = {0: assignments_df.count()}
        if not cluster_sizes[0]:
            return keep(
                assignments_df.selectExpr("member", "0L", "0D").toDF(
                    key, "segment", "distance"
                )
            )

        for iteration in range(MAX_PASSES):
            distances_df, (n_misassigned, seed_point, *counts) = (
                materialize_with_metrics(
                    _find_nearest_centroids(points_df, assignments_df, cluster_sizes),
                    "count_if(nearest != own)",
                    _sample_initial_centroid(iteration),
                    *(f"count_if(nearest = {cluster})" for cluster in cluster_sizes),
                )
            )
            is_fully_seeded = len(cluster_sizes) == n_segments or seed_point is None
            if (
                is_fully_seeded
                and all(counts)
                and n_misassigned <= MAX_MISPLACED * sum(counts)
            ):
                return keep(
                    _renumber_clusters(distances_df).withColumnRenamed("member", key)
                )

            cluster_sizes, assigned_cluster = dict(zip(cluster_sizes, counts)), col(
                "nearest"
            )
            empty_clusters = [
                cluster
                for cluster in range(n_segments)
                if not cluster_sizes.get(cluster)
            ]
            if empty_clusters and seed_point:
                assigned_cluster = when(
                    col("member") == seed_point.member, empty_clusters[0]
                ).otherwise(assigned_cluster)
                cluster_sizes |= {
                    empty_clusters[0]: 1,
                    seed_point.nearest: cluster_sizes[seed_point.nearest] - 1,
                }
            assignments_df = distances_df.select(
                "member", assigned_cluster.alias("own")
            )
            cluster_sizes = {
                cluster: size for cluster, size in cluster_sizes.items() if size
            }
    raise RuntimeError(f"The segments did not settle in {MAX_PASSES} passes")


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28, 26))"


def _sample_initial_centroid(seed: int) -> str:
    """Build SQL that samples a member weighted by its squared distance, as in k-means++."""
    uniform = f"(pmod(xxhash64(member, {seed}), {2**40}) + 0.5D) / {2**40}"
    priority = f"struct(least / -ln({uniform}), member)"
    return (
        f"max_by(struct(member, nearest), if(least > {_SAME_POINT}, {priority}, NULL))"
    )


def _find_nearest_centroids(
    points_df: DataFrame, assignments_df: DataFrame, cluster_sizes: Mapping[int, int]
) -> DataFrame:
    """Return each member's assigned cluster (`own`) and `nearest` cluster.

    `to_own` and `least` are the squared distances to the respective centroids.
    """
    assigned_points_df = points_df.join(assignments_df, "member")
    mean_exprs = [
        F.expr(
            f"double(sum({_cast_to_decimal(f'if(own = {cluster}, x, 0)')})) / {size} AS c{cluster}"
        )
        for cluster, size in cluster_sizes.items()
    ]
    centroids_df, squared_norms = materialize_with_metrics(
        assigned_points_df.groupBy("feature").agg(*mean_exprs),
        *(
            f"sum({_cast_to_decimal(f'c{cluster} * c{cluster}')})"
            for cluster in cluster_sizes
        ),
    )

    def build_squared_distance_sql(cluster: int, squared_norm: object) -> str:
        """Build SQL that adjusts the centroid's squared norm for the features a member has."""
        centroid = f"c{cluster}"
        squared_diff = _cast_to_decimal(f"(x - {centroid}) * (x - {centroid})")
        centroid_squared = _cast_to_decimal(f"{centroid} * {centroid}")
        return f"greatest(double(sum({squared_diff} - {centroid_squared}) + {squared_norm:f}BD), 0)"

    squared_distances_sql = ", ".join(
        map(build_squared_distance_sql, cluster_sizes, squared_norms)
    )
    cluster_ids_sql = f"array({', '.join(map(str, cluster_sizes))})"
    return (
        lookup(assigned_points_df, centroids_df, ["feature"])
        .groupBy("member", "own")
        .agg(F.expr(f"array({squared_distances_sql}) AS squares"))
        .selectExpr(
            "member",
            "own",
            f"{cluster_ids_sql}[array_position(squares, array_min(squares)) - 1] AS nearest",
            f"squares[array_position({cluster_ids_sql}, own) - 1] AS to_own",
            "array_min(squares) AS least",
        )
    )


def _renumber_clusters(assignments_df: DataFrame) -> DataFrame:
    min_key_rows = (
        assignments_df.groupBy("own").agg(F.min("member").alias("first")).collect()
    )
    sorted_clusters = [
        row.own for row in sorted(min_key_rows, key=lambda row: row["first"])
    ]
    segment_id = array_position(lit(sorted_clusters), col("own"))
    return assignments_df.select(
        "member", segment_id.alias("segment"), sqrt("to_own").alias("distance")
    )

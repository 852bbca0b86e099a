"""Solve small systems of linear equations, one per row, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    element_at,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

# With a unit diagonal, a pivot is the fraction of variance unexplained by the preceding variables.
_MIN_PIVOT = 1e-10


def solve_linear_system(augmented_matrix: Column) -> Column:
    """Return the solution array, with all entries null if the equations are linearly dependent.

    `augmented_matrix` is an array of rows, each ending with its right-hand side. The coefficients
    must form a correlation matrix, for which Gauss-Jordan elimination needs no row swaps.
    """

    def eliminate_column(matrix: Column, pivot_idx: Column) -> Column:
        pivot = when(
            matrix[pivot_idx][pivot_idx] > _MIN_PIVOT, matrix[pivot_idx][pivot_idx]
        )

        def reduce_row(row: Column, row_idx: Column) -> Column:
            def reduce_entry(value: Column, pivot_row_value: Column) -> Column:
                scaled = pivot_row_value / pivot
                return when(row_idx == pivot_idx, scaled).otherwise(
                    value - row[pivot_idx] * scaled
                )

            return zip_with(row, matrix[pivot_idx], reduce_entry)

        return transform(matrix, reduce_row)

    pivot_indices = sequence(lit(0), size(augmented_matrix) - 1)
    reduced = aggregate(
        pivot_indices, augmented_matrix.cast("array<array<double>>"), eliminate_column
    )
    return transform(reduced, lambda row: element_at(row, -1))

"""An inverted-file (IVF) index whose lists store randomly rotated vectors in column blocks.

Rows are excluded if their id is null, or their vector is null, empty, all zeros or contains a null
or non-finite component. Rows are deduplicated by id and vector. Shorter vectors are zero-padded to
the length of the longest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from salesloom.llm.adaptive_scan import Vectors
from salesloom.llm.corpus import sample_by_hash
from salesloom.llm.tasks import Columns, map_batches, store, store_with_metric
from salesloom.runtime.scratch import temporary_tables

TRAINING_SIZE = 32_768

_BLOCK_COLUMNS = 16
_TRAINING_ROWS_PER_LIST = 16
_TRAINING_PASSES = 10
_ROW_BATCH_SIZE = 4096
_SEED = 0


@dataclass(frozen=True)
class Quantizer:
    """A random rotation matrix and each inverted list's unit centroid in the rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    def prepare(self, ids: pa.Array, vectors: pa.Array) -> Vectors:
        raw_vectors = as_matrix(vectors, len(self.rotation))
        norms = np.hypot.reduce(np.abs(raw_vectors), axis=1)
        rotated = ((raw_vectors / norms[:, None]) @ self.rotation).astype(np.float32)
        blocks = np.hsplit(
            rotated, range(_BLOCK_COLUMNS, len(self.rotation), _BLOCK_COLUMNS)
        )
        return Vectors(
            ids.to_numpy(), raw_vectors, norms, list(map(np.ascontiguousarray, blocks))
        )

    def affinities(self, vectors: Vectors) -> np.ndarray:
        """Return the cosine similarity of each vector to each list centroid."""
        return np.hstack(vectors.blocks) @ self.centres.T

    @property
    def block_names(self) -> list[str]:
        return [
            f"block_{start}" for start in range(0, len(self.rotation), _BLOCK_COLUMNS)
        ]

    def read(self, rows: pa.Table) -> Vectors:
        """Convert index rows to `Vectors`."""
        blocks = [
            rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            for name in self.block_names
        ]
        raw_vectors = as_matrix(rows["vector"].combine_chunks(), len(self.rotation))
        return Vectors(
            rows["vec_id"].to_numpy(), raw_vectors, rows["norm"].to_numpy(), blocks
        )


@dataclass(frozen=True)
class VectorIndex:
    """A quantizer and a materialized table of `list_id`, `vec_id`, `vector`, `norm` and blocks."""

    quantizer: Broadcast[Quantizer]
    rows: DataFrame


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the distinct valid `vec_id` and `embedding` pairs as `vec_id` and `vector`."""
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).distinct()


def build_index(
    embeddings: DataFrame, training_size: int = TRAINING_SIZE
) -> VectorIndex:
    """Index all valid rows, fitting the quantizer on at most `training_size` of them.

    The number of lists is about the square root of the row count, capped based on the sample size.
    """
    with temporary_tables() as keep:
        shape_expr = "array(count(*), coalesce(max(size(vector)), 1))"
        vectors, (n_rows, n_dimensions) = store_with_metric(
            select_valid_vectors(embeddings), shape_expr
        )
        sample = sample_by_hash(
            vectors, n_rows, training_size, "vec_id", "vector"
        ).toArrow()
        n_lists = max(
            min(math.isqrt(n_rows), len(sample) // _TRAINING_ROWS_PER_LIST), 1
        )
        local_quantizer = _fit_quantizer(sample, n_dimensions, n_lists)
        quantizer = embeddings.sparkSession.sparkContext.broadcast(local_quantizer)

        def assign_to_lists(batch: pa.RecordBatch) -> Columns:
            prepared = quantizer.value.prepare(batch["vec_id"], batch["vector"])
            return {
                "list_id": quantizer.value.affinities(prepared).argmax(axis=1),
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "norm": prepared.norms,
                **dict(
                    zip(quantizer.value.block_names, map(as_lists, prepared.blocks))
                ),
            }

        blocks_ddl = "".join(
            f", {name} array<float>" for name in local_quantizer.block_names
        )
        schema = (
            f"list_id int, vec_id long, vector array<double>, norm double{blocks_ddl}"
        )
        return VectorIndex(
            quantizer, keep(store(map_batches(vectors, assign_to_lists, schema)))
        )


def as_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > n_dimensions:
        raise ValueError(
            f"A vector has more than the index's {n_dimensions} dimensions."
        )
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _fit_quantizer(sample: pa.Table, n_dimensions: int, n_lists: int) -> Quantizer:
    """Fit spherical k-means on distinct unit vectors, so that duplicates get no extra centroids."""
    rng = np.random.default_rng(_SEED)
    rotation = np.linalg.qr(rng.standard_normal((n_dimensions, n_dimensions)))[0]
    unfitted = Quantizer(rotation, np.zeros((1, n_dimensions), np.float32))
    if not len(sample):
        return unfitted
    prepared = unfitted.prepare(*(column.combine_chunks() for column in sample.columns))
    unit_vectors = np.unique(np.hstack(prepared.blocks), axis=0)
    centroids = rng.permutation(unit_vectors)[:n_lists]
    batches = np.split(
        unit_vectors, range(_ROW_BATCH_SIZE, len(unit_vectors), _ROW_BATCH_SIZE)
    )
    for _ in range(_TRAINING_PASSES):
        sums = np.zeros_like(centroids)
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return Quantizer(rotation, centroids)

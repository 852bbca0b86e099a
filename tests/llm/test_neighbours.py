from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from salesloom.llm import queries
from salesloom.llm.adaptive_scan import Vectors, prune_candidates
from salesloom.llm.neighbours import Search, find_nearest_neighbours
from salesloom.llm.vector_index import build_index
from tests.llm.brute_force import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors, k=20):
    """Return recall@k against brute force, asserting each result's scores, order and size."""
    vectors = vectors.astype(np.float64)
    results = defaultdict(list)
    for row in sorted(neighbours_df.collect(), key=lambda row: row.rank):
        results[row.query_id].append(row)
    assert sorted(results) == list(range(0, len(vectors), 20))
    n_hits = 0
    for query_id, rows in results.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == scores[ids].tolist()
        ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert ids == [vec_id for vec_id in ranking if vec_id in ids]
        n_hits += len(set(ids) & set(ranking[:k]))
    return n_hits / (k * len(results))


def test_pruning_reduces_candidates_with_minimal_recall_loss():
    matrix = np.random.default_rng(0).standard_normal((2000, 128))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    def build_partial_vectors(ids):
        blocks = np.split(matrix[ids, :64].astype(np.float32), 4, axis=1)
        return Vectors(ids, matrix[ids], np.ones(len(ids)), blocks)

    scores = matrix[:50] @ matrix[50:].T
    thresholds = np.sort(scores)[:, -5]
    query_vectors = build_partial_vectors(np.arange(50))
    candidates = build_partial_vectors(np.arange(50, 2000))
    retained = prune_candidates(query_vectors, thresholds, candidates, slice(None), 3.0)
    assert len(retained[0]) < 0.7 * scores.size
    assert (scores >= thresholds[:, None])[retained].sum() >= 0.99 * 250


def test_recall_on_sample_embeddings(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert recall(queries.similar_embeddings(spark, sample_folder), vectors) >= 0.9


def test_recall_with_varying_norms_skew_and_small_tiles(table):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 40))[rng.integers(12, size=3000)]
    vectors = (centres + rng.standard_normal((3000, 40))) * rng.lognormal(
        0, 0.5, (3000, 1)
    )
    vectors = vectors.astype(np.float32)
    vectors[::3] = 9 * vectors[1]
    embeddings = table(EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())).repartition(4)
    index = build_index(embeddings, training_size=600)
    assert index.rows.count() == 3000

    config = Search(sample_size=60, tile_size=24)
    result = find_nearest_neighbours(
        index, embeddings.filter("vec_id % 20 = 0"), config
    )
    actual_recall = recall(result.rows, vectors)
    assert actual_recall >= 0.9 and result.recall == pytest.approx(
        actual_recall, abs=0.05
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark, table, folder_with):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        *[
            (0, [1.0, 0.0]),
            (7, [2.0, 5.0]),
            (7, [2.0, 5.0]),
            (3, [2.0, -1.0]),
            (5, [-4.0]),
        ],
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
        (None, [9.0, 9.0]),
    ]
    embeddings = table(EMBEDDINGS_SCHEMA, rows).withColumns(
        {"vector": lit(1), "score": lit(2)}
    )
    result = queries.similar_embeddings(spark, folder_with(embeddings, "embeddings"))
    assert_same_rows(
        result, [(0, 1, 3, 2.0, 1.0), (0, 2, 7, 2.0, 1.0), (0, 3, 5, -4.0, 1.0)]
    )


def test_single_vector_has_no_neighbours(spark, table, folder_with):
    folder = folder_with(table(EMBEDDINGS_SCHEMA, [(0, [1.0])]), "embeddings")
    assert queries.similar_embeddings(spark, folder).isEmpty()

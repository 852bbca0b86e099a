"""Approximate nearest neighbour search by inner product, for any number of queries.

Queries probe their nearest inverted lists in rounds of increasing size. Each round raises the
score threshold, so the adaptive scan prunes more candidates early. Large lists are split into
shards and their queries into blocks, and a task compares one shard with one block.

The number of lists to probe is calibrated by a brute-force search over all rows for a bounded
sample of the queries. The same ground truth is then used to measure recall.

Scores are exact, in double precision, and ties are broken by the smaller id. A query never matches
its own id. Queries with the same id but different vectors are processed separately.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, explode, row_number

from salesloom.llm.adaptive_scan import Matches, scan_top_k
from salesloom.llm.corpus import sample_by_hash
from salesloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    store,
    store_with_metric,
)
from salesloom.llm.vector_index import (
    VectorIndex,
    as_lists,
    as_matrix,
    select_valid_vectors,
)
from salesloom.runtime.scratch import temporary_tables

log = logging.getLogger(__name__)

_QUERY_KEYS = ["query_id", "variant"]
_MATCH_SCHEMA = "query_id long, variant long, vec_id long, score double"
_PROBE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Search:
    """Settings for a `k`-nearest-neighbour search.

    The search probes enough lists to contain a `coverage` fraction of the true neighbours of
    `sample_size` queries, and probes more while their recall is below `least_recall`. A higher
    `z_score` makes pruning more conservative. `tile_size` is the target shard and block size.
    """

    k: int = 20
    coverage: float = 0.97
    least_recall: float = 0.93
    sample_size: int = 256
    z_score: float = 3.0
    tile_size: int = 2048


class SearchResult(NamedTuple):
    """Result `rows` (`query_id`, `rank`, `vec_id`, `score`) and recall on the sampled queries."""

    rows: DataFrame
    recall: float


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, config: Search = Search()
) -> SearchResult:
    """Find the approximate top `k` for each valid query, or all candidates if there are fewer."""
    spark = queries.sparkSession
    with temporary_tables() as keep:
        index = _limit_duplicate_vectors(index, config.k)
        list_sizes = dict(index.rows.groupBy("list_id").count().collect())
        keyed_queries = select_valid_vectors(queries).selectExpr(
            "vec_id AS query_id", "xxhash64(vector) AS variant", "vector"
        )
        stored_queries, n_queries = store_with_metric(keyed_queries, "count(*)")
        top_k, recall = (
            _select_top_k(spark.createDataFrame([], _MATCH_SCHEMA), config.k),
            1.0,
        )
        if n_queries and list_sizes:
            sample = sample_by_hash(
                stored_queries, n_queries, config.sample_size, *_QUERY_KEYS
            ).toArrow()
            ground_truth = _brute_force_search(index, sample, config.k)
            n_probed, n_target = 0, _estimate_n_probes(
                index, list_sizes, sample, ground_truth, config
            )
            while n_probed < n_target:
                probe_range = slice(
                    n_probed, min(max(_PROBE_GROWTH_FACTOR * n_probed, 2), n_target)
                )
                matches = _probe_lists(
                    index, list_sizes, stored_queries, top_k, probe_range, config
                )
                top_k = store(
                    _select_top_k(top_k.drop("rank").union(matches), config.k)
                )
                n_probed = probe_range.stop
                if (
                    n_probed == n_target
                    and (recall := _compute_recall(top_k, ground_truth))
                    < config.least_recall
                ):
                    n_target = min(2 * n_target, len(list_sizes))
            log.info(
                "Probed %d of %d lists; recall %.3f", n_probed, len(list_sizes), recall
            )
        return SearchResult(
            keep(top_k.select("query_id", "rank", "vec_id", "score")), recall
        )


def _limit_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Keep the `k + 1` smallest ids per distinct vector, since no others can appear in a result.

    Spark also applies the limit before the shuffle, so a heavily duplicated vector causes no skew.
    """
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = (
        index.rows.withColumn("place", row_num)
        .filter(col("place") <= k + 1)
        .drop("place")
    )
    return VectorIndex(index.quantizer, store(rows))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _brute_force_search(index: VectorIndex, sample: pa.Table, k: int) -> pa.Table:
    """Return the exact nearest neighbours and their list ids for a bounded sample of queries."""
    n_dimensions = len(index.quantizer.value.rotation)
    query_matrix = as_matrix(sample["vector"].combine_chunks(), n_dimensions)
    query_ids, variants = (sample[name].to_numpy() for name in _QUERY_KEYS)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        top_k, list_ids = Matches(np.empty(0, int), np.empty(0, int), np.empty(0)), {}
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            scores = np.einsum(
                "qd,cd->qc", query_matrix, as_matrix(batch["vector"], n_dimensions)
            )
            not_self = query_ids[:, None] != ids
            thresholds = np.sort(np.where(not_self, scores, -np.inf), axis=1)[
                :, -min(k, len(ids))
            ]
            query_idx, candidate_idx = np.nonzero(
                not_self & (scores >= thresholds[:, None])
            )
            batch_matches = (
                query_idx,
                ids[candidate_idx],
                scores[query_idx, candidate_idx],
            )
            top_k = Matches(*map(np.concatenate, zip(top_k, batch_matches))).best(k)
            list_ids |= zip(ids.tolist(), batch["list_id"].to_pylist())
            list_ids = {vec_id: list_ids[vec_id] for vec_id in top_k.ids.tolist()}
        yield {
            "query_id": query_ids[top_k.queries],
            "variant": variants[top_k.queries],
            "vec_id": top_k.ids,
            "score": top_k.scores,
            "place": top_k.queries,
            "list_id": [list_ids[vec_id] for vec_id in top_k.ids.tolist()],
        }

    candidates = index.rows.select("list_id", "vec_id", "vector")
    schema = f"{_MATCH_SCHEMA}, place long, list_id long"
    return _select_top_k(
        map_partitions(candidates, search_partition, schema), k
    ).toArrow()


def _estimate_n_probes(
    index: VectorIndex,
    list_sizes: dict[int, int],
    sample: pa.Table,
    ground_truth: pa.Table,
    config: Search,
) -> int:
    """Estimate the probes needed for `coverage` and for `k` candidates from the smallest lists."""
    cumulative_sizes = np.cumsum(sorted(list_sizes.values()))
    min_probes = min(
        int(np.searchsorted(cumulative_sizes, config.k + 1)) + 1, len(list_sizes)
    )
    if not len(ground_truth):
        return min_probes
    quantizer = index.quantizer.value
    vectors = quantizer.prepare(
        *(sample[name].combine_chunks() for name in ("query_id", "vector"))
    )
    affinities = quantizer.affinities(vectors)[ground_truth["place"].to_numpy()]
    true_list_affinities = affinities[
        np.arange(len(ground_truth)), ground_truth["list_id"].to_numpy()
    ]
    probe_depths = (
        affinities[:, list(list_sizes)] >= true_list_affinities[:, None]
    ).sum(axis=1)
    return max(min_probes, math.ceil(np.quantile(probe_depths, config.coverage)))


def _compute_recall(top_k: DataFrame, ground_truth: pa.Table) -> float:
    if not len(ground_truth):
        return 1.0
    join_keys = [*_QUERY_KEYS, "vec_id"]
    expected = broadcast(
        top_k.sparkSession.createDataFrame(ground_truth.select(join_keys))
    )
    return top_k.join(expected, join_keys, "left_semi").count() / len(ground_truth)


def _probe_lists(
    index: VectorIndex,
    list_sizes: dict[int, int],
    queries: DataFrame,
    top_k: DataFrame,
    probe_range: slice,
    config: Search,
) -> DataFrame:
    """Scan each query's lists ranked within `probe_range` for matches that can improve `top_k`."""
    quantizer = index.quantizer
    nonempty_lists = np.array(sorted(list_sizes), np.int32)

    def route_queries(batch: pa.RecordBatch) -> Columns:
        vectors = quantizer.value.prepare(batch["query_id"], batch["vector"])
        probe_order = np.argsort(
            -quantizer.value.affinities(vectors)[:, nonempty_lists], kind="stable"
        )
        list_ids = as_lists(nonempty_lists[probe_order[:, probe_range]])
        return {**dict(zip(batch.column_names, batch.columns)), "lists": list_ids}

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = Matches(np.empty(0, int), np.empty(0, int), np.empty(0))
        if len(block) and len(shard):
            ids, vectors = (
                block[name].combine_chunks() for name in ("query_id", "vector")
            )
            query_vectors = quantizer.value.prepare(ids, vectors)
            candidates = quantizer.value.read(shard)
            matches = scan_top_k(
                query_vectors,
                block["floor"].to_numpy(),
                candidates,
                config.k,
                config.z_score,
            )
        key_cols = block.select(_QUERY_KEYS).take(matches.queries).columns
        return pa.table(
            [*key_cols, matches.ids, matches.scores],
            names=[*_QUERY_KEYS, "vec_id", "score"],
        )

    thresholds = top_k.filter(col("rank") == config.k).select(
        *_QUERY_KEYS, col("score").alias("floor")
    )
    with_thresholds = queries.join(thresholds, _QUERY_KEYS, "left").fillna(
        -math.inf, "floor"
    )
    schema = "query_id long, variant long, vector array<double>, floor double, lists array<int>"
    routed_queries = store(map_batches(with_thresholds, route_queries, schema))
    probes = routed_queries.withColumn("list_id", explode("lists")).drop("lists")

    # Safe to collect: there is one row per list, and the training sample bounds the list count.
    tiling = [
        (
            list_id,
            -(-n_probes // config.tile_size),
            -(-list_sizes[list_id] // config.tile_size),
        )
        for list_id, n_probes in probes.groupBy("list_id").count().collect()
    ]
    columns = dict(
        zip(("list_id", "n_blocks", "n_shards"), np.array(tiling, np.int32).T)
    )
    tile_counts = broadcast(queries.sparkSession.createDataFrame(pa.table(columns)))
    blocks = probes.join(tile_counts, "list_id").selectExpr(
        *probes.columns,
        "pmod(hash(query_id, variant), n_blocks) AS block",
        "explode(sequence(0, n_shards - 1)) AS shard",
    )
    shards = index.rows.join(tile_counts, "list_id").selectExpr(
        *index.rows.columns,
        "explode(sequence(0, n_blocks - 1)) AS block",
        "pmod(hash(vec_id, vector), n_shards) AS shard",
    )
    tile_keys = ["list_id", "block", "shard"]
    return (
        blocks.groupBy(tile_keys)
        .cogroup(shards.groupBy(tile_keys))
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )

"""Run Python functions on Arrow batches with bounded memory, and materialize intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.runtime.scratch import materialize_with_metrics
from salesloom.runtime.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_BATCH_BYTES = 2 << 20
_MAX_MEMO_ENTRIES = 500_000
_CACHE_BYTES = 48 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as Arrow batches of about `batch_bytes`.

    `func` yields one mapping of column names to values per output batch.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_split_large_batches(batches, batch_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused across stages and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like `map_partitions`, but apply a stateless function to each batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like `map_batches`, but each batch contains complete groups, sorted by their integer key.

    The caller must ensure that group sizes are bounded.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        grouped,
        lambda batches: map(func, _align_batches_to_groups(batches, key)),
        schema,
    )


def as_columns(names: Sequence[str], rows: Sequence[Sequence[Any]]) -> Columns:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def _split_large_batches(batches: Batches, target_bytes: int) -> Batches:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > 1.5 * target_bytes:
            middle = batch.num_rows // 2
            yield from _split_large_batches(
                iter([batch[:middle], batch[middle:]]), target_bytes
            )
        elif batch.num_rows:
            yield batch


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


class MemoCache(dict):
    """A size-limited dict that memoizes `compute(key)` on lookup and is cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordCache:
    """A memory-bounded cache of word encodings, stored in Arrow to avoid per-word Python objects.

    Frequent words tend to appear early, so a full cache evicts the newest quarter of its entries.
    Broadcast an empty instance to give each Python worker its own cache for all tasks of a job.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._encodings = pa.array([], pa.binary())

    def encode(
        self, texts: pa.ListArray, encode_words: Callable[[list[str]], Iterable[bytes]]
    ) -> list[bytes]:
        """Encode and concatenate each text's words, calling `encode_words` once for all cache misses."""
        while self._words.nbytes + self._encodings.nbytes > _CACHE_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._encodings = (
                self._words[:n_retained],
                self._encodings[:n_retained],
            )

        dict_encoded = texts.flatten().dictionary_encode()
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_encodings = pa.array(
            encode_words(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._encodings = pa.concat_arrays([self._encodings, new_encodings])

        word_encodings = self._encodings.take(cache_indices).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, word_encodings), b""
        ).to_pylist()


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so that it survives executor loss."""
    return store_with_metric(df, "count(*)")[0]


def store_with_metric(df: DataFrame, aggregate_expr: str) -> tuple[DataFrame, Any]:
    """Like `store`, but also return the value of a SQL aggregate over `df`.

    Shuffle files are never read again after materialization and can be as large as the corpus, so
    Spark is configured to delete them immediately.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        table, (metric,) = materialize_with_metrics(df, aggregate_expr)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return table, metric

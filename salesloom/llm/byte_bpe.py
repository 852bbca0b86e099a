"""Byte-level BPE as recursive SQL, run by an in-process DuckDB in each Spark task.

A word starts as one row per byte. Each iteration joins the rows with the merge table and merges
the word's leftmost lowest-rank pair, until no mergeable pair remains. Each task encodes a distinct
word only once. Decoding joins ids with the vocabulary and concatenates the bytes in order.

Vocabularies are tiktoken-format rank files produced by BPE training; there are no special tokens.
Null or empty text encodes to no ids, and each row is encoded independently.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesloom.llm.corpus import doc_id, text_or_empty
from salesloom.llm.pretokens import PreTokenizer
from salesloom.llm.tasks import Batches, Columns, WordCache, map_partitions

# Each row also stores the next token, so finding pairs needs no window function or self-join.
# The selected pair's row is dropped, and the following row becomes the merged token.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE tokens(word, place, token, next_token, settled) AS (
    SELECT word, place, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN place > chosen THEN place - 1 ELSE place END,
        CASE WHEN place = chosen + 1 THEN merged ELSE token END,
        CASE WHEN place = chosen - 1 THEN merged ELSE next_token END,
        chosen IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS chosen
        FROM (
            SELECT word, min(merged::BIGINT * 4294967296 + place) AS best
            FROM tokens JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM chosen
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, place
"""

# Merging one pair per iteration is quadratic in word length. A merge only creates higher-rank
# pairs, so all occurrences of the lowest-rank pair would be merged consecutively. For long words,
# merge them in one iteration, taking every other occurrence where they overlap.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE tokens(word, place, token, next_token, settled) AS (
    SELECT word, place::BIGINT, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH ranked AS (
            SELECT word, place, token, merged, min(merged) OVER (PARTITION BY word) AS lowest
            FROM tokens LEFT JOIN merges USING (token, next_token)
            WHERE NOT settled
        ), counted AS (
            SELECT *, place - 1 - coalesce(
                max(CASE WHEN merged = lowest THEN NULL ELSE place END) OVER (
                    PARTITION BY word ORDER BY place
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ), -1) AS n_lowest_just_before
            FROM ranked
        ), contracted AS (
            SELECT word, place, lowest, if(merged = lowest, merged, token) AS token
            FROM counted
            WHERE n_lowest_just_before % 2 = 0
        )
        SELECT word, row_number() OVER in_word - 1, token, lead(token) OVER in_word, lowest IS NULL
        FROM contracted
        WINDOW in_word AS (PARTITION BY word ORDER BY place)
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, place
"""

# A token may not be valid UTF-8, so each byte is represented as one Latin-1 character.
CONCATENATE_TOKENS_SQL = """
SELECT line, string_agg(spelling, '' ORDER BY place) AS spelling, count(*) AS n_known
FROM id_rows JOIN vocabulary USING (token)
GROUP BY line
"""

_LONG_WORD_BYTES = 128
_NO_TOKEN = -1


@dataclass(frozen=True)
class Ranks:
    """Vocabulary lookup tables for the SQL queries. Their size scales with the rank file."""

    byte_tokens: np.ndarray
    merges: pa.Table
    vocabulary: pa.Table
    splitter: PreTokenizer


def load_ranks(path: str) -> Ranks:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    token_texts = [token.decode("latin-1") for token in ranks]
    return Ranks(
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pa.table(
            list(np.array(merges, np.int32).T), names=["token", "next_token", "merged"]
        ),
        pa.table(
            {"token": np.array(list(ranks.values()), np.int32), "spelling": token_texts}
        ),
        PreTokenizer(ranks),
    )


class Codec:
    """Encodes and decodes batches of texts using a caller-owned DuckDB connection."""

    def __init__(self, ranks: Ranks, database: duckdb.DuckDBPyConnection):
        self._ranks, self._database = ranks, database
        self._words = WordCache()
        database.from_arrow(ranks.merges).create("merges")
        database.from_arrow(ranks.vocabulary).create("vocabulary")

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        packed = self._words.encode(
            self._ranks.splitter.split(texts), self._encode_words
        )
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        tokens = ids.flatten()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        row_ids = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        rows = {
            "line": row_ids,
            "place": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        result = self._query(CONCATENATE_TOKENS_SQL, "id_rows", rows).to_pydict()
        if sum(result["n_known"]) != len(tokens):
            raise ValueError("Some ids are null or not in the vocabulary.")
        text_by_row = dict(zip(result["line"], result["spelling"]))
        return [
            text_by_row.get(row_id, "").encode("latin-1") for row_id in range(len(ids))
        ]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        encoded = [word.encode() for word in words]
        short_words = [word for word in encoded if len(word) <= _LONG_WORD_BYTES]
        long_words = [word for word in encoded if len(word) > _LONG_WORD_BYTES]
        short_ids = self._contract(short_words, MERGE_LEFTMOST_PAIR_SQL)
        long_ids = self._contract(long_words, MERGE_ALL_OCCURRENCES_SQL)
        return [
            next(long_ids if len(word) > _LONG_WORD_BYTES else short_ids)
            for word in encoded
        ]

    def _contract(self, words: Sequence[bytes], sql: str) -> Iterator[bytes]:
        """Apply BPE merges and yield each word's token ids as packed 32-bit integers."""
        lengths = np.array(list(map(len, words)), np.int32)
        ends = np.cumsum(lengths, dtype=np.int32)
        tokens = self._ranks.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[ends - 1] = _NO_TOKEN
        rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "place": np.arange(len(tokens), dtype=np.int32)
            - np.repeat(ends - lengths, lengths),
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(sql, "word_bytes", rows)
        packed = merged["token"].to_numpy().tobytes()
        offsets = 4 * np.searchsorted(
            merged["word"].to_numpy(), np.arange(len(words) + 1)
        )
        yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))

    def _query(self, sql: str, view_name: str, rows: Columns) -> pa.Table:
        self._database.register(view_name, pa.table(rows))
        return pa.table(self._database.sql(sql))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each document, returning `doc_id` and token `ids`."""

    def encode_batch(codec: Codec, batch: pa.RecordBatch) -> Columns:
        return {"ids": codec.encode(batch["text"].to_pylist())}

    return _map_with_codec(
        _select_texts(docs), ranks_path, encode_batch, "ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded` bytes. Fail on unknown ids."""

    def decode_batch(codec: Codec, batch: pa.RecordBatch) -> Columns:
        return {"decoded": codec.decode(batch["ids"])}

    ids_df = encoded.select(doc_id(), col("ids").cast("array<int>").alias("ids"))
    return _map_with_codec(ids_df, ranks_path, decode_batch, "decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and the `decoded` bytes."""

    def process_batch(codec: Codec, batch: pa.RecordBatch) -> Columns:
        ids = codec.encode(batch["text"].to_pylist())
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _map_with_codec(
        _select_texts(docs), ranks_path, process_batch, "ids array<int>, decoded binary"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text_or_empty().alias("text"))


def _map_with_codec(
    df: DataFrame,
    ranks_path: str,
    batch_fn: Callable[[Codec, pa.RecordBatch], Columns],
    added_schema: str,
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def process_partition(batches: Batches) -> Iterator[Columns]:
        with duckdb.connect(config={"threads": 1}) as database:
            codec = Codec(broadcast_ranks.value, database)
            for batch in batches:
                yield {"doc_id": batch["doc_id"], **batch_fn(codec, batch)}

    return map_partitions(df, process_partition, f"doc_id long, {added_schema}")

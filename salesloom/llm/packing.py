"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each task keeps a fixed number of open windows (bins) and assigns documents by best fit. If a
document fits in none, the fullest window is emitted; if that window would need too much padding,
the document is first split to fill it. Windows still open when their tasks finish are then merged
across groups of tasks.

Every token belongs to exactly one piece. Null or empty text yields only the end token, and
duplicate rows are packed once per occurrence. Which documents share a sequence depends on the
input's partitioning and row order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, count, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesloom.llm.corpus import doc_id, text_or_empty
from salesloom.llm.tasks import (
    Batches,
    Columns,
    WordCache,
    as_columns,
    map_groups,
    map_partitions,
    store,
)

_ID_TYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_WORD_BATCH_SIZE = 128
_MARKER = " \x7f "
# A task's sequence ids start at `task * _IDS_PER_TASK`; the upper half is reserved for merging.
_IDS_PER_TASK = 1 << 32

_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "ids", "sequence_id", "offset")
_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, "
    "offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    A document is split to fill an emitted window whose free space exceeds `max_padding`. Leftover
    windows are merged in groups of `tasks_per_merge` tasks, leaving one short sequence per group.
    """

    capacity: int = 4096
    open_windows: int = 32
    max_padding: int = 16
    tasks_per_merge: int = 8


class Piece(NamedTuple):
    """A document slice of `length` token ids from `start`, stored as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes | memoryview

    def cut(self, length: int) -> tuple[Piece, Piece]:
        ids = memoryview(self.ids)
        split_at = length * _ID_TYPE.itemsize
        tail = self._replace(
            start=self.start + length, length=self.length - length, ids=ids[split_at:]
        )
        return self._replace(length=length, ids=ids[:split_at]), tail


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece._replace(ids=bytes(piece.ids)))
        self.room -= piece.length


_get_free_space = attrgetter("room")


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open `windows`, sorted fullest first."""

    def __init__(self, layout: PackingConfig):
        self._layout = layout
        self.windows: list[Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces, yielding each window as it is closed."""
        capacity = self._layout.capacity
        windows = self.windows
        for piece in pieces:
            while piece.length:
                best_fit_idx = bisect_left(windows, piece.length, key=_get_free_space)
                if best_fit_idx < len(windows):
                    window = windows.pop(best_fit_idx)
                elif (
                    piece.length >= capacity or len(windows) < self._layout.open_windows
                ):
                    window = Window(capacity)
                elif windows[0].room > self._layout.max_padding:
                    window = windows.pop(0)
                else:
                    yield windows.pop(0)
                    continue
                head, piece = piece.cut(min(piece.length, window.room))
                window.add(head)
                if window.room:
                    insort(windows, window, key=_get_free_space)
                else:
                    yield window


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents, returning one row per `Piece` with its `sequence_id` and `offset`.

    Each document is encoded with the tokenizers library and terminated with `end_id`. The tokenizer
    must split on whitespace and discard it, since each distinct word is encoded only once.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if Tokenizer.from_str(tokenizer_json).encode(" \n", add_special_tokens=False).ids:
        raise ValueError(f"{tokenizer_path} encodes white space.")
    broadcast_json, broadcast_cache = map(
        docs.sparkSession.sparkContext.broadcast, (tokenizer_json, WordCache())
    )
    end_token = np.array([end_id], _ID_TYPE).tobytes()

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        encode_words = partial(_encode_words, Tokenizer.from_str(broadcast_json.value))
        word_cache = broadcast_cache.value
        packer = BestFitPacker(layout)
        partition_id = TaskContext.get().partitionId()
        sequence_ids = count(partition_id * _IDS_PER_TASK)
        for batch in batches:
            doc_words = pc.ascii_split_whitespace(batch["text"])
            encoded = (
                ids + end_token for ids in word_cache.encode(doc_words, encode_words)
            )
            documents = map(_document_to_piece, batch["doc_id"].to_pylist(), encoded)
            yield _windows_to_columns(packer.place(documents), sequence_ids)
        # Until merged, leftover windows share a negative sequence id identifying their task group.
        yield _windows_to_columns(
            packer.windows, count(-1 - partition_id // layout.tasks_per_merge, step=0)
        )

    # Materialize the result so that a rerun task cannot change sequence ids or contents.
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    packed = store(map_partitions(texts, pack_partition, _SCHEMA, _BATCH_BYTES))
    leftovers = packed.filter("sequence_id < 0").groupBy("sequence_id")
    merged = leftovers.applyInArrow(
        lambda group: _merge_leftovers(group, layout), _SCHEMA
    )
    return packed.filter("sequence_id >= 0").unionByName(merged)


def assemble(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `n_tokens` and `ids`.

    Each sequence is padded to `capacity` unless its length is a power of two.
    """

    def build_sequences(batch: pa.RecordBatch) -> Columns:
        sorted_batch = batch.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        sequence_ids, starts = np.unique(
            sorted_batch["sequence_id"].to_numpy(), return_index=True
        )
        chunks = sorted_batch["ids"].to_pylist()
        sequences = [
            np.frombuffer(b"".join(chunks[start:end]), _ID_TYPE).astype(np.int32)
            for start, end in pairwise([*starts, len(chunks)])
        ]
        padded = [
            (
                np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
                if len(ids).bit_count() > 1
                else ids
            )
            for ids in sequences
        ]
        return {
            "sequence_id": sequence_ids,
            "n_tokens": list(map(len, sequences)),
            "ids": padded,
        }

    schema = "sequence_id long, n_tokens long, ids array<int>"
    projected = pieces.select("sequence_id", "offset", "ids")
    return map_groups(projected, "sequence_id", build_sequences, schema)


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> Iterator[bytes]:
    """Yield each word's token ids, batching words with a separator because it is twice as fast."""

    def tokenize(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, _ID_TYPE)

    marker_ids = tokenize(_MARKER)
    for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = words[batch_start : batch_start + _WORD_BATCH_SIZE]
        ids = tokenize(_MARKER.join(batch))
        marker_positions = (
            np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else None
        )
        if marker_positions is None or len(marker_positions) != len(batch) - 1:
            yield from (tokenize(word).tobytes() for word in batch)
            continue
        packed, itemsize = ids.tobytes(), _ID_TYPE.itemsize
        bounds = pairwise(
            [-itemsize, *(itemsize * marker_positions).tolist(), len(packed)]
        )
        yield from [packed[start + itemsize : end] for start, end in bounds]


def _document_to_piece(number: int | None, ids: bytes) -> Piece:
    length = len(ids) // _ID_TYPE.itemsize
    return Piece(number, length, 0, length, ids)


def _windows_to_columns(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> Columns:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return as_columns(_COLUMNS, rows)


def _merge_leftovers(group: pa.Table, layout: PackingConfig) -> pa.Table:
    """Repack pieces by best-fit decreasing, then compact the remainder using one open window."""
    sort_keys = [
        (name, "descending")
        for name in ("length", "doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = [
        Piece(**row)
        for row in group.sort_by(sort_keys).select(Piece._fields).to_pylist()
    ]
    packer = BestFitPacker(layout)
    final_packer = BestFitPacker(replace(layout, open_windows=1))
    windows = list(packer.place(pieces))
    windows += final_packer.place(
        chain.from_iterable(window.pieces for window in packer.windows)
    )

    first_partition_id = (-1 - group["sequence_id"][0].as_py()) * layout.tasks_per_merge
    sequence_ids = count(first_partition_id * _IDS_PER_TASK + _IDS_PER_TASK // 2)
    return pa.table(
        _windows_to_columns(windows + final_packer.windows, sequence_ids), group.schema
    )

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesloom.llm import packing, queries
from salesloom.llm.packing import PackingConfig, BestFitPacker, Piece
from salesloom.llm.pretokens import vocabulary_path
from tests.llm.made_up import edge_case_documents, generate_text


def pieces(lengths):
    return [Piece(doc_id, n, 0, n, bytes(4 * n)) for doc_id, n in enumerate(lengths)]


def piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id] and row.length > 0
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(PackingConfig(capacity=10, open_windows=2, max_padding=10))
    assert piece_lengths(packer.place(pieces([5, 7, 2]))) == []
    assert piece_lengths(packer.windows) == [[7, 2], [5]]
    assert piece_lengths(packer.place(pieces([6]))) == [[7, 2]]
    assert piece_lengths(packer.place(pieces([25]))) == [[10], [10], [5, 5]]


@given(st.lists(st.integers(1, 150), max_size=80), st.integers(1, 5), st.integers(0, 8))
@settings(deadline=None)
def test_open_windows_and_padding_stay_within_limits(
    lengths, max_open_windows, max_padding
):
    packer, closed_windows = (
        BestFitPacker(PackingConfig(64, max_open_windows, max_padding)),
        [],
    )
    for piece in pieces(lengths):
        closed_windows += packer.place([piece])
        assert len(packer.windows) <= max_open_windows
    assert all(0 <= window.room <= max_padding for window in closed_windows)
    assert sum(map(sum, piece_lengths(closed_windows + packer.windows))) == sum(lengths)


def test_packs_every_reference_token_exactly_once(
    spark, documents, folder_with, sample_documents
):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    rows = [*sample_documents, *edge_case_documents()]
    encoded = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, t in rows
    ]
    expected_ids = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded}
    doc_counts = Counter((doc_id, len(ids)) for doc_id, ids in encoded)
    coverage = {key: np.zeros(key[1], int) for key in expected_ids}

    report_rows = queries.packing_report(spark, folder_with(documents(rows))).collect()
    for row in report_rows:
        key, span = (row.doc_id, row.doc_tokens), slice(
            row.start, row.start + row.length
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids[key][span].tobytes())
        coverage[key][span] += 1
    assert all((coverage[key] == doc_counts[key]).all() for key in expected_ids)
    lengths = sequence_lengths(report_rows)
    assert max(lengths) <= 4096 and sum(length < 4096 - 16 for length in lengths) <= 1


def test_merges_underfilled_sequences_across_tasks(documents):
    docs = documents(
        [(doc_id, generate_text(doc_id, 20)) for doc_id in range(200)], n_partitions=70
    )
    config = PackingConfig(capacity=512, tasks_per_merge=64)
    packed = packing.pack(docs, vocabulary_path("word_bpe_49k.json"), 2, config)
    assert sum(length < 512 - 16 for length in sequence_lengths(packed.collect())) <= 2


def test_pads_sequences_unless_length_is_power_of_two(table):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, serialize_ids(7)),
        (1, 0, serialize_ids(5, 6)),
        (2, 0, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = table("sequence_id long, offset long, ids binary", rows)
    result = packing.assemble(pieces_df, pad_id=9, capacity=8)
    assert sorted(result.collect()) == [
        (1, 3, [5, 6, 7, 9, 9, 9, 9, 9]),
        (2, 4, [1, 2, 3, 4]),
    ]


def test_rejects_whitespace_preserving_tokenizer(documents):
    with pytest.raises(ValueError, match="white space"):
        packing.pack(documents([]), vocabulary_path("byte_bpe_50k.json"), 2)

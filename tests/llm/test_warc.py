"""Tests for WARC I/O and recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
from io import BytesIO

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, lit

from salesloom.llm import queries, warc
from salesloom.llm.warc_format import (
    CorruptRange,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.brute_force import assert_same_rows, sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
BLOCKS = [generate_text(seed, 30).encode() for seed in range(5)]
RECORDS = [serialize_record(FIELDS, block) for block in BLOCKS]


def parse_blocks_and_gaps(data, **limits):
    items = recover_records(BytesIO(data), **limits)
    return [
        item.reason if isinstance(item, CorruptRange) else item.block for item in items
    ]


@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=40))
@settings(max_examples=300, deadline=None)
def test_recovery_keeps_intact_records_and_covers_all_bytes(
    gzipped, relative_offset, n_deleted, noise
):
    records = list(map(gzip_member, RECORDS)) if gzipped else RECORDS
    archive = b"".join(records)
    offset = int(relative_offset * len(archive))
    corrupted = archive[:offset] + noise + archive[offset + n_deleted :]
    items = list(recover_records(BytesIO(corrupted)))
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(corrupted),
    ]

    recovered = [item.block for item in items if isinstance(item, Record)]
    assert set(recovered) <= set(BLOCKS)
    for record, block in zip(records, BLOCKS):
        start = archive.index(record)
        assert block in recovered or (
            start < offset + n_deleted and offset < start + len(record)
        )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise \x1f\x8b\x08 WARC/1.0\r\n", "no version line"),
        (
            RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"),
            "block does not end",
        ),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1].upper()), "block digest differs"),
        (RECORDS[1].replace(b"WARC-Date", b"Date"), "required field"),
        (RECORDS[1][:31], "malformed header line"),
        (RECORDS[1][:25], "header runs into another"),
        (gzip_member(RECORDS[1])[:-8] + bytes(8), "corrupt gzip member"),
        (gzip_member(RECORDS[1][:-9]), "block does not end"),
    ],
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    first, actual_reason, last = parse_blocks_and_gaps(
        RECORDS[0] + damaged + RECORDS[2]
    )
    assert (first, last) == (BLOCKS[0], BLOCKS[2]) and actual_reason.startswith(reason)


def test_parses_archives_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\n"
        b"Note: one\r\n\ttwo\r\nWARC-Block-Digest: sha1:%b\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    ) % digest
    assert next(recover_records(BytesIO(record))).fields["note"] == "one two"
    assert parse_blocks_and_gaps(gzip.compress(record * 2)) == [b"hello", b"hello"]
    assert parse_blocks_and_gaps(gzip.compress(record * 2), max_record_bytes=50) == [
        "gzip member too large"
    ]


def test_round_trip_stores_duplicate_pages_as_revisits(
    spark, table, folder_with, sample_folder
):
    sample = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        RECORDS[0].decode(),
        "\r\n\r\n" * 40,
    ] * 3
    urls = [None, "http://é.example/\r\nA: b"]
    rows = [
        *(tuple(page.values()) for page in sample),
        *((9000 - i, urls[i % 2], body) for i, body in enumerate(bodies)),
        *[
            (None, "", "é" * 50),
            (None, "", "y" * 200),
            (-1, "", "z" * 200),
            (-1, "", "z" * 200),
        ],
        (-2, "", "long " * 3_500_000),
    ]

    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        min_id = min(
            (row[0] for row in rows if row[2] == html and row[0] is not None),
            default=None,
        )
        if len(payload) >= 100 and page_id != min_id:
            return page_id, len(payload), sha256(payload), "revisit", min_id
        return page_id, len(payload), sha256(payload), "response", None

    pages = table(PAGES_SCHEMA, rows).withColumns({"digest": lit(1), "payload": lit(2)})
    report = queries.archive_round_trip(spark, folder_with(pages, "pages"))
    assert_same_rows(report.drop("url"), [expected_row(*row) for row in rows])


def test_skips_corrupt_record_and_reports_its_byte_range(spark, table, tmp_path):
    rows = [
        (page_id, "http://example.org/", generate_text(page_id % 4, 60))
        for page_id in range(6)
    ]
    warc.write_archives(table(PAGES_SCHEMA, rows).coalesce(1), str(tmp_path / "out"))
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    data = bytearray(archive_path.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 6

    (target,) = (
        item for item in recover_records(BytesIO(data)) if item.fields["page-id"] == "1"
    )
    data[target.start + 60] ^= 0xFF
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc.gz").write_bytes(data)
    pages, corrupt_ranges = warc.index_archives(spark, str(tmp_path / "damaged"))
    assert_same_rows(
        corrupt_ranges.select("start", "end"), [(target.start, target.end)]
    )
    assert_same_rows(
        pages.select("page_id", "refers_to", isnull("payload_digest")),
        [
            (0, None, False),
            (2, None, False),
            (3, None, False),
            (4, 0, False),
            (5, None, True),
        ],
    )


def test_streaming_read_matches_in_memory_read(spark, tmp_path):
    # Vary the noise length so that it ends at each offset around a read buffer boundary.
    archive = b"".join(
        b"x" * n + RECORDS[0] + gzip_member(RECORDS[1]) for n in range(8180, 8200)
    )
    (tmp_path / "a b%20#é.warc").write_bytes(archive + RECORDS[2][:-30])
    in_memory_rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [row.payload for row in in_memory_rows] == [None, *BLOCKS[:2]] * 20 + [None]
    assert (
        warc.read_archives(spark, str(tmp_path), max_loaded_bytes=0).collect()
        == in_memory_rows
    )

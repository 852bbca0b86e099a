"""Write web pages to WARC archives, and read archives while tolerating corrupt records.

File I/O goes through Spark's readers and writers, so any file system is supported and task
retries do not create duplicate output.
"""

from __future__ import annotations

import io
import logging
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct, when

from salesloom.llm.corpus import text_or_empty
from salesloom.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    map_batches,
    map_partitions,
    store,
    store_with_metric,
)
from salesloom.llm.warc_format import (
    MAX_RECORD_BYTES,
    CorruptRange,
    gzip_member,
    serialize_record,
    recover_records,
)
from salesloom.operators.joins import lookup
from salesloom.runtime import files
from salesloom.runtime.scratch import temporary_tables

log = logging.getLogger(__name__)

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"
MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 10_000
MAX_LOADED_BYTES = 128 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 << 20
_ENTRY_BATCH_SIZE = 5_000


class _Entry(NamedTuple):
    path: str
    start: int
    end: int
    record_type: str
    reason: str | None = None
    fields: list[tuple[str, str]] | None = None
    payload: bytes | None = None


_ENTRY_SCHEMA = (
    "path string, start long, end long, record_type string, reason string, "
    "fields map<string, string>, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one gzipped record per row of `page_id`, `url` and `html` into a new folder.

    Payloads of at least `least_revisit_bytes` are deduplicated: rows with the smallest ID become
    response records and the rest become revisit records. Null IDs sort last. A null `html` is
    written as an empty payload and a null `url` as `about:blank`. Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long").alias("page_id"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "line": [
                _compress_for_text_writer(_build_page_record(date, **page))
                for page in batch.to_pylist()
            ]
        }

    with temporary_tables():
        digest_groups = payloads_df.filter(
            length("payload") >= least_revisit_bytes
        ).groupBy("digest")
        counts_df = digest_groups.agg(
            F.min("page_id").alias("original"), count("*").alias("n")
        )
        joined_df = lookup(
            payloads_df, store(counts_df.filter("n > 1").drop("n")), ["digest"]
        )
        members_df = map_batches(joined_df, serialize_batch, "line binary").select(
            col("line").cast("string")
        )
        members_df.write.option("maxRecordsPerFile", records_per_archive).text(
            folder, lineSep="\0"
        )
    _rename_part_files(pages.sparkSession, folder)


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
) -> DataFrame:
    """Read a folder's `*.warc` and `*.warc.gz` files into one row per record or corrupt range.

    Each row has a `path`, `start` and `end` byte offsets, and a `record_type`. Records also have
    header `fields` with lowercase names and a `payload`. Corrupt ranges have the type `gap` and a
    `reason`.

    Spark loads archives of up to `max_loaded_bytes` fully into memory. Larger archives are
    streamed, so they must be accessible through a PyArrow file system.
    """

    def parse_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(path, content.as_py()) as archive:
                    yield from _read_archive_entries(path, archive, max_record_bytes)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files_df = reader.load(folder)
    is_small = col("length") <= max_loaded_bytes
    small_files_df = files_df.filter(is_small).select("path", "content")
    large_files_df = files_df.filter(~is_small).select("path", lit(None))
    return map_partitions(
        small_files_df.union(large_files_df), parse_partition, _ENTRY_SCHEMA
    )


class ArchiveIndex(NamedTuple):
    """The page index and quarantined byte ranges for a folder of archives."""

    pages: DataFrame
    gaps: DataFrame


def index_archives(spark: SparkSession, folder: str) -> ArchiveIndex:
    """Build a page index from the recovered payloads, reading the archives once.

    A revisit record takes `payload_bytes` and `payload_digest` from the response identified by
    `refers_to`. All three columns are null if that response could not be recovered.
    """
    fields = col("fields")
    is_response = col("record_type") == RESPONSE
    response_id = when(is_response, fields["warc-record-id"]).otherwise(
        fields["warc-refers-to"]
    )
    enriched_df = read_archives(spark, folder).withColumns(
        {
            "page_id": fields["page-id"].try_cast("long"),
            "url": fields["warc-target-uri"],
            "response_id": response_id,
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
    )
    entries_df, n_gaps = store_with_metric(
        enriched_df.drop("fields", "payload"), "count(reason)"
    )
    if n_gaps:
        log.warning("Quarantined %d damaged byte ranges in %s", n_gaps, folder)

    response = F.min(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    responses_df = entries_df.filter(is_response).groupBy("response_id").agg(response)
    captures_df = entries_df.filter(col("record_type").isin(RESPONSE, REVISIT))
    pages_df = lookup(captures_df, responses_df, ["response_id"]).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(~is_response, col("response.page_id")).alias("refers_to"),
        "url",
    )
    gaps_df = entries_df.filter(col("reason").isNotNull()).select(
        "path", "start", "end", "reason"
    )
    return ArchiveIndex(pages_df, gaps_df)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}/{digest}').urn}>"

    is_revisit = original is not None and page_id != original
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _compress_for_text_writer(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MB or more, so an empty gzip member is appended to supply the trailing zero.
    """
    member = gzip_member(record)
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    file_system, pattern = files.resolve_hadoop_path(
        spark, files.join(folder, "part-*.txt")
    )
    for part_file in file_system.globStatus(pattern):
        name = part_file.getPath().getName().removesuffix(".txt") + ".warc.gz"
        if not file_system.rename(
            part_file.getPath(),
            files.resolve_hadoop_path(spark, files.join(folder, name))[1],
        ):
            raise OSError(f"Could not name the archive {name} in {folder}")


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, location = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)


def _read_archive_entries(
    path: str, archive: BinaryIO, max_record_bytes: int
) -> Iterator[Columns]:
    entries, buffered_bytes = [], 0
    for item in recover_records(archive, max_record_bytes):
        if isinstance(item, CorruptRange):
            entries.append(_Entry(path, item.start, item.end, GAP, item.reason))
        else:
            record_type = item.fields["warc-type"]
            fields = list(item.fields.items())
            entries.append(
                _Entry(
                    path, item.start, item.end, record_type, None, fields, item.payload
                )
            )
            buffered_bytes += len(item.block)
        if buffered_bytes >= _BUFFER_BYTES or len(entries) >= _ENTRY_BATCH_SIZE:
            yield as_columns(_Entry._fields, entries)
            entries, buffered_bytes = [], 0
    yield as_columns(_Entry._fields, entries)

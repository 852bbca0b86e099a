"""WARC record serialization, and a parser that recovers from corrupt data."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 512 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_READ_CHUNK_BYTES = 1 << 13
_MAX_PATTERN_BYTES = 16
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_HEADER_END = re.compile(_BLANK_LINE)
_RECORD_OR_MEMBER_START = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD = re.compile(r"([!-9;-~]+):(.*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_MAX_HEADER_BYTES = 1 << 20
_REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A validated WARC record. If compressed, its byte range is that of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class CorruptRange(NamedTuple):
    """A quarantined byte range and the reason validation failed at its start offset."""

    start: int
    end: int
    reason: str


class _ValidationError(Exception):
    pass


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields and adding the block's length and digest."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in (non_null_fields | integrity_fields).items()
        ),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def gzip_member(data: bytes) -> bytes:
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def recover_records(
    archive: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a gzipped or uncompressed archive, in file order.

    After a validation failure, the scan tries each subsequent gzip signature or version line
    until one validates. Every byte belongs to a record or a corrupt range. A complete record
    embedded verbatim in a corrupt one is indistinguishable from a real one and is also recovered.

    Only one record or gzip member is held in memory at a time. Any that exceeds
    `max_record_bytes` is quarantined.
    """
    return _scan_records(archive, max_record_bytes, in_member=False)


def _scan_records(
    source: BinaryIO, max_bytes: int, in_member: bool
) -> Iterator[Record | CorruptRange]:
    size = source.seek(0, io.SEEK_END)
    position = 0
    corrupt_range = None
    while position < size:
        try:
            if (
                not in_member
                and _read_at(source, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                items, end = _read_member(source, position, max_bytes)
            else:
                record = _read_record(source, position, size, max_bytes)
                items, end = [record], record.end
        except _ValidationError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_pattern(
                source, _RECORD_OR_MEMBER_START, position + 1, size
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        yield from items
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _read_at(source: BinaryIO, start: int, n_bytes: int) -> bytes:
    source.seek(start)
    return source.read(n_bytes)


def _find_pattern(
    source: BinaryIO, pattern: re.Pattern[bytes], start: int, end: int
) -> int:
    """Return the offset of the next match of a short pattern, or `end` if there is none."""
    for offset in range(start, end, _READ_CHUNK_BYTES):
        if match := pattern.search(
            _read_at(source, offset, _READ_CHUNK_BYTES + _MAX_PATTERN_BYTES)
        ):
            return min(offset + match.start(), end)
    return end


def _read_member(
    source: BinaryIO, start: int, max_bytes: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    source.seek(start)
    while not decompressor.eof:
        chunk = source.read(_READ_CHUNK_BYTES)
        if not chunk:
            raise _ValidationError("truncated gzip member")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _ValidationError("corrupt gzip member") from error
        if content.tell() > max_bytes:
            raise _ValidationError("gzip member too large")
    end = source.tell() - len(decompressor.unused_data)
    # A gzip member may contain multiple records or a malformed record.
    items = _scan_records(content, max_bytes, in_member=True)
    return (item._replace(start=start, end=end) for item in items), end


def _read_record(source: BinaryIO, start: int, size: int, max_bytes: int) -> Record:
    version = _VERSION_LINE.match(_read_at(source, start, _MAX_PATTERN_BYTES))
    if not version:
        raise _ValidationError("no version line")
    limit = min(start + _MAX_HEADER_BYTES, size)
    header_end = _find_pattern(source, _HEADER_END, start, limit)
    if header_end == limit:
        raise _ValidationError("unterminated header")
    header = _read_at(source, start, header_end - start)[version.end() :]
    fields = _parse_header_fields(header.decode(errors="replace"))

    block_start = header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if (
        end > size
        or _read_at(source, block_start + length, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise _ValidationError("block does not end at its declared length")
    if length > max_bytes:
        raise _ValidationError("block too large")
    block = _read_at(source, block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _ValidationError("block digest differs")
    return Record(start, end, fields, block)


def _parse_header_fields(header: str) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(" ", header).split("\r\n"):
        field = _FIELD.fullmatch(line)
        if not field:
            raise _ValidationError("malformed header line")
        name = field[1].lower()
        if name in _REQUIRED_FIELDS and name in fields:
            raise _ValidationError("header runs into another")
        fields[name] = field[2].strip()
    if not _REQUIRED_FIELDS <= fields.keys() or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise _ValidationError("required field missing or invalid")
    return fields


def _digest_matches(digest_header: str, block: bytes) -> bool:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, block).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")

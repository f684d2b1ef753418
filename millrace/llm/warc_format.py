"""Low-level WARC (ISO 28500) parsing: record validation and resynchronization after corrupt data."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# A value in a Spark row is limited to 2 GiB, and gzip members are decompressed in memory.
MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REPEATABLE_FIELDS = ("warc-concurrent-to", "warc-protocol")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_STEP_BYTES = 8 << 10


class Record(NamedTuple):
    """A valid record with lowercase field names, and the byte range of the record or its gzip member in the file."""

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range that produced no record, and the first validation failure in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message is used as the gap reason."""


class _StreamBuffer:
    """A sliding buffer over a stream, starting at the current record and filled on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._start = 0
        self._held = bytearray()

    def get(self, offset: int, size: int) -> bytearray:
        """Return ``size`` bytes starting at ``offset``, or fewer at the end of the stream."""
        while self._start + len(self._held) < offset + size and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._held += chunk
        return self._held[offset - self._start : offset - self._start + size]

    def forget_before(self, offset: int) -> None:
        del self._held[: offset - self._start]
        self._start = offset


def scan(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield an archive's records and gaps in order. Together they cover every byte of the archive.

    Uncompressed records and gzip members may be mixed. A member must decompress and match its checksum.
    A record needs a version line, a well-formed header with all mandatory fields, a block of the declared
    length, a trailing blank line and matching digests. After a failure, scanning resumes at the next byte
    and looks for a gzip header or version line that passes validation, so a single fault loses at most one
    member or record. Corruption inside a valid gzip member is reported as a gap spanning the whole member,
    alongside any records recovered from it.
    """
    buffer = _StreamBuffer(stream)
    offset, pending_gap = 0, None
    while magic := buffer.get(offset, len(_GZIP_MAGIC)):
        buffer.forget_before(offset)
        try:
            if inflate and magic == _GZIP_MAGIC:
                items = _read_member(buffer, offset, max_record_bytes)
            else:
                items = [_read_record(buffer, offset, max_record_bytes)]
        except _CorruptRecordError as error:
            pending_gap = pending_gap or Gap(offset, offset, str(error))
            offset = _find_next_start(buffer, offset + 1)
            continue
        if pending_gap:
            yield pending_gap._replace(end=offset)
        yield from items
        offset, pending_gap = items[-1].end, None
    if pending_gap:
        yield pending_gap._replace(end=offset)


def _find_next_start(buffer: _StreamBuffer, offset: int) -> int:
    """Return the offset of the next candidate gzip member or record, or of the end of the stream."""
    while True:
        chunk = buffer.get(offset, _STEP_BYTES + _MAX_START_MARKER_BYTES)
        if match := _RECORD_START.search(chunk):
            return offset + match.start()
        if len(chunk) <= _STEP_BYTES:
            return offset + len(chunk)
        offset += _STEP_BYTES
        buffer.forget_before(offset)


def _read_member(
    buffer: _StreamBuffer, start: int, max_bytes: int
) -> list[Record | Gap]:
    decompressor, content, end = zlib.decompressobj(wbits=31), io.BytesIO(), start
    while not decompressor.eof:
        chunk = buffer.get(end, _STEP_BYTES)
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt_member") from error
        if content.tell() > max_bytes:
            raise _CorruptRecordError("too_large")
        end += len(chunk) - len(decompressor.unused_data)
    content.seek(0)
    items = [
        item._replace(start=start, end=end)
        for item in scan(content, max_bytes, inflate=False)
    ]
    return items or [Gap(start, end, "empty_member")]


def _read_record(buffer: _StreamBuffer, start: int, max_bytes: int) -> Record:
    fields, block_start = _read_header(buffer, start)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_length")
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError("too_large")
    terminator = buffer.get(block_start + length, len(_BLANK_LINE))
    if terminator != _BLANK_LINE:
        raise _CorruptRecordError(
            "bad_length" if len(terminator) == len(_BLANK_LINE) else "truncated_record"
        )
    block = bytes(buffer.get(block_start, length))
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif _has_plain_payload(fields, http_head):
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(
        start, block_start + length + len(_BLANK_LINE), fields, http_head, payload
    )


def _read_header(buffer: _StreamBuffer, start: int) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields and the offset of the content block."""
    size = _STEP_BYTES
    chunk = buffer.get(start, size)
    version = _VERSION_LINE.match(chunk)
    if not version:
        raise _CorruptRecordError("no_version_line")
    while (end := chunk.find(_BLANK_LINE)) < 0:
        if len(chunk) < size or size >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("bad_header")
        size *= 2
        chunk = buffer.get(start, size)
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", chunk[version.end() : end].decode(errors="replace")
    ).split("\r\n"):
        field = _FIELD.fullmatch(line)
        if not field:
            raise _CorruptRecordError("bad_header")
        name, value = field[1].lower(), field[2].rstrip(" \t")
        # A truncated header runs into the next record's header, which shows up as duplicate fields.
        if (
            name in fields
            and name.startswith(("warc-", "content-"))
            and name not in _REPEATABLE_FIELDS
        ):
            raise _CorruptRecordError("bad_header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if any(name not in fields for name in _MANDATORY_FIELDS):
        raise _CorruptRecordError("bad_header")
    return fields, start + end + len(_BLANK_LINE)


def _has_plain_payload(fields: dict[str, str], http_head: bytes) -> bool:
    """Return whether the payload digest applies to the stored bytes.

    It does not for revisit, truncated, segmented or transfer-encoded records.
    """
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    return (
        fields["warc-type"] != "revisit"
        and not is_partial
        and b"transfer-encoding" not in http_head.lower()
    )


def _check_digest(expected: str, content: bytes) -> None:
    """Verify ``content`` against an ``algorithm:value`` digest in hex or base32. Unknown algorithms are skipped."""
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm in _DIGESTS:
        actual = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        if value.lower() != actual.hex() and value.upper().rstrip(
            "="
        ) != base64.b32encode(actual).decode().rstrip("="):
            raise _CorruptRecordError("digest_mismatch")

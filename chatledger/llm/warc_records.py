"""Build WARC (ISO 28500) records and recover them from possibly corrupt files."""

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

# Larger records would not fit in a Spark row and are reported as gaps.
MAX_RECORD_BYTES = 1 << 30
# Approximate uncompressed bytes between the checkpoints used to seek within a large gzip member.
RESTART_BYTES = 4 << 20

_VERSION = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.17\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_PARTIAL_RECORD_HEADERS = {"warc-truncated", "warc-segment-number"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13
_GZIP_WBITS = 31


class Entry(NamedTuple):
    """A byte range of a file: a valid record, or a corrupt gap with its first error in `damage`."""

    offset: int
    length: int
    damage: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message names the failed check."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and adding the block digest and content length."""
    headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def salvage(file: pa.NativeFile, members: bool = True) -> Iterator[Entry]:
    """Yield every valid record in a plain or gzipped file, and gaps for the remaining bytes.

    After a validation failure, parsing resumes at the next gzip member or version line that passes
    all checks. A member may be of any size, and all its entries report the member's offset and
    length. A corrupt member is reported as a gap, but the records before the corruption are
    recovered, with a length of zero, if their block digest can be verified.
    """
    data = _BufferedFile(file)
    position, gap, recovered_ids = 0, None, set()
    while position < data.size:
        try:
            if members and data.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                member = _GzipMember(data, position)
                if member.damage:
                    for entry in member.proven_records():
                        recovered_ids.add(entry.headers["warc-record-id"])
                        yield entry
                    raise _CorruptRecordError(member.damage)
                entries, end = member.entries(), member.end
            else:
                entries, end = _parse_record(data, position)
                # Skip duplicates: the scan also finds records a corrupt member stores uncompressed.
                if gap and entries[0].headers["warc-record-id"] in recovered_ids:
                    position = end
                    continue
        except _CorruptRecordError as error:
            gap = gap or Entry(position, 0, str(error))
            position = data.next_start(position + 1)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap._replace(length=data.size - gap.offset)


class _BufferedFile:
    """A random-access file reader with a bounded buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._start, self._held = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if offset < self._start or offset + count > self._start + len(self._held):
            self._start, self._held = offset, self._file.read_at(
                max(count, _BUFFER_BYTES), offset
            )
        return self._held[offset - self._start : offset - self._start + count]

    def next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self.size, _CHUNK_BYTES):
            if match := _RECORD_START.search(
                self.read(chunk_start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return chunk_start + match.start()
        return self.size


class _GzipMember:
    """A file-like view of a gzip member's content up to any corruption. Only a prefix is cached."""

    def __init__(self, data: _BufferedFile, start: int) -> None:
        self._data = data
        self._start = start
        self._size = 0
        self._head, self._restarts = bytearray(), []
        self.end, self.damage = start, None
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        next_checkpoint = RESTART_BYTES
        try:
            for part, end in self._inflated(decompressor, start):
                self._size, self.end = self._size + len(part), end
                if not self._restarts:
                    self._head += part
                if self._size >= next_checkpoint:
                    self._restarts.append((self._size, end, decompressor.copy()))
                    next_checkpoint = self._size + RESTART_BYTES
        except _CorruptRecordError as error:
            self.damage = str(error)

    def entries(self) -> Iterator[Entry]:
        for entry in salvage(self, members=False):
            yield entry._replace(offset=self._start, length=self.end - self._start)

    def proven_records(self) -> Iterator[Entry]:
        """Yield the leading digest-verified records. The last entry is treated as corrupt."""
        for entry, _ in pairwise(self.entries()):
            if entry.damage:
                return
            if (
                _parse_digest(entry.headers.get("warc-block-digest"))[0]
                in _DIGEST_ALGORITHMS
            ):
                yield entry._replace(length=0)

    def size(self) -> int:
        return self._size

    def read_at(self, count: int, offset: int) -> bytes:
        stop = min(offset + count, self._size)
        buffer = self._head[offset:stop]
        if (offset := offset + len(buffer)) < stop:
            checkpoint_index = (
                bisect_right(
                    self._restarts, offset, key=lambda checkpoint: checkpoint[0]
                )
                - 1
            )
            content_offset, position, decompressor = self._restarts[checkpoint_index]
            for part, _ in self._inflated(decompressor.copy(), position):
                buffer += part[max(offset - content_offset, 0) : stop - content_offset]
                if (content_offset := content_offset + len(part)) >= stop:
                    break
        return bytes(buffer)

    def _inflated(self, decompressor, position: int) -> Iterator[tuple[bytes, int]]:
        """Yield each decompressed part with the file offset reached after reading it."""
        while not decompressor.eof:
            if not (chunk := self._data.read(position, _CHUNK_BYTES)):
                raise _CorruptRecordError("truncated")
            try:
                part = decompressor.decompress(chunk)
            except zlib.error:
                raise _CorruptRecordError("bad_member") from None
            position += len(chunk) - len(decompressor.unused_data)
            yield part, position


def _parse_record(data: _BufferedFile, start: int) -> tuple[list[Entry], int]:
    headers, block_start = _parse_headers(data, start)
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > data.size:
        raise _CorruptRecordError("truncated")
    if data.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    if length > MAX_RECORD_BYTES:
        raise _CorruptRecordError("oversized")

    payload = block = data.read(block_start, length)
    _verify_digest(block, headers.get("warc-block-digest"), "bad_block_digest")
    http_head = b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    is_partial = (
        headers["warc-type"] == "revisit" or headers.keys() & _PARTIAL_RECORD_HEADERS
    )
    if not is_partial and b"\r\ntransfer-encoding:" not in http_head.lower():
        _verify_digest(
            payload, headers.get("warc-payload-digest"), "bad_payload_digest"
        )
    return [Entry(start, end - start, None, headers, payload)], end


def _parse_headers(data: _BufferedFile, start: int) -> tuple[dict[str, str], int]:
    """Return the headers keyed by lowercase name, and the start offset of the content block."""
    if not _VERSION.match(data.read(start, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_record")
    read_size = _CHUNK_BYTES
    while (header_size := data.read(start, read_size).find(_BLANK_LINE)) < 0:
        if start + read_size >= data.size:
            raise _CorruptRecordError("truncated")
        if (read_size := 2 * read_size) > _MAX_HEADER_BYTES:
            raise _CorruptRecordError("bad_header")

    headers: dict[str, str] = {}
    unfolded = re.sub(
        "\r\n[ \t]+", " ", data.read(start, header_size).decode(errors="replace")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not colon or (name in headers and name in _REQUIRED_HEADERS):
            raise _CorruptRecordError("bad_header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    has_required_headers = all(map(headers.get, _REQUIRED_HEADERS))
    if not has_required_headers or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return headers, start + header_size + len(_BLANK_LINE)


def _verify_digest(content: bytes, expected: str | None, damage: str) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, value = _parse_digest(expected)
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
        if value.rstrip("=") not in encodings:
            raise _CorruptRecordError(damage)


def _parse_digest(header_value: str | None) -> tuple[str, str]:
    algorithm, _, value = (header_value or "").lower().replace("-", "").partition(":")
    return algorithm, value

"""Read and write individual WARC records (ISO 28500), stored uncompressed or as one gzip member each."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(_VERSION))
_READ_BYTES = 16 << 10
MAX_HEADER_BYTES = 1 << 20


class Record(NamedTuple):
    """A byte range in an archive. A range that cannot be parsed as a record has no headers and no block."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes | None

    def is_intact(self) -> bool:
        """Return whether the record is readable and matches its block digest, if it declares a supported one."""
        algorithm, _, expected = (
            self.headers.get("warc-block-digest", "").lower().partition(":")
        )
        if self.block is None or algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return self.block is not None
        digest = hashlib.new(algorithm, self.block).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")


def encode(
    page_id: int | None, url: str | None, html: bytes, date: str, compress: bool
) -> bytes:
    """Serialize a page as a resource record. The record ID is derived from the content, so output is deterministic."""
    digest = hashlib.sha256(html).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    record = header_text.encode() + _BLANK_LINE + html + _BLANK_LINE
    return gzip.compress(record, compresslevel=3, mtime=0) if compress else record


def scan_records(file: pa.NativeFile) -> Iterator[Record]:
    """Yield records covering every byte of an archive. After a corrupt range, resume at the next readable record."""
    offset, size = 0, file.size()
    while offset < size:
        record = _read_record_at(file, offset)
        if record is None:
            next_offset = next(
                (
                    start
                    for start in _find_candidate_offsets(file, offset + 1)
                    if _read_record_at(file, start)
                ),
                size,
            )
            record = Record(offset, next_offset - offset, {}, None)
        yield record
        offset += record.length


def hash_stored_bytes(file: pa.NativeFile, record: Record) -> bytes:
    """Return the SHA-256 digest of a record's stored bytes, without decompressing them."""
    digest = hashlib.sha256()
    for chunk in _pieces(file, record.offset, record.offset + record.length):
        digest.update(chunk)
    return digest.digest()


def _pieces(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for position in range(start, end, _READ_BYTES):
        yield file.read_at(min(_READ_BYTES, end - position), position)


def _find_candidate_offsets(file: pa.NativeFile, start: int) -> Iterator[int]:
    for position in range(start, file.size(), _READ_BYTES):
        for match in _RECORD_START.finditer(
            file.read_at(_READ_BYTES + len(_VERSION), position)
        ):
            yield position + match.start()


def _read_record_at(file: pa.NativeFile, offset: int) -> Record | None:
    is_compressed = file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
    raw_record = (
        _read_gzip_member(file, offset)
        if is_compressed
        else _read_uncompressed_record(file, offset)
    )
    parsed_header = raw_record and _parse_header(raw_record[0])
    if not parsed_header:
        return None
    (data, length), (headers, start, end) = raw_record, parsed_header
    return (
        Record(offset, length, headers, data[start:end])
        if data[end:] == _BLANK_LINE
        else None
    )


def _read_gzip_member(file: pa.NativeFile, offset: int) -> tuple[bytes, int] | None:
    """Return the decompressed content and compressed length of the gzip member at ``offset``."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    parts = []
    length = 0
    for chunk in _pieces(file, offset, file.size()):
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        length += len(chunk)
        if decompressor.eof:
            return b"".join(parts), length - len(decompressor.unused_data)
    return None


def _read_uncompressed_record(
    file: pa.NativeFile, offset: int
) -> tuple[bytes, int] | None:
    """Return the bytes and length of the uncompressed record at ``offset``."""
    data = b""
    for chunk in _pieces(file, offset, min(file.size(), offset + MAX_HEADER_BYTES)):
        data += chunk
        if _BLANK_LINE in data:
            break
    parsed_header = _parse_header(data)
    # Validate the declared end offset first so that a corrupt Content-Length cannot cause a huge read.
    if (
        not parsed_header
        or offset + parsed_header[2] > file.size()
        or file.read_at(len(_BLANK_LINE), offset + parsed_header[2]) != _BLANK_LINE
    ):
        return None
    length = parsed_header[2] + len(_BLANK_LINE)
    return file.read_at(length, offset), length


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return a record's headers, keyed by lowercase name, and the declared start and end offsets of its block."""
    header_size = data.find(_BLANK_LINE)
    if header_size < 0 or not data.startswith(_VERSION):
        return None
    fields = (
        line.partition(":")
        for line in data[:header_size].decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        return None
    start = header_size + len(_BLANK_LINE)
    return headers, start, start + int(headers["content-length"])

"""Encode and decode individual WARC 1.1 (ISO 28500) records on executors."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
RESPONSE, REVISIT = "response", "revisit"
# Spark's text writer appends a separator to every row, so use a gzip member's last byte for it.
LAST_BYTE = b"\0"
# The text reader splits files on this marker. Payloads can contain it too, so chunks are rejoined.
RECORD_START = b"WARC/1."

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 1024 * 1024
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31


def encode_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each capture as a separate gzip member, omitting the trailing ``LAST_BYTE``."""
    for batch in batches:
        slice_size = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), slice_size):
            members = [
                _gzip_member(_encode_record(row))
                for row in batch.slice(start, slice_size).to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def decode_files(
    batches: Iterable[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Parse response and revisit records from WARC files, yielding batches of a few megabytes.

    Input rows for each ``path`` must be contiguous, with ``content`` holding the file's chunks as
    split on ``RECORD_START``.
    """
    chunks = (
        (path.as_py(), content.as_py())
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
    )
    rows, n_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for fields, block in _read_records(map(itemgetter(1), file_chunks), path):
            if fields.get("warc-type") in (RESPONSE, REVISIT):
                rows.append(_row(fields, block, payloads))
                n_bytes += len(block) + 500
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _encode_record(row: Mapping[str, Any]) -> bytes:
    """Serialize a row as a response, or as a revisit with no payload if ``original`` is set."""
    header = row["own"]
    original = row["original"]
    payload = row["payload"]
    http_head = row["http_head"] or (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    block = http_head if original else http_head + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(header),
        "WARC-Date": header["date"],
        "WARC-Target-URI": _escape_uri(header["url"]),
        "WARC-Page-ID": header["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _record_id(header: Mapping[str, Any]) -> str:
    return f"<urn:uuid:{uuid.UUID(header['name'], version=4)}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member, omitting the trailing ``LAST_BYTE``.

    A member ends with the high byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended and its last byte is omitted instead.
    """
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    compressed = compressor.compress(record) + compressor.flush()
    return (
        compressed[:-1]
        if compressed.endswith(LAST_BYTE)
        else compressed + _gzip_member(b"")
    )


class _ChunkedStream(io.RawIOBase):
    """A readable stream over a file's chunks that keeps only the current chunk in memory."""

    def __init__(self, chunks: Iterator[bytes]):
        self._current = io.BytesIO(next(chunks))
        self._later = chunks

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = self._current.readinto(buffer)
        if n_bytes or (chunk := next(self._later, None)) is None:
            return n_bytes
        self._current = io.BytesIO(RECORD_START + chunk)
        return self._current.readinto(buffer)


def _read_records(
    chunks: Iterator[bytes], path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record in a file."""
    stream = io.BufferedReader(_ChunkedStream(chunks))
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{path} is damaged: {error!r}") from error


def _read_record(first_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with the format's name")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    size = int(fields["content-length"])
    if len(block := stream.read(size)) != size:
        raise EOFError("the last record is cut off")
    return fields, block


def _row(fields: Mapping[str, str], block: bytes, payloads: bool) -> dict[str, Any]:
    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        head_end = re.search(rb"\r?\n\r?\n|\Z", block).end()
        http_head = block[:head_end]
        payload = block[head_end:]
    is_response = fields["warc-type"] == RESPONSE
    digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
    if is_response:
        # Recompute the digest with the declared algorithm so it matches this file's revisits.
        algorithm = digest.partition(":")[0] if digest else "sha256"
        digest = f"{algorithm}:{hashlib.new(algorithm, payload).hexdigest()}"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "http_head": http_head if payloads else None,
        "payload_bytes": len(payload) if is_response else None,
        "payload": payload if is_response and payloads else None,
    }


def _digest_to_hex(digest: str) -> str | None:
    """Normalize an ``algorithm:value`` digest to hex, since many crawlers write Base32."""
    name, _, value = digest.lower().partition(":")
    if (algorithm := name.replace("-", "")) not in ("md5", "sha1", "sha256", "sha512"):
        return None
    if len(value) != 2 * hashlib.new(algorithm).digest_size or value.endswith("="):
        value = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    return f"{algorithm}:{value}"

"""Tests for WARC format validity, payload deduplication and page round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from feedtone.llm import plans, warc, warc_records
from feedtone.llm.tables import SCHEMAS
from feedtone.sources.tables import create_local_table
from tests.llm.support import bag, with_clashing_columns

# Synthetic payload that looks like the start of another WARC record.
EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 5
PAGES = [
    (7, "http://a.example/7", EDGE_CASE_PAYLOAD),
    (3, "http://a.example/a b\r\nX: y", EDGE_CASE_PAYLOAD),
    (7, "http://a.example/7", EDGE_CASE_PAYLOAD),
    (None, None, EDGE_CASE_PAYLOAD),
    (10, "u", "x" * 99),
    (11, "u", "x" * 99),
    (12, "u", "é" * 50),
    (13, "u", "é" * 50),
    (14, "u", None),
    (15, "u", ""),
    (16, "u", "long " * 4_000_000),
]
REFERS_TO = {7: 3, None: 3, 13: 12}


def members(path: Path) -> list[bytes]:
    data, gzip_members = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return [member for member in gzip_members if member]


def make_external_record(record_type: str, url: str, payload: bytes) -> bytes:
    block = b"HTTP/1.0 404 Not Found\r\n\r\n" + (
        payload if record_type == "response" else b""
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_duplicate_payloads_become_revisits_of_first_record(spark, tmp_path):
    pages = with_clashing_columns(create_local_table(spark, PAGES, SCHEMAS["pages"]))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert bag(plans.warc_revisits(spark, str(tmp_path)).collect()) == bag(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if page_id in REFERS_TO else "response",
            REFERS_TO.get(page_id),
        )
        for page_id, payload in payloads
    )


def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path, as_if_large):
    rows = PAGES[:-1] + [(n, "u", EDGE_CASE_PAYLOAD) for n in range(100, 160)]
    pages = create_local_table(spark, rows, SCHEMAS["pages"]).repartition(3)
    warc.write_archives(
        warc.pages_to_captures(pages), str(tmp_path / "out"), records_per_file=10
    )

    records = [
        record for file in tmp_path.glob("out/*.warc.gz") for record in members(file)
    ]
    assert (
        len(records) == len(rows)
        and sum(EDGE_CASE_PAYLOAD.encode() in record for record in records) == 1
    )
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    actual = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out"))
    ).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert bag((row.page_id, bytes(row.payload)) for row in actual) == bag(expected)
    pages_by_record = {row.record_id: row.page_id for row in actual}
    assert all(
        pages_by_record.get(row.refers_to_record) == row.refers_to for row in actual
    )


def test_external_archives_are_deduplicated_with_regenerated_headers(spark, tmp_path):
    body = b"gone " * 40
    (source := tmp_path / "in").mkdir()
    record_specs = [("request", "a"), ("response", "a"), ("response", "b")]
    (source / "1.warc").write_bytes(
        b"".join(make_external_record(*spec, body) for spec in record_specs)
    )
    (source / "2.warc.gz").write_bytes(
        gzip.compress(make_external_record("revisit", "c", body))
    )
    warc.deduplicate_archives(spark, str(source), str(tmp_path / "out"))

    actual = warc.read_archives(spark, str(tmp_path / "out")).orderBy("url").collect()
    assert [row.record_type for row in actual] == ["response", "revisit", "revisit"]
    assert {
        (row.date, row.payload_digest, bytes(row.http_head)[:12]) for row in actual
    } == {
        (
            "2020-01-02T03:04:05Z",
            f"sha256:{hashlib.sha256(body).hexdigest()}",
            b"HTTP/1.0 404",
        )
    }
    with pytest.raises(ValueError, match="1 revisits"):
        warc.deduplicate_archives(
            spark, str(source / "2.warc.gz"), str(tmp_path / "lossy")
        )


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record(warc_records.RESPONSE, "a", b"x" * 50)[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_truncated_gzip_archive_error_includes_filename(spark, tmp_path):
    member = gzip.compress(make_external_record(warc_records.RESPONSE, "a", b"x" * 50))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-20])
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE.*cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_decoder_streams_records_without_reading_whole_file():
    record = make_external_record(
        warc_records.RESPONSE, "a/WARC/1.0", EDGE_CASE_PAYLOAD.encode() + b"x" * 10**5
    )
    chunks = [b"", *record.split(warc_records.RECORD_START)[1:] * 10_000]
    chunk_iter = iter(chunks)
    batches = (
        pa.record_batch({"path": ["large"], "content": [chunk]}) for chunk in chunk_iter
    )
    first_batch = next(warc_records.decode_files(batches, payloads=True))
    assert set(first_batch["payload"].to_pylist()) == {
        EDGE_CASE_PAYLOAD.encode() + b"x" * 10**5
    }
    assert len(list(chunk_iter)) > 0.99 * len(chunks)


def test_empty_pages_table_returns_no_records(spark, tmp_path):
    create_local_table(spark, [], SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert plans.warc_revisits(spark, str(tmp_path)).isEmpty()

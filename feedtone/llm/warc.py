"""Read and write WARC archives that store each payload once and duplicates as revisit records.

Only headers are shuffled by payload digest. Each payload is written by the task that reads it,
unless the table of duplicate digests is too large to broadcast. All I/O uses Spark's built-in file
sources, so archives can live on any storage Spark supports, and a lost executor leaves no partial
file behind.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedtone.llm import warc_records
from feedtone.llm.frames import content_digest, text_or_empty
from feedtone.llm.warc_records import RESPONSE, REVISIT
from feedtone.operators.joins import join_stored, make_lookup_joiner
from feedtone.storage.folders import Folder, creating
from feedtone.storage.scratch import materialize, scratch_scope

# Below this size, a revisit record's extra headers take more space than the payload.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000

_RECORD_SCHEMA = from_arrow_schema(warc_records.RECORD_SCHEMA)


def pages_to_captures(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures dated ``fetched_at``.

    ``fetched_at`` defaults to now. The payload is the UTF-8 encoded HTML, or empty if the HTML is
    null. Other columns are ignored.
    """
    timestamp = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.lit(None).cast("binary").alias("http_head"),
        text_or_empty("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one individually gzipped record per capture to ``.warc.gz`` files in a new directory.

    ``captures`` has the schema returned by ``pages_to_captures``. Among captures with identical
    payloads of at least ``min_revisit_bytes``, the one with the smallest ``page_id`` becomes the
    response and the rest become revisits. Null IDs sort last, and ties are broken by date and URL.
    Rows that match on all of these produce identical records. A null URL is written as
    ``about:blank``. Empty input produces no records.
    """
    spark = captures.sparkSession
    payload = F.coalesce("payload", F.lit(b""))
    header_cols = [F.isnull("page_id").alias("unnamed"), "page_id", "date", "url"]
    hashed = captures.select(
        *header_cols,
        "http_head",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_id = content_digest(
        F.to_json(F.struct(F.lit(uuid.uuid4().hex), *header_cols, "digest"))
    )
    with_ids = hashed.withColumn("own", F.struct(*header_cols, record_id.alias("name")))

    with scratch_scope(), creating(Folder(spark, path)) as staging_dir:
        eligible = with_ids.where(F.octet_length("payload") >= min_revisit_bytes)
        groups = eligible.groupBy("digest").agg(
            F.min("own").alias("first"), F.count("*").alias("n")
        )
        duplicates = groups.where("n > 1").drop("n")
        original = F.col("first")
        records = join_stored(
            with_ids, materialize(duplicates), "digest", "left"
        ).select(
            *("own", "digest", "http_head", "payload"),
            F.when(original["name"] != F.col("own.name"), original).alias("original"),
        )
        gzip_members = records.mapInArrow(warc_records.encode_records, "member binary")
        writer = gzip_members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            staging_dir.path,
            compression="none",
            lineSep=warc_records.LAST_BYTE.decode(),
        )
        staging_dir.change_suffix(".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files under ``path``.

    The output schema is ``warc_records.RECORD_SCHEMA``. If ``payloads`` is false, payloads are
    still read, measured and hashed, but not returned. Gzipped files of any size are streamed;
    uncompressed files are loaded fully into memory. A corrupt file fails the job with an error
    that names the file.
    """
    separator = warc_records.RECORD_START.decode()
    # Gzip files are not splittable, so a file's chunks reach one task contiguously and in order.
    gzipped = spark.read.text(
        path, lineSep=separator, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("_metadata.file_path", F.col("value").cast("binary"))
    reader = spark.read.format("binaryFile")
    uncompressed = reader.load(path, pathGlobFilter="*.warc", recursiveFileLookup=True)
    decode = partial(warc_records.decode_files, payloads=payloads)
    return (
        uncompressed.select("path", "content")
        .union(gzipped)
        .mapInArrow(decode, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload``, ``payload_bytes`` and ``refers_to`` from its response.

    Responses are matched by payload digest, taking the first if several match; ``refers_to`` is the
    response's page ID. All three columns are null for a revisit with no matching response in
    ``records``. Responses pass through unchanged.
    """
    materialized = materialize(records)
    responses = materialized.where(F.col("record_type") == RESPONSE)
    revisits = materialized.where(F.col("record_type") == REVISIT).drop(
        "payload", "payload_bytes"
    )
    revisit_digests = materialize(revisits.select("payload_digest").distinct())

    def first_value(name: str) -> Column:
        return F.min_by(
            name, F.struct(F.isnull("page_id"), "page_id", "date", "record_id")
        )

    originals = (
        join_stored(responses, revisit_digests, "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(
            first_value("page_id").alias("refers_to"),
            *(first_value(name).alias(name) for name in ("payload", "payload_bytes")),
        )
    )
    # Payload size is unbounded, so never broadcast; use a shuffle join with salted hot keys.
    resolved = make_lookup_joiner(revisits, "payload_digest", "left", small=False)(
        originals
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives under ``source`` to ``target``, deduplicating payloads.

    Dates, URLs and HTTP headers are preserved; record IDs, digests and references are regenerated.
    Raises ``ValueError`` if a revisit's response is missing, since its payload would be lost.
    """
    with scratch_scope():
        captures = resolve_revisits(read_archives(spark, source))
        if n_unresolved := captures.where(F.isnull("payload_bytes")).count():
            raise ValueError(
                f"{n_unresolved} revisits below {source} have no response there"
            )
        write_archives(captures, target)

"""Replace personal identifiers with keyed, format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values therefore stay linkable across
documents and runs, and distinct values stay distinct, with no lookup table or shuffle. Anyone with
the key can reverse the replacement, so this is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

import warnings
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm.feistel import Permutation
from feedtone.llm.frames import pack_rows, sliced_udf, unpack_rows
from feedtone.llm.identifiers import PREFILTER_PATTERN, find_replacements
from feedtone.llm.words import to_utf8_bytes

# Spark redacts config values from its logs when the config name contains "secret".
KEY_CONFIG = "spark.feedtone.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key from ``KEY_CONFIG``, or warn and fall back to an insecure default."""
    key = spark.conf.get(KEY_CONFIG, None)
    if not key:
        warnings.warn(
            f"{KEY_CONFIG} is not set, so anyone can undo the pseudonyms", stacklevel=2
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def pseudonymise(docs: DataFrame, key: bytes, spans: str | None = None) -> DataFrame:
    """Replace every valid identifier anywhere in ``text`` with its pseudonym.

    ``identifiers.PSEUDONYMISERS`` lists the supported kinds. Numbers that fail validation, such as
    a 16-digit order number, are unchanged, as are null and empty texts. Text length is preserved.
    Rows are processed independently, so nulls, duplicates and extra columns pass through.

    If ``spans`` names a column, it is set to the ``kind``, ``start`` and exclusive ``end`` of the
    replaced values, as 0-based code point offsets.
    """
    return _rewrite_documents(docs, Permutation(key), spans)


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key.

    Identifiers are detected again, so one that overlaps an invalid number, such as a card number
    preceded by four digits, is not restored if its pseudonym happens to make that number valid.
    """
    return _rewrite_documents(docs, Permutation(key, inverse=True), None)


def _rewrite_documents(
    docs: DataFrame, permute: Permutation, spans: str | None
) -> DataFrame:
    if not permute.key:
        raise ValueError("the key must not be empty")
    text = F.col("text").cast("string")
    rewrite_udf = sliced_udf(
        partial(_rewrite_texts, permute=permute), f"text binary, spans {_SPANS_SCHEMA}"
    )
    # Prefilter so that only texts that may contain an identifier are sent to Python.
    rows = pack_rows(
        docs,
        old=text,
        new=rewrite_udf(F.when(text.rlike(PREFILTER_PATTERN), text.cast("binary"))),
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("new.text").cast("string"), "old")
    )
    span_cols = {spans: F.coalesce("new.spans", F.array())} if spans else {}
    return unpack_rows(rows.withColumns({"row": row, **span_cols}), *span_cols)


def _rewrite_texts(texts: pa.Array, permute: Permutation) -> pa.Array:
    return pa.array(
        [_rewrite_text(text, permute) for text in to_utf8_bytes(texts)],
        _REWRITE_RESULT_TYPE,
    )


def _rewrite_text(
    encoded: bytes, permute: Permutation
) -> tuple[bytes | None, list[tuple]]:
    """Return the rewritten text (None if unchanged) and the spans. Invalid UTF-8 is preserved."""
    text = encoded.decode(errors="surrogateescape")
    parts = []
    spans = []
    offset = 0
    for kind, start, pseudonym in find_replacements(text, permute):
        parts += [text[offset:start], pseudonym]
        offset = start + len(pseudonym)
        spans.append((kind, start, offset))
    if not spans:
        return None, spans
    return "".join([*parts, text[offset:]]).encode(errors="surrogateescape"), spans

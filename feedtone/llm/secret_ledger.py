"""Incremental secret scanning, with a ledger of the blobs that each rule has already scanned.

A blob is a text, content-addressed by its SHA-256. Each rule version scans a blob once, regardless
of how many paths and historical versions share it or how often the scan runs. The ledger stores
secret offsets, never the secrets themselves. A small scan shuffles only its own blobs' ledger rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtone.functions.arrays import let
from feedtone.llm.frames import text_or_empty, unpack_rows
from feedtone.operators.joins import fits_broadcast, join_stored
from feedtone.sources.tables import create_local_table
from feedtone.storage.folders import Folder, creating
from feedtone.storage.scratch import materialize, scratch_scope

_SCANNED_SCHEMA = "blob string, rules array<string>"
_FINDINGS_SCHEMA = "blob string, rule string, start long, end long"


@dataclass(frozen=True)
class Rule:
    """Detects one ``kind`` of secret as leftmost, non-overlapping matches of a Java ``pattern``.

    The secret is capture group ``group``, which must end where the match ends. A match whose secret
    is shorter than ``min_length`` characters is dropped, but still consumes its text. The span
    covers the secret, or with ``whole_match`` the entire match, such as a name and its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Fingerprint of the rule's fields, so that editing a rule triggers a full rescan."""
        # Omit ``whole_match`` when unset, for compatibility with ledgers written without it.
        fields = astuple(self) if self.whole_match else astuple(self)[:-1]
        return f"{self.kind}@{hashlib.sha256(repr(fields).encode()).hexdigest()[:12]}"


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Private keys in PEM form, JSON web tokens, and passwords inside URLs.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/:@]++)(?=@)", group=1, min_length=6),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only scan ledger. Each scan with pending blobs atomically adds one subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def scan(
        self, versions: DataFrame, id_cols: Sequence[str], rules: Sequence[Rule] = RULES
    ) -> DataFrame:
        """Scan each row and return its ``id_cols`` (e.g. path and commit), ``blob`` and ``spans``.

        A span has the ``kind``, ``start`` and exclusive ``end`` of a secret in the full ``text``,
        as zero-based code point offsets. Spans are sorted by start, with ties broken by rule order.

        Null text is treated as the empty blob, which has no spans. Rows with null or duplicate ids
        are reported like any other. Extra columns are ignored, and empty input gives empty output.
        """
        blobs = versions.select(
            F.struct(*id_cols).alias("row"),
            F.sha2(text_or_empty(), 256).alias("blob"),
            text_or_empty().alias("text"),
        )
        blob_refs = materialize(blobs.drop("text"))
        prefilter = _make_blob_prefilter(blob_refs.select("blob"))
        with scratch_scope():
            pending = materialize(
                _find_pending_blobs(blob_refs, prefilter(self.scanned()), rules)
            )
            if not pending.isEmpty():
                self._commit(_with_text(pending, blobs.drop("row")), rules)
        spans_by_blob = materialize(_collect_spans(prefilter(self.findings()), rules))
        joined = join_stored(blob_refs, spans_by_blob, "blob", "left")
        spans = F.coalesce("spans", F.array())
        return unpack_rows(joined.withColumn("spans", spans), "blob", "spans")

    def scanned(self) -> DataFrame:
        """Return one row per ``blob`` per scan, with the versions of the ``rules`` applied."""
        return self._table("scanned", _SCANNED_SCHEMA)

    def findings(self) -> DataFrame:
        """Return the ``blob``, ``rule`` version, ``start`` and ``end`` of every recorded secret."""
        return self._table("findings", _FINDINGS_SCHEMA).distinct()

    def _table(self, name: str, schema: str) -> DataFrame:
        paths = [folder.path for folder in self.folder.glob(f"scan-*/{name}")]
        if not paths:
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, pending: DataFrame, rules: Sequence[Rule]) -> None:
        matches = F.flatten(F.array_compact(F.array(*map(_matches, rules))))
        scanned = materialize(pending.select("blob", "rules", matches.alias("matches")))
        cumulative_window = Window.partitionBy("blob", "rule").orderBy("number")
        match_offsets = scanned.select("blob", F.inline("matches")).withColumn(
            "end", F.sum("advance").over(cumulative_window)
        )
        start = (F.col("end") - F.col("length")).alias("start")
        findings = match_offsets.filter("long_enough").select(
            "blob", "rule", start, "end"
        )
        with creating(self.folder / f"scan-{uuid.uuid4().hex}") as staging_dir:
            scanned.drop("matches").write.parquet((staging_dir / "scanned").path)
            findings.write.parquet((staging_dir / "findings").path)


def _make_blob_prefilter(blobs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a pre-shuffle semi-join filter on ``blobs``, or a no-op if too large to broadcast."""
    if fits_broadcast(blobs):
        return lambda df: df.join(F.broadcast(blobs), "blob", "semi")
    return lambda df: df


def _find_pending_blobs(
    blob_refs: DataFrame, scanned: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that still need scanning, with the versions of their unapplied ``rules``."""
    applied_rules = scanned.groupBy("blob").agg(
        F.flatten(F.collect_list("rules")).alias("done")
    )
    current_rules = F.lit([rule.version for rule in rules]).cast("array<string>")
    missing_rules = F.array_except(current_rules, F.coalesce("done", F.array())).alias(
        "rules"
    )
    scan_status = (
        blob_refs.select("blob").distinct().join(applied_rules, "blob", "left")
    )
    return scan_status.select("blob", missing_rules).filter(F.size("rules") > 0)


def _collect_spans(findings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect a sorted array of spans for each blob with findings from ``rules``."""
    versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    with_rule_position = findings.withColumn(
        "place", F.array_position(versions, F.col("rule"))
    )
    kind = F.element_at(kinds, F.col("place").cast("int")).alias("kind")
    span = F.struct(kind, "start", "end").alias("span")
    spans = F.array_sort(F.collect_list(F.struct("start", "place", span)))["span"]
    return (
        with_rule_position.filter("place > 0").groupBy("blob").agg(spans.alias("spans"))
    )


def _with_text(pending: DataFrame, blobs: DataFrame) -> DataFrame:
    """Join one text to each pending blob, broadcasting if possible to avoid shuffling the rest."""
    if fits_broadcast(pending):
        return blobs.join(F.broadcast(pending), "blob").dropDuplicates(["blob"])
    return blobs.dropDuplicates(["blob"]).join(pending, "blob")


def _matches(rule: Rule) -> Column:
    """Return each match's span ``length`` and its end offset relative to the previous match's end.

    Spark does not expose match offsets, but splitting on the pattern gives the gaps between them.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def to_match_struct(parts: Column, index: Column) -> Column:
        gap_length, match_length, secret_length = (
            F.length(parts[name]) for name in ("gap", "whole", "secret")
        )
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (gap_length + match_length).alias("advance"),
            (match_length if rule.whole_match else secret_length).alias("length"),
            (secret_length >= rule.min_length).alias("long_enough"),
        )

    def build_match_structs(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(full_matches))
        zipped = F.arrays_zip(
            gaps, full_matches, F.regexp_extract_all(text, pattern, rule.group)
        )
        match_parts = zipped.cast(
            "array<struct<gap: string, whole: string, secret: string>>"
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(match_parts, to_match_struct)
        )

    is_pending = F.array_contains("rules", rule.version)
    return F.when(
        is_pending, let(F.regexp_extract_all(text, pattern, 0), build_match_structs)
    )

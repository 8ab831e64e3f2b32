"""Query plans that run each corpus operator on its table, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm import mixing, quality, toxicity, warc
from feedtone.llm.decontamination import measure_contamination
from feedtone.llm.embedding_dedup import find_near_duplicate_vectors
from feedtone.llm.jaccard_join import find_near_duplicate_groups
from feedtone.llm.pseudonyms import pseudonymise, get_session_key
from feedtone.llm.secret_ledger import BASE_RULES, SecretLedger
from feedtone.llm.tables import read_corpus_table
from feedtone.storage.scratch import scratch_path


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category, and whether it is rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chain = toxicity.train_chain_from_keywords(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, chain)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions in a mix weighted by the square root of source size."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mixing.mix(docs, mixing.temperature_weights(docs)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    size_class = F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "size_class", size_class
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, labels, ["size_class"])
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger, and list and count the detected spans."""
    ledger = SecretLedger(spark, scratch_path(spark, "secret-ledger"))
    findings = ledger.scan(read_corpus_table(spark, data_dir, "documents"), ["doc_id"])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's cosine near duplicates within its label, and assign its component id."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, and the replaced spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pseudonymise(docs, get_session_key(spark), spans="spans")
    return pseudonymised.withColumn("n_replaced", F.size("spans").cast("long"))


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, read them back and resolve revisits."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_corpus_table(spark, data_dir, "pages")), folder
    )
    return warc.resolve_revisits(
        warc.read_archives(spark, folder, payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate component id."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))

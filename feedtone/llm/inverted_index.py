"""A persisted positional inverted index, with exact phrase and proximity search.

The index is partitioned by document: each task writes the posting lists for its own documents.
Building it therefore never shuffles postings, and very common words do not cause data skew.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtone.llm.frames import text_or_empty
from feedtone.operators.joins import fits_broadcast, join_stored, make_lookup_joiner
from feedtone.storage.scratch import materialize

# List each character explicitly: Java regex uses a lookup table for single characters but tests
# ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD = f"[^{_SEPARATORS}]+"
# Bytes of text per task, sized so that its postings (15x larger) can be sorted in memory.
SEGMENT_BYTES = 5 * 1024 * 1024

_POSTINGS = "term string, doc_key long, position int"
_DOCUMENTS = "doc_key long, doc_id long, n_words long"


def tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def term_of(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but only equivalent for ASCII words."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        translated
    )


def document_key() -> Column:
    """Return a 64-bit hash of id and text, to distinguish rows with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


class PositionalIndex:
    """An index stored as ``postings`` (term, document, 0-based position) and ``documents``."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_POSTINGS).parquet(f"{path}/postings")
        self.documents = spark.read.schema(_DOCUMENTS).parquet(f"{path}/documents")

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word of ``text`` in a new folder. ``documents`` has one row per input row."""
        spark = docs.sparkSession
        keyed_docs = docs.select(
            document_key().alias("doc_key"),
            F.col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().alias("text"),
        )
        n_bytes = keyed_docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        segments = keyed_docs.repartition(n_bytes // SEGMENT_BYTES + 1)
        words = segments.select("doc_key", F.posexplode(tokenize(F.col("text"))))
        postings = words.select(
            term_of(F.col("col")).alias("term"),
            "doc_key",
            F.col("pos").alias("position"),
        )
        # A single numeric sort key enables radix sort and still clusters the postings by term.
        sorted_postings = postings.sortWithinPartitions(F.hash("term"))
        sorted_postings.write.parquet(f"{path}/postings", compression="zstd")

        stored_postings = spark.read.schema(_POSTINGS).parquet(f"{path}/postings")
        lengths = stored_postings.groupBy("doc_key").agg(
            (F.max("position") + 1).alias("n_words")
        )
        documents = keyed_docs.drop("text").join(lengths, "doc_key", "left")
        n_words = F.zeroifnull("n_words").cast("long")
        documents.withColumn("n_words", n_words).write.parquet(f"{path}/documents")
        return cls(spark, path)

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, given as a unique ``phrase`` and a ``terms`` array.

        Returns ``phrase``, ``doc_key``, ``start``, the matched ``positions`` and ``exact``. Each
        term may be up to ``slack`` words from its expected position relative to the rarest term.

        Only the posting lists of a phrase's two rarest terms are read in full. The remaining terms
        are checked at the candidate positions where those two match.
        """
        exploded = F.posexplode("terms").alias("offset", "term")
        terms = materialize(
            phrases.select("phrase", F.size("terms").alias("n_terms"), exploded)
        )
        small = fits_broadcast(terms)
        terms = self._by_rarity(terms, small)
        starts = materialize(self._intersect_rarest(terms, slack, small))
        probes = make_lookup_joiner(starts, "phrase", "inner", small)(terms)
        probes = probes.withColumn("shift", _explode_offsets(F.lit(slack)))
        probes = probes.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("shift")
        )
        candidate_docs = materialize(starts.select("doc_key").distinct())
        candidate_postings = join_stored(
            self.postings, candidate_docs, "doc_key", "semi"
        )
        matches = probes.join(
            candidate_postings, ["doc_key", "position", "term"], "semi"
        )
        occurrences = matches.groupBy("phrase", "doc_key", "start", "n_terms").agg(
            F.size(F.collect_set("offset")).alias("n_found"),
            F.array_sort(F.collect_set("position")).alias("positions"),
            (F.count_if(F.col("shift") == 0) == F.col("n_terms")).alias("exact"),
        )
        return occurrences.filter("n_found = n_terms").drop("n_found", "n_terms")

    def _by_rarity(self, terms: DataFrame, small: bool) -> DataFrame:
        """Rank each phrase's terms by ``rarity`` (1 is rarest), dropping phrases with unseen terms.

        Terms with colliding hashes share a count. Counts only affect ranking, since matching
        compares the terms themselves.
        """
        counts = self._narrowed_to(terms, small).groupBy(_term_hash()).count()
        hashed = terms.select("*", _term_hash())
        with_counts = make_lookup_joiner(hashed, "term_hash", "inner", small)(
            materialize(counts)
        )
        phrase_window = Window.partitionBy("phrase")
        ranked = with_counts.withColumns(
            {
                "rarity": F.row_number().over(phrase_window.orderBy("count", "offset")),
                "n_known": F.count("*").over(phrase_window),
            }
        )
        return materialize(
            ranked.filter("n_known = n_terms").drop("term_hash", "count", "n_known")
        )

    def _intersect_rarest(self, terms: DataFrame, slack: int, small: bool) -> DataFrame:
        """Find phrase starts by intersecting the two rarest terms' offset-adjusted postings."""
        rarest = terms.filter("rarity <= 2")
        hits = make_lookup_joiner(
            self._narrowed_to(rarest, small), "term", "inner", small
        )(rarest)
        hits = hits.withColumn("shift", _explode_offsets((F.col("rarity") - 1) * slack))
        start = (F.col("position") - F.col("offset") - F.col("shift")).alias("start")
        candidates = hits.groupBy("phrase", "doc_key", start, "n_terms").agg(
            F.bit_count(F.bit_or("rarity")).alias("n_lists")
        )
        return candidates.filter("n_lists = least(n_terms, 2)").select(
            "phrase", "doc_key", "start"
        )

    def _narrowed_to(self, terms: DataFrame, small: bool) -> DataFrame:
        """Return the postings, prefiltered by term hash if ``terms`` can be broadcast."""
        if not small:
            return self.postings
        term_hashes = F.broadcast(terms.select(_term_hash()).distinct())
        hashed_postings = self.postings.select("*", _term_hash())
        return hashed_postings.join(term_hashes, "term_hash", "semi").drop("term_hash")


def _term_hash() -> Column:
    """Hash ``term``, since Spark joins and groups faster on numeric keys than on strings."""
    return F.xxhash64("term").alias("term_hash")


def _explode_offsets(slack: Column) -> Column:
    return F.explode(F.sequence(-slack, slack))

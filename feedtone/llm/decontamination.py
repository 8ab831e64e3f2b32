"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.llm.frames import (
    pack_rows,
    content_digest,
    materialize_with_cleanup,
    text_or_empty,
    unpack_rows,
)
from feedtone.llm.inverted_index import PositionalIndex, document_key, term_of, tokenize
from feedtone.operators.joins import join_stored
from feedtone.storage.scratch import materialize, scratch_folder

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return ``PositionalIndex.search`` results for every benchmark n-gram, with its ``item_id``.

    An n-gram is ``ngram_size`` consecutive words of an item's ``text``, or the whole text if it is
    shorter. Items with no words produce no n-grams.
    """
    terms = F.transform(tokenize(text_or_empty()), term_of)
    items = benchmark.select("item_id", terms.alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - ngram_size + 1, F.lit(1)))
    slices = F.transform(starts, lambda start: F.slice("all", start, ngram_size))
    ngrams = items.select("item_id", F.explode(slices).alias("terms")).filter(
        F.size("terms") > 0
    )
    phrase_digest = content_digest(F.array_join("terms", " "))
    ngrams = materialize(ngrams.distinct().withColumn("phrase", phrase_digest))
    matches = index.search(ngrams.select("phrase", "terms").distinct(), slack)
    return join_stored(
        materialize(matches), ngrams.select("phrase", "item_id"), "phrase"
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``n_words``, ``n_hit`` and sorted ``items`` for each row.

    ``n_hit`` counts the words covered by any n-gram match. Null and empty texts have no words, and
    long texts are not truncated. Each row is evaluated on its own text, even if its id is null or
    duplicated. Duplicate items count once; items with a null id add to ``n_hit`` but not ``items``.
    Other columns are ignored. Empty ``docs`` produces no rows; an empty benchmark produces no hits.

    The index is deleted afterwards. To check more benchmarks without rescanning the texts, keep a
    ``PositionalIndex`` and call ``find_benchmark_matches``.
    """

    def compute() -> DataFrame:
        index = PositionalIndex.build(docs, scratch_folder(docs.sparkSession).path)
        matches = find_benchmark_matches(index, benchmark, ngram_size, slack)
        matched_words = matches.select(
            "doc_key", "item_id", F.explode("positions").alias("position")
        )
        hits = matched_words.groupBy("doc_key").agg(
            F.size(F.collect_set("position")).cast("long").alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        return index.documents.join(materialize(hits), "doc_key", "left").withColumns(
            {"n_hit": F.zeroifnull("n_hit"), "items": F.coalesce("items", F.array())}
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return the rows with no hits from ``measure_contamination``, preserving all columns."""
    contaminated = (
        measure_contamination(docs, benchmark, ngram_size, slack)
        .filter("n_hit > 0")
        .select("doc_key")
    )
    return unpack_rows(
        join_stored(
            pack_rows(docs, doc_key=document_key()), contaminated, "doc_key", "anti"
        )
    )

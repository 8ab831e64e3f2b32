"""Pair positive and negative scores by ID and text within a batch interval.

Joining the two scores of m records with the same interval, ID and text produces m * m identical
rows. To avoid running that join, records are counted and each group is scored once. Groups are
expanded only for consumers that need the individual rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.functions.text import tokens, utf16_length
from feedtone.functions.times import floor_time
from feedtone.operators.repeats import repeat_rows
from feedtone.operators.scoring import remove_stop_words, score_tokens, drop_null_text
from feedtone.operators.word_lists import WordLists

BATCH_INTERVAL = timedelta(seconds=5)
PAIR_KEY = ["batch_start", "id", "text"]
SCORES = ["ratio_pos", "ratio_neg", "label"]


def batch_start(interval: timedelta = BATCH_INTERVAL) -> Column:
    """Return the start of the batch interval that contains ``published_at``."""
    return floor_time("published_at", interval).alias("batch_start")


def pair_groups(
    records: DataFrame, word_lists: WordLists, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return one scored row per ``PAIR_KEY``, with its record count in ``n_records``."""
    filtered = remove_stop_words(
        drop_null_text(records, "record_value"), word_lists.stop, "record_value"
    )
    groups = filtered.groupBy(
        batch_start(interval),
        utf16_length("record_value").alias("id"),
        F.col("filtered_text").alias("text"),
    ).agg(F.count("*").alias("n_records"))
    scored = score_tokens(groups.withColumn("tokens", tokens("text")), word_lists)
    return scored.select(*PAIR_KEY, *SCORES, "n_records")


def count_pairs(groups: DataFrame, n_previous: Column | int = 0) -> DataFrame:
    """Add ``n_pairs``, the number of new pairs in a group that already had ``n_previous`` records."""
    n_records = F.col("n_records")
    return groups.withColumn("n_pairs", n_records * (n_records + 2 * n_previous))


def expand_pairs(pair_counts: DataFrame) -> DataFrame:
    """Expand the output of ``count_pairs`` to one row per pair."""
    return repeat_rows(pair_counts.select(*PAIR_KEY, *SCORES, "n_pairs"), "n_pairs")

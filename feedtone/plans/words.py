"""Plans for auditing and maintaining the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtone.jobs import list_growth
from feedtone.operators import scoring
from feedtone.operators.word_lists import WordLists
from feedtone.plans.dataset import Dataset
from feedtone.reports import lexicon
from feedtone.storage.scratch import scratch_path


def load_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lists as text files, reload them, and count duplicate and unusable entries."""
    paths = Dataset(spark, data_dir).export_lists(scratch_path(spark, "lists"))
    return lexicon.list_audit(WordLists.from_files(spark, *paths))


def lexicon_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lexicon entry's hits and the labels that would change without it."""
    dataset = Dataset(spark, data_dir)
    return lexicon.word_usage(dataset.scored_posts(), dataset.lists)


def unlisted_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the polarity of words in neither lexicon to identify candidate entries."""
    dataset = Dataset(spark, data_dir)
    return lexicon.unlisted_polarity(dataset.scored_posts(), dataset.lists)


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing stop words before scoring changes labels and lexicon hits."""
    dataset = Dataset(spark, data_dir)
    return lexicon.stop_list_impact(dataset.scored_posts(), dataset.lists)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words remaining after stop word removal, as candidates for the stop list."""
    dataset = Dataset(spark, data_dir)
    return lexicon.frequent_words(
        scoring.remove_stop_words(dataset.posts(), dataset.stop_list)
    )


def grow_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand both lexicons in three passes, write them as text files, and return the new words."""
    dataset = Dataset(spark, data_dir)
    new_words = list_growth.expand_lexicons(dataset.posts(), dataset.lists)
    list_growth.write_expanded_lexicons(
        dataset.lists, new_words, scratch_path(spark, "grown-lists")
    )
    return new_words

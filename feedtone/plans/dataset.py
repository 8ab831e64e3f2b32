"""Access to a data directory that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedtone.operators import scoring
from feedtone.operators.tracking import filter_by_keywords
from feedtone.operators.word_lists import StopList, WordList, WordLists
from feedtone.sources.tables import read_table, read_texts, stream_table
from feedtone.sources.word_files import write_word_file

WORD_LIST_NAMES = ("stop_words", "positive_words", "negative_words")


class Dataset:
    """Loader for the tables in ``data_dir`` and the inputs shared by most plans."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table for text processing, which should run in parallel across all cores."""
        return read_texts(self.spark, name, self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, name, self.path(name))

    @cached_property
    def lists(self) -> WordLists:
        return WordLists.from_tables(*map(self.table, WORD_LIST_NAMES))

    def export_lists(self, output_dir: str) -> list[str]:
        """Write the three word lists as text files for the jobs to read, and return the paths."""
        paths = [f"{output_dir}/{name}" for name in WORD_LIST_NAMES]
        for name, path in zip(WORD_LIST_NAMES, paths):
            write_word_file(self.table(name), path)
        return paths

    @cached_property
    def stop_list(self) -> StopList:
        return StopList(WordList.of(self.table("stop_words")))

    @cached_property
    def keywords(self) -> WordList:
        return WordList.of(self.table("track_keywords"), "keyword")

    def posts(self) -> DataFrame:
        """Return all post deliveries with non-null text."""
        return scoring.drop_null_text(self.texts("feed_posts"))

    def scored_deliveries(self) -> DataFrame:
        """Return all deliveries with score columns, which are null when the text is null."""
        return scoring.score(self.texts("feed_posts"), self.lists)

    def scored_posts(self) -> DataFrame:
        """Return ``posts`` with score columns."""
        return scoring.score(self.posts(), self.lists)

    def tracked_posts(self) -> DataFrame:
        """Return scored posts that match any keyword. Other posts are dropped before scoring."""
        return scoring.score(
            filter_by_keywords(self.posts(), self.keywords), self.lists
        )

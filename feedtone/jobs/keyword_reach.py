"""Cumulative distinct authors per keyword, using daily sketches to avoid rescanning old posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import n_posts
from feedtone.operators.tracking import explode_keywords, filter_by_keywords
from feedtone.operators.word_lists import WordList
from feedtone.storage.folders import Folder
from feedtone.storage.partitioned import PartitionedTable, Partitioning

# A sketch keeps at most 2 ** 14 hashes (128 KiB). It is exact below that many authors, and has a
# standard error of 0.8% above that.
SKETCH_BITS = 14


class KeywordReach:
    """A table with one theta sketch of authors for each keyword and day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "keyword string, created_on date, n_posts bigint, authors binary"
        partitioning = Partitioning.by_day("created_on")
        self.table = PartitionedTable(Folder(spark, path), schema, partitioning)

    def add_days(self, posts: DataFrame, keywords: WordList) -> None:
        """Aggregate complete days of posts, overwriting any existing partitions for those days."""
        matches = explode_keywords(filter_by_keywords(posts, keywords))
        grouped = matches.groupBy(
            "keyword", F.col("created_at").cast("date").alias("created_on")
        )
        author_sketch = F.theta_sketch_agg("user_id", SKETCH_BITS).alias("authors")
        self.table.replace(grouped.agg(n_posts(), author_sketch))

    def to_date(self) -> DataFrame:
        """Return post counts and daily and cumulative author estimates per keyword and day."""
        cumulative_window = Window.partitionBy("keyword").orderBy("day")
        cumulative_sketch = F.theta_union_agg("authors", SKETCH_BITS).over(
            cumulative_window
        )
        return self.table.read().select(
            "keyword",
            "day",
            "n_posts",
            F.theta_sketch_estimate("authors").alias("n_authors"),
            F.theta_sketch_estimate(cumulative_sketch).alias("n_authors_to_date"),
        )

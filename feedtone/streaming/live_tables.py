"""Streaming jobs that incrementally update a stored table.

These jobs accept arbitrarily late data, so no watermark could expire their state. The stored table
serves as the state instead: each batch is pre-aggregated and then merged into only the affected
partitions. Executors hold no state between batches.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.measures import n_negative, n_positive, n_posts, sums
from feedtone.functions.times import HOUR, floor_time
from feedtone.operators.deliveries import latest_deliveries
from feedtone.operators.scoring import score, score_records, drop_null_text
from feedtone.operators.tracking import (
    fill_missing_keywords,
    explode_keywords,
    filter_by_keywords,
)
from feedtone.operators.word_lists import WordList, WordLists
from feedtone.storage.partitioned import UNPARTITIONED, PartitionedTable, Partitioning
from feedtone.storage.ranges import RangePartitionedTable, partition_by_range
from feedtone.streaming.job import StreamJob


class LiveTable(StreamJob):
    """A job that merges each batch into the Parquet table ``<output>/table`` exactly once."""

    schema: str
    partitioning: Partitioning
    table_type = PartitionedTable

    def __init__(self, spark: SparkSession, output: str, word_lists: WordLists):
        super().__init__(spark, output)
        self.lists = word_lists
        self.table = self.table_type(
            self.output / "table", self.schema, self.partitioning
        )

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Compute one batch's partial aggregates in the table's schema."""

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self.summarise(batch_df), self.combine, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(self.table.columns)


class CurrentPosts(LiveTable):
    """Upsert one scored row per post. An older delivery never overwrites a newer one."""

    reads = ("post_id", "received_at", "text")
    schema = (
        "post_id bigint, first_received_at timestamp_ntz, received_at timestamp_ntz, "
        "ratio_pos double, ratio_neg double, label string"
    )
    partitioning = partition_by_range("post_id")
    table_type = RangePartitionedTable

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        scored_df = score(batch_df, self.lists)
        return self.combine(
            scored_df.withColumn("first_received_at", F.col("received_at"))
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        first_received_at = F.min("first_received_at").alias("first_received_at")
        latest_columns = ["received_at", "ratio_pos", "ratio_neg", "label"]
        return latest_deliveries(summaries_df, latest_columns, first_received_at)


class LabelWindows(LiveTable):
    """Positive and negative topic record counts per ten-minute tumbling window."""

    reads = ("published_at", "record_value")
    schema = "window_start timestamp_ntz, n_positive bigint, n_negative bigint"
    partitioning = Partitioning.by_day("window_start")
    window = timedelta(minutes=10)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        start = floor_time("published_at", self.window).alias("window_start")
        return (
            score_records(batch_df, self.lists)
            .groupBy(start)
            .agg(n_positive(), n_negative())
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("window_start").agg(
            *sums("n_positive", "n_negative")
        )


class KeywordTable(LiveTable):
    """Base class for live tables that aggregate posts matching tracked keywords."""

    reads = ("created_at", "text", "hashtags")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        word_lists: WordLists,
        keywords: WordList,
    ):
        super().__init__(spark, output, word_lists)
        self.keywords = keywords

    def matches(self, batch_df: DataFrame) -> DataFrame:
        """Score matching posts with non-null text and explode them to one row per keyword."""
        return explode_keywords(
            score(
                filter_by_keywords(drop_null_text(batch_df), self.keywords), self.lists
            )
        )


class KeywordTotals(KeywordTable):
    """Running positive and negative post counts and the latest post timestamp per keyword."""

    schema = "keyword string, n_positive bigint, n_negative bigint, last_created_at timestamp_ntz"
    partitioning = UNPARTITIONED

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        latest_ts = F.max("created_at").alias("last_created_at")
        return (
            self.matches(batch_df)
            .groupBy("keyword")
            .agg(n_positive(), n_negative(), latest_ts)
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        latest_ts = F.max("last_created_at").alias("last_created_at")
        return summaries_df.groupBy("keyword").agg(
            *sums("n_positive", "n_negative"), latest_ts
        )

    def result(self) -> DataFrame:
        """Return the totals per keyword, with zero counts for keywords that have no matches yet."""
        return fill_missing_keywords(super().result(), self.keywords)


class NegativeAlerts(KeywordTable):
    """Flag hours in which a keyword has at least ``min_posts`` posts and over half are negative.

    The table stores hourly counts for every keyword with an ``is_alert`` flag, so a late post can
    raise or clear an alert, and alerts are never duplicated.
    """

    schema = (
        "keyword string, hour_start timestamp_ntz, n_posts bigint, n_negative bigint, "
        "is_alert boolean"
    )
    partitioning = Partitioning.by_day("hour_start")
    min_posts = 5

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        hour = floor_time("created_at", HOUR).alias("hour_start")
        return self._mark(
            self.matches(batch_df).groupBy("keyword", hour).agg(n_posts(), n_negative())
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        grouped = summaries_df.groupBy("keyword", "hour_start")
        return self._mark(grouped.agg(*sums("n_posts", "n_negative")))

    def result(self) -> DataFrame:
        return super().result().filter("is_alert").drop("is_alert")

    def _mark(self, counts_df: DataFrame) -> DataFrame:
        post_count = F.col("n_posts")
        is_alert = (post_count >= self.min_posts) & (
            F.col("n_negative") * 2 > post_count
        )
        return counts_df.withColumn("is_alert", is_alert)

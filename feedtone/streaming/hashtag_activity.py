"""Streaming jobs that maintain per-hashtag activity tables.

Hashtag cardinality is too high to rewrite a daily partition after each batch. The tables are
instead partitioned into time ranges sized by row count, and a batch rewrites only those it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.measures import n_positive, n_posts, sums
from feedtone.operators.joins import join_stored
from feedtone.operators.scoring import score, drop_null_text
from feedtone.operators.spans import SessionWindows
from feedtone.operators.word_lists import WordLists
from feedtone.reports.hashtags import explode_hashtags
from feedtone.storage.batch_folders import BatchFolders
from feedtone.storage.ranges import RangePartitionedTable, partition_by_minute_range
from feedtone.storage.scratch import materialize
from feedtone.streaming.live_tables import LiveTable

_COUNT_COLUMNS = ("n_posts", "n_positive")


class HashtagTable(LiveTable):
    """Base class for live tables of total and positive post counts per hashtag and time window."""

    reads = ("created_at", "text", "hashtags")
    table_type = RangePartitionedTable

    def tagged(self, batch_df: DataFrame) -> DataFrame:
        """Score posts with non-null text and explode them to one row per ``tag``."""
        return explode_hashtags(score(drop_null_text(batch_df), self.lists))

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        grouped = summaries_df.groupBy(summaries_df.drop(*_COUNT_COLUMNS).columns)
        return grouped.agg(*sums(*_COUNT_COLUMNS)).filter(F.col("n_posts") != 0)


class HashtagWindows(HashtagTable):
    """Total and positive post counts per hashtag in one-hour windows sliding every 15 minutes."""

    schema = "tag string, window_start timestamp_ntz, n_posts bigint, n_positive bigint"
    partitioning = partition_by_minute_range("window_start")
    window, slide = "1 hour", "15 minutes"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        bucket = F.window("created_at", self.slide)["start"].alias("quarter_start")
        buckets_df = (
            self.tagged(batch_df).groupBy("tag", bucket).agg(n_posts(), n_positive())
        )
        start = F.window("quarter_start", self.window, self.slide)["start"].alias(
            "window_start"
        )
        return buckets_df.groupBy("tag", start).agg(*sums(*_COUNT_COLUMNS))


class HashtagBursts(HashtagTable):
    """Per-hashtag bursts: session windows of posts at most ten minutes apart.

    A late post may merge two bursts. Each batch's delta is also stored in ``<output>/changes``:
    the bursts it adds, plus retractions (negative counts) for those it supersedes. A replayed
    batch reuses its stored delta.
    """

    schema = (
        "tag string, first_at timestamp_ntz, last_at timestamp_ntz, n_posts bigint, "
        "n_positive bigint"
    )
    partitioning = partition_by_minute_range("last_at")
    bursts = SessionWindows("tag", timedelta(minutes=10))

    def __init__(self, spark: SparkSession, output: str, word_lists: WordLists):
        super().__init__(spark, output, word_lists)
        self.changes = BatchFolders(self.output / "changes", self.schema)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        buckets_df = self.bursts.cells(
            self.tagged(batch_df), "created_at", [n_posts(), n_positive()]
        )
        return self.bursts.of_cells(buckets_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.recover()
        if self.changes.write(
            self._change(materialize(self.summarise(batch_df))), batch_id
        ):
            self.table.merge(self.changes.read(batch_id), self.combine, batch_id)

    def _change(self, new_df: DataFrame) -> DataFrame:
        gap = self.bursts.pause
        bounds_df = new_df.groupBy("tag").agg(
            (F.min("first_at") - gap).alias("since"),
            (F.max("last_at") + gap).alias("until"),
        )
        (min_start,) = self.table.partitions_of(
            bounds_df.agg(F.min("since").alias("last_at"))
        )
        recent_df = self.table.read(
            start for start in self.table.starts() if start >= min_start
        )
        overlap_df = join_stored(recent_df, bounds_df, "tag").filter(
            "last_at >= since AND first_at <= until"
        )
        stored_df = overlap_df.select(self.table.columns)
        retractions_df = stored_df.withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        return self.combine(
            self.bursts.join(stored_df.unionByName(new_df)).unionByName(retractions_df)
        )

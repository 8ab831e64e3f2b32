"""Backfill of scores for historical topic records into a table partitioned by day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.measures import mean_ratios
from feedtone.operators.deliveries import POSITION_SCHEMA, RECORD_POSITION
from feedtone.operators.filters import filter_date_range
from feedtone.operators.scoring import score_records_as_posts
from feedtone.operators.word_lists import WordLists
from feedtone.sources.scored_text import SCORED_SCHEMA
from feedtone.storage.folders import Folder
from feedtone.storage.partitioned import PartitionedTable, Partitioning


class ScoredTopic:
    """A table of scored topic records, with one row per topic position, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            Folder(spark, path),
            f"{POSITION_SCHEMA}, published_at timestamp_ntz, {SCORED_SCHEMA}",
            Partitioning.by_day("published_at"),
        )

    def backfill(
        self,
        records: DataFrame,
        word_lists: WordLists,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Overwrite each daily partition in the range that has input records, and no others."""
        in_range = filter_date_range(records, "published_at", first_day, last_day)
        deduplicated = in_range.select(
            *RECORD_POSITION, "published_at", "record_value"
        ).distinct()
        self.table.replace(score_records_as_posts(deduplicated, word_lists))

    def summary(self) -> DataFrame:
        """Return the record count and mean ratios for each day and label."""
        grouped = self.table.read().groupBy("day", "label")
        return grouped.agg(F.count("*").alias("n_records"), *mean_ratios())

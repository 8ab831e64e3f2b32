"""Sessionize events by key, starting a new session when an inactivity gap is exceeded.

A built-in session window would send all events for a hot key to one task. Instead, events are
pre-aggregated into gap-sized time buckets (cells), whose events always share a session. Buckets are
merged per day, so a task sees at most one day of buckets for a key. Only sessions near midnight
are then merged across days.

Buckets and sessions contain the key, ``first_at``, ``last_at`` and any number of additive counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import sums
from feedtone.functions.times import floor_time


@dataclass(frozen=True)
class SessionWindows:
    """Session windows per ``key``. A gap of exactly ``pause`` does not end a session."""

    key: str
    pause: timedelta

    def cells(
        self, events: DataFrame, time_col: str, count_aggs: Sequence[Column]
    ) -> DataFrame:
        """Group events by key and time bucket, computing the given aggregates."""
        bounds = F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
        bucket = floor_time(time_col, self.pause)
        day = F.col(time_col).cast("date")
        by_bucket = events.groupBy(self.key, bucket.alias("_cell"), day.alias("_day"))
        return by_bucket.agg(*bounds, *count_aggs).drop("_cell", "_day")

    def of_cells(self, buckets: DataFrame) -> DataFrame:
        """Merge buckets that are at most ``pause`` apart into sessions."""
        first_at = F.col("first_at")
        last_at = F.col("last_at")
        daily = self._merge(buckets, within=first_at.cast("date"))
        near_midnight = (first_at - self.pause).cast("date") != (
            last_at + self.pause
        ).cast("date")
        return daily.filter(~near_midnight).unionByName(
            self.join(daily.filter(near_midnight))
        )

    def join(self, sessions: DataFrame) -> DataFrame:
        """Merge possibly overlapping sessions of any length. All rows for a key go to one task."""
        return self._merge(sessions, within=F.lit(0))

    def _totals(self, sessions: DataFrame) -> list[Column]:
        count_cols = sessions.drop(self.key, "first_at", "last_at").columns
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        return [*bounds, *sums(*count_cols)]

    def _merge(self, sessions: DataFrame, within: Column) -> DataFrame:
        window = Window.partitionBy(self.key, "_within").orderBy("first_at")
        max_prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn("_within", within)
            .withColumn("_opens", F.col("first_at") > max_prev_end + self.pause)
            .withColumn("_span", F.count_if("_opens").over(window))
            .groupBy(self.key, "_within", "_span")
            .agg(*self._totals(sessions))
            .drop("_within", "_span")
        )

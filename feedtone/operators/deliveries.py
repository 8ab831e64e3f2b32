"""Deduplicate messages, since both the feed and the topic can deliver them more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.functions.measures import POSITIVE, label_of

# Records with the same partition and offset are duplicates.
RECORD_POSITION = ["topic_partition", "record_offset"]
POSITION_SCHEMA = "topic_partition bigint, record_offset bigint"


def latest_deliveries(
    posts: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from the latest delivery of each ``post_id``, plus any ``extra_aggs``.

    To avoid shuffling text, score the posts first and pass only the score columns.
    """

    def latest_value(name: str) -> Column:
        if name == "label":
            # Spark can hash-aggregate booleans, but falls back to sort aggregation for strings.
            return label_of(F.max_by(F.col(name) == POSITIVE, "received_at"))
        return F.max_by(name, "received_at")

    return posts.groupBy("post_id").agg(
        *extra_aggs, *(latest_value(name).alias(name) for name in columns)
    )

"""Batch publishing of a stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedtone.operators.publishing import assign_keys_by_arrival
from feedtone.sources.topics import folder_topic
from feedtone.storage.folders import Folder


def publish_stored_feed(posts: DataFrame, path: str) -> DataFrame:
    """Write all posts to a new file-based topic, keyed in arrival order, and return its records."""
    folder = Folder(posts.sparkSession, path)
    folder.require_absent()
    topic = folder_topic(folder)
    topic.write(assign_keys_by_arrival(posts), batch_id=0)
    return topic.read()

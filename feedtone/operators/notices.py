"""The feed's control messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notice kinds: a post was deleted, posts were withheld, an author's location data must be
# removed, or the consumer is lagging.
DELETE = "delete"
LIMIT = "limit"
SCRUB_GEO = "scrub_geo"
STALL = "stall"


def filter_post_notices(notices: DataFrame, kind: str) -> DataFrame:
    """Return notices that match ``kind`` exactly and have a non-null ``post_id``."""
    return notices.filter((F.col("kind") == kind) & F.col("post_id").isNotNull())

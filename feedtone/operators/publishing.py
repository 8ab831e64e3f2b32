"""Convert posts to topic records, one per hashtag, with sequential keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.operators.ordering import assign_range_blocks, number_rows, running_sums
from feedtone.operators.repeats import number_copies
from feedtone.storage.scratch import checkpoint


def build_unkeyed_records(posts: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into one row per ``tag``, with its zero-based position in ``tag_pos``.

    Posts without hashtags produce no rows, and duplicate tags are kept.
    """
    return posts.select("*", F.posexplode("hashtags").alias("tag_pos", "tag")).drop(
        "hashtags"
    )


def unnumbered_records(posts: DataFrame) -> DataFrame:
    """Build the records to publish. Each contains the full post text, but not its tag."""
    return build_unkeyed_records(posts).select(
        F.col("received_at").alias("published_at"),
        "post_id",
        "tag_pos",
        F.col("text").alias("record_value"),
    )


def assign_keys_by_arrival(posts: DataFrame) -> DataFrame:
    """Build records with keys 0 to n-1, ordered by arrival time, post ID and tag position.

    Only the per-delivery record counts are sorted and summed. Each text is then shuffled once, to
    join it to its starting key, and exploded last. Records from exact duplicates of a delivery are
    interleaved by tag position.
    """
    delivery_key = ["received_at", "post_id"]
    tagged_posts = posts.withColumn("n_tags", F.array_size("hashtags")).filter(
        F.col("n_tags") > 0
    )
    counts = tagged_posts.groupBy(delivery_key).agg(
        F.count("*").alias("n_copies"), F.sum("n_tags").alias("n")
    )
    blocks = checkpoint(assign_range_blocks(counts, *delivery_key)).withColumn(
        "place", F.struct(*delivery_key)
    )
    first_key = (F.col("n_so_far") - F.col("n")).alias("first")
    offsets = running_sums(blocks, [], "place", ["n"]).select(
        *delivery_key, "n_copies", "n", first_key
    )
    texts = tagged_posts.select(*delivery_key, "text").dropDuplicates(delivery_key)
    records = number_copies(texts.join(offsets, delivery_key), "n", "turn").select(
        F.col("received_at").alias("published_at"),
        "post_id",
        F.expr("int(turn DIV n_copies)").alias("tag_pos"),
        F.col("text").alias("record_value"),
        (F.col("first") + F.col("turn")).alias("number"),
    )
    return _with_record_keys(records, 0)


def assign_keys_from(records: DataFrame, first_key: int) -> DataFrame:
    """Assign consecutive keys from ``first_key`` in the existing row order, without a shuffle.

    ``records`` must derive from cached posts.
    """
    return _with_record_keys(number_rows(records, "number"), first_key)


def _with_record_keys(numbered: DataFrame, first_key: int) -> DataFrame:
    key = F.col("number") + first_key
    position = {"topic_partition": F.lit(0).cast("bigint"), "record_offset": key}
    return numbered.withColumns({"record_key": key.cast("string"), **position}).drop(
        "number"
    )

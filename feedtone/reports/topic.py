"""Reports on topic records: batch intervals, hashtags, duplicates and delivery faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.text import extract_hashtags
from feedtone.operators.deliveries import RECORD_POSITION
from feedtone.operators.ordering import top
from feedtone.operators.pairing import BATCH_INTERVAL, batch_start
from feedtone.operators.scoring import score, drop_null_text
from feedtone.operators.spans import SessionWindows
from feedtone.operators.word_lists import WordLists

# The audit sorts blocks of 2 ** 16 offsets, never a whole topic partition.
AUDIT_BLOCK_BITS = 16


def extract_record_hashtags(records: DataFrame) -> DataFrame:
    """Return one row per hashtag in each record's text, with its zero-based position."""
    tags = F.posexplode(extract_hashtags("record_value")).alias("tag_pos", "tag")
    return records.select(*RECORD_POSITION, tags)


def batch_counts(records: DataFrame, interval: timedelta = BATCH_INTERVAL) -> DataFrame:
    """Count non-null, distinct and null values per batch interval, omitting all-null intervals."""
    counts = records.groupBy(batch_start(interval)).agg(
        F.count("record_value").alias("n_records"),
        F.count_distinct("record_value").alias("n_texts"),
        F.count_if(F.col("record_value").isNull()).alias("n_null"),
    )
    return counts.filter(F.col("n_records") > 0)


def batch_previews(
    records: DataFrame,
    word_lists: WordLists,
    limit: int = 10,
    interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Return the first records of each interval by partition and offset, scoring only those."""
    batched = drop_null_text(records, "record_value").withColumn(
        "batch_start", batch_start(interval)
    )
    first_records = top(batched, limit, ["batch_start"], RECORD_POSITION)
    scored = score(first_records, word_lists, "record_value")
    return scored.select(
        "batch_start", "place", *RECORD_POSITION, "record_value", "label"
    )


def collapse_copies(
    records: DataFrame, word_lists: WordLists, max_gap: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Deduplicate records to one post per session of equal values at most ``max_gap`` apart."""
    non_null = drop_null_text(records, "record_value")
    deduplicated = non_null.select(
        *RECORD_POSITION, "published_at", "record_value"
    ).distinct()
    sessions = SessionWindows("record_value", max_gap)
    bucket_counts = sessions.cells(
        deduplicated, "published_at", [F.count("*").alias("n_records")]
    )
    scored = score(sessions.of_cells(bucket_counts), word_lists, "record_value")
    return scored.select("record_value", "first_at", "last_at", "n_records", "label")


def delivery_audit(records: DataFrame) -> DataFrame:
    """Report duplicate records, offset gaps and out-of-order records per topic partition.

    A record is out of order if one with a smaller offset was published after it.
    """
    offset = F.col("record_offset")
    published_at = F.col("published_at")
    block_keys = ["topic_partition", "block"]
    with_block = records.withColumn("block", F.shiftright(offset, AUDIT_BLOCK_BITS))

    def preceding_window(order_by: str, *partition_by: str) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_blocks = preceding_window("block", "topic_partition")
    prior_block_maxima = with_block.groupBy(block_keys).agg(
        F.max(F.max(offset)).over(prior_blocks).alias("carried_offset"),
        F.max(F.max(published_at)).over(prior_blocks).alias("carried_time"),
    )
    offsets = with_block.groupBy(*block_keys, offset).agg(
        F.count("*").alias("n_rows"), F.max(published_at).alias("published_at")
    )
    prior_rows = preceding_window("record_offset", *block_keys)
    offset_checks = offsets.join(prior_block_maxima, block_keys).withColumns(
        {
            "gap": offset
            - F.greatest(F.max(offset).over(prior_rows), "carried_offset")
            - 1,
            "is_late": published_at
            < F.greatest(F.max(published_at).over(prior_rows), "carried_time"),
        }
    )
    return offset_checks.groupBy("topic_partition").agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.count("*")).alias("n_repeated"),
        F.zeroifnull(F.sum("gap")).alias("n_missing"),
        F.count_if(F.col("gap") > 0).alias("n_gaps"),
        F.zeroifnull(F.max("gap")).alias("longest_gap"),
        F.count_if("is_late").alias("n_out_of_order"),
    )

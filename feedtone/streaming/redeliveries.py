"""Deduplicate and label records from a topic with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.operators.deliveries import POSITION_SCHEMA, RECORD_POSITION
from feedtone.operators.scoring import score_records
from feedtone.operators.word_lists import WordLists
from feedtone.storage.batch_folders import BatchFolders
from feedtone.storage.ranges import RangePartitionedLog, partition_by_range
from feedtone.storage.scratch import cached
from feedtone.streaming.job import StreamJob

# Each seen offset is stored as one bit in a bitmask covering 64 consecutive offsets.
_MASK_KEY = ["topic_partition", "mask_no"]
_MASK_NO_EXPR = "shiftright(record_offset, 6) AS mask_no"
_BIT_EXPR = "shiftleft(1L, int(record_offset & 63)) AS bit"


class RedeliveryFilter(StreamJob):
    """Label records and deduplicate by partition and offset, however late a duplicate arrives.

    Seen offsets are logged as bitmasks, which are a small fraction of the output's size. Each
    batch is checked only against the masks in the ranges covering its own offsets.
    """

    reads = (*RECORD_POSITION, "published_at", "record_key", "record_value")

    def __init__(self, spark: SparkSession, output: str, word_lists: WordLists):
        super().__init__(spark, output)
        self.lists = word_lists
        self.records = BatchFolders(
            self.output / "records",
            f"{POSITION_SCHEMA}, published_at timestamp_ntz, record_key string, label string",
        )
        self.seen = RangePartitionedLog(
            self.output / "seen",
            "topic_partition bigint, mask_no bigint, mask bigint",
            partition_by_range("mask_no"),
            _merge_masks,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = score_records(batch_df, self.lists).select(
            self.records.schema.names
        )
        with cached(
            labelled_df.distinct().selectExpr("*", _MASK_NO_EXPR, _BIT_EXPR)
        ) as records_df:
            masks_df = records_df.groupBy(_MASK_KEY).agg(F.bit_or("bit").alias("mask"))
            self.seen.append(masks_df, batch_id)
            # Semi-join on this batch's mask keys first, so the log is scanned but not shuffled.
            prior_masks_df = self.seen.before(batch_id, near=masks_df).join(
                masks_df, _MASK_KEY, "semi"
            )
            seen_df = prior_masks_df.groupBy(_MASK_KEY).agg(
                F.bit_or("mask").alias("mask")
            )
            new_df = records_df.join(seen_df, _MASK_KEY, "left").filter(
                "mask IS NULL OR (mask & bit) = 0"
            )
            self.records.write(new_df, batch_id)

    def result(self) -> DataFrame:
        return self.records.read()


def _merge_masks(masks: DataFrame) -> DataFrame:
    return masks.groupBy(_MASK_KEY).agg(
        F.bit_or("mask").alias("mask"), F.max("batch").alias("batch")
    )

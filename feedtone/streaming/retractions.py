"""Stream-stream join of deletion notices to posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.operators.joins import join_stored
from feedtone.operators.notices import DELETE, filter_post_notices
from feedtone.operators.scoring import score
from feedtone.operators.word_lists import WordLists
from feedtone.storage.batch_folders import BatchFolders
from feedtone.storage.ranges import RangePartitionedLog, partition_by_range
from feedtone.storage.scratch import cached
from feedtone.streaming.job import StreamJob

MATCH_WINDOW = timedelta(days=1)


def union_posts_and_deletions(posts_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Union posts and deletion notices into one stream. ``notice_id`` is null for posts."""
    return posts_df.unionByName(
        filter_post_notices(notices_df, DELETE), allowMissingColumns=True
    )


class DeletionMatcher(StreamJob):
    """Append a row for each pair of deletion notice and matching post delivery within one day.

    The input comes from ``union_posts_and_deletions``. Either side may lag the other indefinitely,
    which rules out a watermarked join. Both sides are logged instead, and each batch is joined
    against only the post ID ranges it touches in the other side's log.
    """

    reads = ("notice_id", "post_id", "received_at", "text")

    def __init__(self, spark: SparkSession, output: str, word_lists: WordLists):
        super().__init__(spark, output)
        self.lists = word_lists
        self.posts = RangePartitionedLog(
            self.output / "posts",
            "post_id bigint, post_received_at timestamp_ntz, label string",
            partition_by_range("post_id"),
        )
        self.notices = RangePartitionedLog(
            self.output / "notices",
            "notice_id bigint, post_id bigint, notice_received_at timestamp_ntz",
            partition_by_range("post_id"),
        )
        self.retractions = BatchFolders(
            self.output / "retractions",
            "notice_id bigint, post_id bigint, post_received_at timestamp_ntz, "
            "notice_received_at timestamp_ntz, label string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        received_at = F.col("received_at")
        is_post = F.col("notice_id").isNull()
        ts_columns = (
            received_at.alias(f"{side}_received_at") for side in ("post", "notice")
        )
        labelled_df = score(batch_df, self.lists).select(
            "notice_id", "post_id", *ts_columns, "label"
        )
        with cached(labelled_df) as cached_df:
            posts_df = cached_df.filter(is_post).select(self.posts.columns)
            notices_df = cached_df.filter(~is_post).select(self.notices.columns)
            self.posts.append(posts_df, batch_id)
            self.notices.append(notices_df, batch_id)

            # Emit each match once, in the batch where the later of its two rows arrives.
            new_post_matches_df = _match_deletions(
                posts_df, self.notices.before(batch_id + 1, near=posts_df)
            )
            old_post_matches_df = _match_deletions(
                self.posts.before(batch_id, near=notices_df), notices_df
            )
            self.retractions.write(
                new_post_matches_df.unionByName(old_post_matches_df), batch_id
            )

    def result(self) -> DataFrame:
        return self.retractions.read()


def _match_deletions(posts_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    notice_ts = F.col("notice_received_at")
    in_window = F.col("post_received_at").between(
        notice_ts - MATCH_WINDOW, notice_ts + MATCH_WINDOW
    )
    return join_stored(posts_df, notices_df, "post_id").filter(in_window)

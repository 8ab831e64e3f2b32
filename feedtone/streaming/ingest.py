"""Streaming jobs that ingest posts from the feed and publish them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.operators.publishing import assign_keys_from, unnumbered_records
from feedtone.operators.tracking import filter_by_keywords
from feedtone.operators.word_lists import WordList
from feedtone.sources.topics import KafkaTopic, folder_topic
from feedtone.storage.folders import Bookmark
from feedtone.storage.scratch import cached
from feedtone.streaming.job import StreamJob


class Ingest(StreamJob):
    """Publish the text of each post that matches a keyword, once per hashtag.

    Keys are sequential from 0, with no gaps or duplicates across batches and restarts. The output
    folder is a file-based topic that holds every record exactly once. With ``forward_to``, each
    saved batch is also sent to Kafka; a batch resent after a restart has the same keys.
    """

    reads = ("post_id", "received_at", "text", "hashtags")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keywords: WordList,
        forward_to: KafkaTopic | None = None,
    ):
        super().__init__(spark, output)
        self.keywords = keywords
        self.forward_to = forward_to
        self.topic = folder_topic(self.output)
        self.progress = Bookmark(self.output, "next")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        next_batch_id, next_key = self.progress.read() or (0, 0)
        if batch_id < next_batch_id:
            return
        with cached(
            filter_by_keywords(
                batch_df.filter(F.array_size("hashtags") > 0), self.keywords
            )
        ) as matched_df:
            n_records = self.publish(
                assign_keys_from(unnumbered_records(matched_df), next_key), batch_id
            )
        self.progress.write(batch_id + 1, next_key + n_records)

    def publish(self, records_df: DataFrame, batch_id: int) -> int:
        """Publish a batch's records and return the record count."""
        if not self.topic.write(records_df, batch_id):
            return 0
        published_df = self.topic.read(batch_id)
        if self.forward_to:
            self.forward_to.send(published_df)
        return published_df.count()

    def result(self) -> DataFrame:
        return self.topic.read()


class BrokerIngest(Ingest):
    """An ``Ingest`` that publishes only to ``forward_to`` and tracks progress in the output folder.

    A batch resent after a restart uses the same key range.
    """

    def publish(self, records_df: DataFrame, batch_id: int) -> int:
        self.forward_to.send(records_df)
        return records_df.count()

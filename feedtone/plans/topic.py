"""Plans for processing stored topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtone.jobs.archive import ScoreArchive
from feedtone.jobs.backfill import ScoredTopic
from feedtone.operators import pairing
from feedtone.plans.dataset import Dataset
from feedtone.reports import restarts, topic
from feedtone.storage.scratch import scratch_path


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from each record's text."""
    return topic.extract_record_hashtags(
        Dataset(spark, data_dir).table("topic_records")
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and distinct texts in each non-empty five-second batch."""
    return topic.batch_counts(Dataset(spark, data_dir).table("topic_records"))


def batch_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten labelled records of each five-second batch."""
    dataset = Dataset(spark, data_dir)
    return topic.batch_previews(dataset.table("topic_records"), dataset.lists)


def score_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the score pairs in each group of matching records without materialising the pairs."""
    dataset = Dataset(spark, data_dir)
    return pairing.count_pairs(
        pairing.pair_groups(dataset.texts("topic_records"), dataset.lists)
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of positive and negative scores that match on batch, id and text."""
    return pairing.expand_pairs(score_pair_counts(spark, data_dir))


def collapse_fanout_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the per-hashtag fan-out records into one labelled row per post."""
    dataset = Dataset(spark, data_dir)
    return topic.collapse_copies(dataset.table("topic_records"), dataset.lists)


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, duplicate and out-of-order records in each topic partition."""
    return topic.delivery_audit(Dataset(spark, data_dir).table("topic_records"))


def publisher_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise publisher runs between restarts, counting records assigned a key but lost."""
    return restarts.publisher_runs(Dataset(spark, data_dir).table("topic_records"))


def backfill_scored_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for the full history into a table partitioned by day, and summarise it."""
    dataset = Dataset(spark, data_dir)
    scored_topic = ScoredTopic(spark, scratch_path(spark, "scored-topic"))
    scored_topic.backfill(dataset.table("topic_records"), dataset.lists)
    return scored_topic.summary()


def archive_saved_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the saved score files in a table partitioned by day, and summarise each batch."""
    archive = ScoreArchive(spark, scratch_path(spark, "score-archive"))
    errors = archive.add(Dataset(spark, data_dir).texts("saved_score_files"))
    errors.groupBy("fault").count().show()
    return archive.batches()

"""Plans for processing individual posts, from ingestion to sentiment labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.text import split_into_runs, utf16_length
from feedtone.jobs.post_store import (
    PostStore,
    changed_entries,
    filter_by_words,
    strip_lexicon_hyphens,
)
from feedtone.jobs.stored_feed import publish_stored_feed
from feedtone.operators import json_posts, publishing, scoring, tracking
from feedtone.plans.dataset import Dataset
from feedtone.storage.scratch import scratch_path


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that match a tracked keyword or phrase, with the number of keywords matched."""
    dataset = Dataset(spark, data_dir)
    matched_posts = tracking.filter_by_keywords(
        dataset.texts("feed_posts"), dataset.keywords
    )
    n_keywords = F.array_size("keywords").alias("n_keywords")
    return matched_posts.select("post_id", "received_at", "text", n_keywords)


def hashtag_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per hashtag, each with the full post text."""
    posts = Dataset(spark, data_dir).table("feed_posts")
    return publishing.build_unkeyed_records(posts).select(
        "post_id", "tag_pos", "tag", "text"
    )


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored feed to a file-based topic with consecutive keys in arrival order."""
    posts = Dataset(spark, data_dir).table("feed_posts")
    records = publish_stored_feed(posts, scratch_path(spark, "topic"))
    return records.select("record_key", "record_value", "post_id", "tag_pos")


def parse_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON message and return its id and cleaned text, or its rejection reason."""
    messages = json_posts.parse_messages(Dataset(spark, data_dir).texts("json_records"))
    return messages.select(
        "message_id", "status", "id", split_into_runs("text").alias("text")
    )


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each text to lowercase letters and whitespace, using its raw length as the id."""
    posts = Dataset(spark, data_dir).posts()
    raw_length = utf16_length("text").alias("id")
    return posts.select("post_id", raw_length, split_into_runs("text").alias("text"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each cleaned text and count the words removed."""
    dataset = Dataset(spark, data_dir)
    filtered_posts = scoring.remove_stop_words(dataset.posts(), dataset.stop_list)
    return filtered_posts.select(
        "post_id", F.col("filtered_text").alias("text"), "n_removed"
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's filtered text, token count, lexicon hits, hit ratios and label."""
    score_columns = [
        "n_tokens",
        "pos_hits",
        "neg_hits",
        "ratio_pos",
        "ratio_neg",
        "label",
    ]
    dataset = Dataset(spark, data_dir)
    scored_posts = scoring.filter_and_score(dataset.posts(), dataset.lists)
    return scored_posts.select(
        "post_id", F.col("filtered_text").alias("text"), *score_columns
    )


def apply_deletion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled posts, purge deleted posts from the files, and return the rest."""
    dataset = Dataset(spark, data_dir)
    store = PostStore(spark, scratch_path(spark, "posts"))
    store.create(dataset.texts("feed_posts"), dataset.lists)
    store.apply_deletions(dataset.table("feed_notices"))
    return store.read().select("post_id", "user_id", "created_at", "label")


def rescore_with_repaired_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled posts, then update scores changed by stripping lexicon hyphens."""
    dataset = Dataset(spark, data_dir)
    store = PostStore(spark, scratch_path(spark, "posts"))
    deliveries = dataset.texts("feed_posts")
    repaired_lists = strip_lexicon_hyphens(dataset.lists)
    store.create(deliveries, dataset.lists)
    affected_deliveries = filter_by_words(
        deliveries, changed_entries(dataset.lists, repaired_lists), repaired_lists.stop
    )
    return store.rescore(affected_deliveries, repaired_lists)

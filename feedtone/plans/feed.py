"""Plans for feed-level and author-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtone.plans.dataset import Dataset
from feedtone.reports import authors, feed, revisions


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count control messages and received, late and withheld posts per hour."""
    dataset = Dataset(spark, data_dir)
    return feed.hourly_health(
        dataset.table("feed_posts"), dataset.table("feed_notices")
    )


def fanout_label_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how per-hashtag fan-out, followed by score pairing, skews the label distribution."""
    return feed.fanout_bias(Dataset(spark, data_dir).scored_posts())


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels based on lexicon hits versus default labels for each language."""
    return feed.by_language(Dataset(spark, data_dir).scored_posts())


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly volume and sentiment, with a trailing 24-hour positive share."""
    return feed.hourly_timeline(Dataset(spark, data_dir).scored_posts())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of net sentiment scores per day."""
    return feed.score_quantiles(Dataset(spark, data_dir).scored_posts())


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's positive posts, label changes and longest negative streak."""
    return authors.author_profiles(Dataset(spark, data_dir).scored_deliveries())


def redelivery_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often redelivery changes a post's score or label."""
    return revisions.label_changes(Dataset(spark, data_dir).scored_deliveries())


def deletions_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deletion rates and early deletions for each day's positive and negative posts."""
    dataset = Dataset(spark, data_dir)
    return revisions.deletion_rates(
        dataset.scored_deliveries(), dataset.table("feed_notices")
    )


def posts_to_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose location must be removed according to the feed's scrub notices."""
    dataset = Dataset(spark, data_dir)
    return revisions.posts_to_scrub(
        dataset.table("feed_posts"), dataset.table("feed_notices")
    )

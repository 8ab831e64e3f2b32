"""Plans for hashtag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtone.plans.dataset import Dataset
from feedtone.reports import hashtags
from feedtone.reports.hashtag_graph import HashtagGraph


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and sentiment by hashtag."""
    return hashtags.sentiment_by_tag(Dataset(spark, data_dir).scored_posts())


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags per day, with their sentiment."""
    return hashtags.daily_top_tags(Dataset(spark, data_dir).scored_posts())


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a hashtag's volume exceeds three times its prior 24-hour average."""
    return hashtags.find_trending_tags(Dataset(spark, data_dir).scored_posts())


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts per hashtag, overall and for negative posts."""
    return hashtags.reach(Dataset(spark, data_dir).scored_posts())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their Jaccard similarity and sentiment."""
    return HashtagGraph(Dataset(spark, data_dir).scored_posts()).pairs()


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly co-occurring hashtags, with sentiment per cluster."""
    return HashtagGraph(Dataset(spark, data_dir).scored_posts()).clusters()


def spread_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each hashtag's positive share using the shares of co-occurring hashtags."""
    return HashtagGraph(Dataset(spark, data_dir).scored_posts()).blended_sentiment()

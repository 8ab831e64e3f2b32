"""Volume, sentiment and reach per hashtag.

Hashtags are lower-cased and deduplicated within each post, so a post counts once per tag.
``scored`` is the output of ``scoring.score`` for posts with non-null text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import NEGATIVE, mean_ratios, n_positive, n_posts
from feedtone.functions.text import distinct_tags
from feedtone.functions.times import HOUR, floor_time, hour_number
from feedtone.operators.ordering import top

# Sketches are exact up to 2 ** 12 authors and have a standard error of 1.6% above that.
REACH_SKETCH_BITS = 12


def filter_tagged_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with hashtags. Spark pushes this filter down, so the rest are never scored."""
    return posts.filter(F.array_size("hashtags") > 0)


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Explode each post to one row per distinct ``tag``."""
    return filter_tagged_posts(posts).withColumn(
        "tag", F.explode(distinct_tags("hashtags"))
    )


def sentiment_by_tag(scored: DataFrame) -> DataFrame:
    """Return post counts, the positive share and mean lexicon word ratios per tag."""
    positive_share = (n_positive() / n_posts()).alias("positive_share")
    by_tag = explode_hashtags(scored).groupBy("tag")
    return by_tag.agg(n_posts(), n_positive(), positive_share, *mean_ratios())


def daily_top_tags(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most used tags per day, breaking ties by tag in ascending order."""
    day = F.col("created_at").cast("date").alias("day")
    counts = explode_hashtags(scored).groupBy(day, "tag").agg(n_posts(), n_positive())
    ranked = top(counts, limit, ["day"], [F.desc("n_posts"), "tag"])
    return ranked.select("day", "place", "tag", "n_posts", "n_positive")


def find_trending_tags(
    scored: DataFrame, min_posts: int = 5, factor: int = 3, baseline_hours: int = 24
) -> DataFrame:
    """Find hours in which a tag's count exceeds ``factor`` times its trailing hourly average."""
    hour = floor_time("created_at", HOUR).alias("hour_start")
    hourly = explode_hashtags(scored).groupBy("tag", hour).agg(n_posts(), n_positive())
    # Each window partition has at most one row per hour, so hot tags do not cause skew.
    window = Window.partitionBy("tag").orderBy(hour_number("hour_start"))
    n_before = F.zeroifnull(
        F.sum("n_posts").over(window.rangeBetween(-baseline_hours, -1))
    )
    is_surge = F.col("n_posts") * baseline_hours > F.col("n_before") * factor
    return hourly.withColumn("n_before", n_before).filter(
        (F.col("n_posts") >= min_posts) & is_surge
    )


def reach(scored: DataFrame) -> DataFrame:
    """Return each tag's post count and approximate distinct counts of all and negative authors.

    Theta sketches are used because, unlike HyperLogLog sketches, their estimate does not depend on
    the order or partitioning of the rows, and the sketch of a rare tag takes only a few bytes.
    """
    authors = {
        "n_authors": F.col("user_id"),
        "n_negative_authors": F.when(F.col("label") == NEGATIVE, F.col("user_id")),
    }
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(author, REACH_SKETCH_BITS)).alias(
            name
        )
        for name, author in authors.items()
    ]
    return explode_hashtags(scored).groupBy("tag").agg(n_posts(), *estimates)

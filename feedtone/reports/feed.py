"""Feed-level reports on health and on sentiment by hour, day and language.

``scored_posts`` is the output of ``scoring.score`` for posts with non-null text.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import NEGATIVE, n_positive, n_posts, sums
from feedtone.functions.times import HOUR, floor_time, hour_number, start_of_hour
from feedtone.operators.notices import DELETE, LIMIT, SCRUB_GEO, STALL
from feedtone.storage.scratch import checkpoint

NOTICE_COUNTS = {
    "n_deletes": DELETE,
    "n_limits": LIMIT,
    "n_scrubs": SCRUB_GEO,
    "n_stalls": STALL,
}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def hourly_health(
    posts: DataFrame,
    notices: DataFrame,
    late_threshold: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Report posts, late posts, notices and coverage (share not withheld) per arrival hour."""
    hour_start = floor_time("received_at", HOUR).alias("hour_start")
    kind = F.col("kind")
    missed_posts = F.col("missed_posts")
    is_late = F.col("received_at") > F.col("created_at") + late_threshold
    post_counts = posts.groupBy(hour_start).agg(
        n_posts(), F.count_if(is_late).alias("n_late")
    )
    notice_counts = notices.groupBy(hour_start).agg(
        *(
            F.count_if(kind == value).alias(name)
            for name, value in NOTICE_COUNTS.items()
        ),
        F.sum(F.when((kind == LIMIT) & (missed_posts > 0), missed_posts)).alias(
            "n_missed"
        ),
    )
    hourly_counts = post_counts.join(notice_counts, "hour_start", "full").fillna(0)
    n_expected = F.col("n_posts") + F.col("n_missed")
    return hourly_counts.withColumn("coverage", F.try_divide("n_posts", n_expected))


def fanout_bias(scored_posts: DataFrame) -> DataFrame:
    """Compute each label's share of posts, records (k for k hashtags) and pairs (k * k)."""
    n_tags = F.zeroifnull(F.array_size("hashtags")).cast("bigint")
    label_counts = scored_posts.groupBy("label").agg(
        n_posts(),
        F.sum(n_tags).alias("n_records"),
        F.sum(n_tags * n_tags).alias("n_pairs"),
    )
    global_window = Window.partitionBy()
    return label_counts.withColumns(
        {
            f"{unit}_share": F.try_divide(
                f"n_{unit}s", F.sum(f"n_{unit}s").over(global_window)
            )
            for unit in ("post", "record", "pair")
        }
    )


def by_language(scored_posts: DataFrame) -> DataFrame:
    """Count posts per language by whether their label comes from lexicon hits or a default."""
    pos_hits = F.col("pos_hits")
    neg_hits = F.col("neg_hits")
    has_no_hits = pos_hits + neg_hits == 0
    # A post with no lexicon hits is labelled negative only if it has no tokens.
    has_no_tokens = has_no_hits & (F.col("label") == NEGATIVE)
    return scored_posts.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(
        n_posts(),
        F.count_if(has_no_tokens).alias("n_no_tokens"),
        F.count_if(has_no_hits & ~has_no_tokens).alias("n_no_hits"),
        F.count_if((pos_hits == neg_hits) & ~has_no_hits).alias("n_tied"),
        F.count_if(pos_hits > neg_hits).alias("n_more_positive"),
        F.count_if(pos_hits < neg_hits).alias("n_more_negative"),
        (n_positive() / n_posts()).alias("positive_share"),
    )


def hourly_timeline(scored_posts: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Compute hourly volume, positive share and rolling positive share, including empty hours."""
    posts_by_hour = scored_posts.groupBy(hour_number("created_at").alias("hour"))
    hourly_counts = checkpoint(posts_by_hour.agg(n_posts(), n_positive()))
    min_hour, max_hour = hourly_counts.agg(F.min("hour"), F.max("hour")).first()
    all_hours = scored_posts.sparkSession.range(
        min_hour or 0, 0 if max_hour is None else max_hour + 1
    )

    # Explode each hour into the rolling windows that contain it to avoid a single-partition sort.
    exploded_counts = hourly_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_hours - 1)))
    )
    hourly_metrics = exploded_counts.groupBy(
        (F.col("hour") + F.col("age")).alias("id")
    ).agg(
        F.sum(F.when(F.col("age") == 0, F.col("n_posts"))).alias("n_posts"),
        F.sum(F.when(F.col("age") == 0, F.col("n_positive"))).alias("n_positive"),
        F.try_divide(*sums("n_positive", "n_posts")).alias("trailing_share"),
    )
    return all_hours.join(hourly_metrics, "id", "left").select(
        start_of_hour("id").alias("hour_start"),
        F.zeroifnull("n_posts").alias("n_posts"),
        F.zeroifnull("n_positive").alias("n_positive"),
        F.try_divide("n_positive", "n_posts").alias("positive_share"),
        "trailing_share",
    )


def score_quantiles(
    scored_posts: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate daily percentiles of the net score (``ratio_pos - ratio_neg``)."""
    net_score = F.col("ratio_pos") - F.col("ratio_neg")
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = scored_posts.groupBy(
        F.col("created_at").cast("date").alias("day")
    ).agg(
        F.count(net_score).alias("n_posts"),
        F.percentile_approx(net_score, probabilities, QUANTILE_ACCURACY).alias(
            "net_score"
        ),
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "net_score")
    )
    return daily_stats.select("day", "n_posts", quantiles).select(
        "day", "pct", "n_posts", "net_score"
    )

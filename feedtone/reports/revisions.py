"""Changes to posts after their first delivery: edits, deletions and location scrubs.

``scored_deliveries`` is the output of ``scoring.score`` for all rows of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.functions.measures import POSITIVE, label_of, n_posts
from feedtone.functions.times import HOUR
from feedtone.operators.deliveries import latest_deliveries
from feedtone.operators.joins import join_stored
from feedtone.operators.notices import DELETE, SCRUB_GEO, filter_post_notices
from feedtone.storage.scratch import materialize


def label_changes(scored_deliveries: DataFrame) -> DataFrame:
    """Count posts that were redelivered at a later time, grouped by first and last label.

    ``n_rescored`` counts posts whose net hits changed in an edit, whether or not the label did.
    """
    net_hits = F.col("pos_hits") - F.col("neg_hits")
    received_at = F.col("received_at")
    posts = latest_deliveries(
        scored_deliveries,
        ["label"],
        label_of(F.min_by(F.col("label") == POSITIVE, received_at)).alias(
            "first_label"
        ),
        (F.min(received_at) < F.max(received_at)).alias("came_again"),
        F.min_by(net_hits, received_at)
        .eqNullSafe(F.max_by(net_hits, received_at))
        .alias("same"),
    )
    changes = posts.filter("came_again").groupBy(
        "first_label", F.col("label").alias("last_label")
    )
    return changes.agg(n_posts(), F.count_if(~F.col("same")).alias("n_rescored"))


def deletion_rates(scored_deliveries: DataFrame, notices: DataFrame) -> DataFrame:
    """Count posts, deletions and first-hour deletions by creation date and label."""
    posts = latest_deliveries(scored_deliveries, ["created_at", "label"]).dropna(
        subset="label"
    )
    deleted_at = F.min("received_at").alias("deleted_at")
    deletions = filter_post_notices(notices, DELETE).groupBy("post_id").agg(deleted_at)
    day = F.col("created_at").cast("date").alias("day")
    n_deleted = F.count("deleted_at")
    by_day_and_label = posts.join(deletions, "post_id", "left").groupBy(day, "label")
    return by_day_and_label.agg(
        n_posts(),
        n_deleted.alias("n_deleted"),
        F.count_if(F.col("deleted_at") <= F.col("created_at") + HOUR).alias(
            "n_in_first_hour"
        ),
        (n_deleted / n_posts()).alias("deleted_share"),
    )


def posts_to_scrub(deliveries: DataFrame, notices: DataFrame) -> DataFrame:
    """Return posts needing a location scrub, up to the highest ID in each user's scrub notices."""
    scrubs_by_user = filter_post_notices(notices, SCRUB_GEO).groupBy("user_id")
    cutoffs = materialize(scrubs_by_user.agg(F.max("post_id").alias("up_to_post_id")))
    user_posts = join_stored(
        deliveries.select("user_id", "post_id"), cutoffs, "user_id"
    )
    return user_posts.filter(F.col("post_id") <= F.col("up_to_post_id")).distinct()

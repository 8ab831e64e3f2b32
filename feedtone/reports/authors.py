"""Per-author sentiment over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import POSITIVE, label_of
from feedtone.operators.deliveries import latest_deliveries
from feedtone.operators.ordering import assign_range_blocks


def author_profiles(scored_deliveries: DataFrame) -> DataFrame:
    """Compute each author's post counts, label changes, longest negative run and latest label.

    Posts are deduplicated to their latest delivery and dropped if that delivery has no label. To
    handle skew from high-volume authors, posts are range-partitioned into evenly sized blocks.
    Each segment (one author's posts in one block) is aggregated, then segments are merged in order.
    """
    deliveries = scored_deliveries.withColumn("is_positive", F.col("label") == POSITIVE)
    posts = latest_deliveries(deliveries, ["user_id", "created_at", "is_positive"])
    partitioned_posts = assign_range_blocks(
        posts.dropna(subset="is_positive"), "user_id", "created_at", "post_id"
    )

    segments = F.col("stretches")
    sorted_segments = F.sort_array(F.collect_list(F.struct("block", "stretch")))[
        "stretch"
    ]
    author_segments = (
        _summarise_segments(partitioned_posts)
        .groupBy("user_id")
        .agg(sorted_segments.alias("stretches"))
    )
    merged_summary = F.aggregate(
        F.slice(segments, 2, F.array_size(segments)), segments[0], _merge_segments
    )
    return author_segments.select("user_id", F.inline(F.array(merged_summary))).select(
        "user_id",
        "n_posts",
        "n_positive",
        "n_flips",
        "longest_negative_run",
        label_of(F.col("closing_run") == 0).alias("last_label"),
    )


def _summarise_segments(partitioned_posts: DataFrame) -> DataFrame:
    """Aggregate posts by author and block, including leading and trailing negative run lengths."""
    segment_window = Window.partitionBy("user_id", "block").orderBy(
        "created_at", "post_id"
    )
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_positive = F.col("is_positive")
    position = F.col("place")
    n_posts = F.count("*")
    positive_position = F.when(is_positive, position)
    posts_with_runs = partitioned_posts.withColumns(
        {
            "place": F.row_number().over(segment_window).cast("bigint"),
            "is_flip": is_positive != F.lag(is_positive).over(segment_window),
        }
    ).withColumn(
        "run", position - F.zeroifnull(F.max(positive_position).over(cumulative_window))
    )
    segment_summary = _segment_struct(
        n_posts=n_posts,
        n_positive=F.count_if(is_positive),
        n_flips=F.count_if("is_flip"),
        longest_negative_run=F.max("run"),
        opening_run=F.coalesce(F.min(positive_position) - 1, n_posts),
        closing_run=F.max_by("run", position),
    )
    return posts_with_runs.groupBy("user_id", "block").agg(
        segment_summary.alias("stretch")
    )


def _merge_segments(first: Column, second: Column) -> Column:
    """Merge the summaries of two consecutive segments."""
    is_boundary_flip = (first["closing_run"] > 0) != (second["opening_run"] > 0)
    boundary_run = first["closing_run"] + second["opening_run"]
    return _segment_struct(
        n_posts=first["n_posts"] + second["n_posts"],
        n_positive=first["n_positive"] + second["n_positive"],
        n_flips=first["n_flips"] + second["n_flips"] + is_boundary_flip.cast("bigint"),
        longest_negative_run=F.greatest(
            first["longest_negative_run"], second["longest_negative_run"], boundary_run
        ),
        opening_run=F.when(first["n_positive"] == 0, boundary_run).otherwise(
            first["opening_run"]
        ),
        closing_run=F.when(second["n_positive"] == 0, boundary_run).otherwise(
            second["closing_run"]
        ),
    )


def _segment_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))

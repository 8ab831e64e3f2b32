"""Hashtag co-occurrence graph: tag pairs, clusters and neighbour-smoothed sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import n_positive, n_posts, sums
from feedtone.functions.text import distinct_tags
from feedtone.operators.components import connected_components
from feedtone.operators.joins import fits_broadcast, join_lookup, make_lookup_joiner
from feedtone.reports.hashtags import filter_tagged_posts
from feedtone.storage.scratch import materialize

# Longer tag lists are split into slices of this length to spread pair generation across tasks.
LONG_TAG_LIST_THRESHOLD = 100

_COUNT_COLUMNS = ("n_posts", "n_positive")
# Sentiment smoothing materializes its values every N steps to bound recomputation after a failure.
_CHECKPOINT_INTERVAL = 5


class HashtagGraph:
    """Co-occurrence graph of scored posts, with tags as nodes and edges between tags in one post.

    Edges are generated from each post's tag array instead of a self-join on tag, so hot tags do
    not cause join skew. Posts are read once, on construction, then aggregated by tag set and
    materialized. All reports are derived from that aggregate.
    """

    def __init__(self, scored: DataFrame):
        sorted_tags = F.sort_array(distinct_tags("hashtags")).alias("tags")
        by_tag_set = (
            filter_tagged_posts(scored).select(sorted_tags, "label").groupBy("tags")
        )
        self._tag_sets = _materialize_with_ids(
            by_tag_set.agg(n_posts(), n_positive()), "set_id"
        )
        self._tags = _materialize_with_ids(
            self._uses().groupBy("tag").agg(*sums(*_COUNT_COLUMNS)), "node"
        )
        # This table is an upper bound, in rows and bytes, for every lookup table joined below.
        self._small = fits_broadcast(self._tags)

    def pairs(self) -> DataFrame:
        """Return the post count, positive count and Jaccard index of each co-occurring tag pair."""
        edges = (
            _cooccurring_tags(self._tag_sets)
            .groupBy("tag_a", "tag_b")
            .agg(*sums(*_COUNT_COLUMNS))
        )
        tag_counts = self._tags.select("tag", "n_posts")
        for side in ("a", "b"):
            edges = self._join(
                edges, tag_counts.toDF(f"tag_{side}", f"n_{side}"), f"tag_{side}"
            )
        jaccard = F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts"))
        return edges.select("tag_a", "tag_b", *_COUNT_COLUMNS, jaccard.alias("jaccard"))

    def possible_links(self, min_posts: int, min_percent: int) -> DataFrame:
        """Return candidate edges per tag set, pruning pairs ruled out by their tags' post counts.

        Rare tags are dropped before pair generation, and pairs with very unequal post counts are
        dropped before the shuffle.
        """
        frequent_tags = self._tags.filter(F.col("n_posts") >= min_posts)
        tag_counts = frequent_tags.select(
            "tag", F.col("n_posts").alias("n_own"), "node"
        )
        occurrences = self._join(
            self._uses().filter(F.col("n_others") > 0), tag_counts, "tag"
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("n_own", "node"))).alias(
            "tags"
        )
        pairs = _cooccurring_tags(
            occurrences.groupBy("set_id", "n_posts").agg(rarest_first)
        )
        edges = pairs.select("n_posts", "tag_a.*", "tag_b.*").toDF(
            "n_posts", "n_a", "a", "n_b", "b"
        )
        return edges.filter(F.col("n_a") * 100 >= F.col("n_b") * min_percent)

    def clusters(self, min_posts: int = 2, min_percent: int = 10) -> DataFrame:
        """Return each tag with its cluster's first tag, size, post count and positive count.

        Two tags are connected if they share at least ``min_posts`` posts and their Jaccard index
        is at least ``min_percent`` percent. Clusters are the resulting connected components.
        """
        n_shared = F.col("n_posts")
        n_union = F.col("n_a") + F.col("n_b") - n_shared
        is_similar = (n_shared >= min_posts) & (n_shared * 100 >= n_union * min_percent)
        by_pair = self.possible_links(min_posts, min_percent).groupBy(
            "a", "b", "n_a", "n_b"
        )
        edges = by_pair.agg(*sums("n_posts")).filter(is_similar).select("a", "b")
        with_components = self._join(
            self._tags, connected_components(edges, self._small), "node", "left"
        )
        members = materialize(
            with_components.select(
                "tag", F.coalesce("component", "node").alias("theme")
            )
        )

        # Deduplicate so that a post counts once per cluster, even if it has several of its tags.
        cluster_sets = self._join(self._uses(), members, "tag").drop("tag").distinct()
        by_cluster = cluster_sets.unionByName(
            members, allowMissingColumns=True
        ).groupBy("theme")
        summaries = by_cluster.agg(
            F.min("tag").alias("cluster_tag"),
            F.count("tag").alias("n_tags"),
            *sums(*_COUNT_COLUMNS),
        )
        return self._join(members, summaries, "theme").drop("theme")

    def blended_sentiment(self, steps: int = 10) -> DataFrame:
        """Return each tag's positive share, both raw and smoothed over co-occurring tags.

        Each step averages a tag's raw share with the mean of its neighbours' previous values,
        weighted by shared post count. A tag without neighbours keeps its raw share.

        Pair generation is avoided by summing each tag set and subtracting the tag's own value.
        """
        own_share = (F.col("n_positive") / F.col("n_posts")).alias("own_share")
        tag_shares = self._tags.select("tag", "node", own_share)
        cooccurring = self._uses().filter(F.col("n_others") > 0)
        occurrences = materialize(
            self._join(cooccurring, tag_shares, "tag").drop("tag", "n_positive")
        )
        join_values = make_lookup_joiner(occurrences, "node", "inner", self._small)

        weight = F.col("n_posts")
        neighbour_sum = F.sum("value").over(Window.partitionBy("set_id")) - F.col(
            "value"
        )
        neighbour_mean = F.sum(weight * F.col("others")) / F.sum(
            weight * F.col("n_others")
        )
        smoothed = ((F.first("own_share") + neighbour_mean) / 2).alias("value")
        values = tag_shares.select("node", F.col("own_share").alias("value"))
        for step in range(steps):
            if step and step % _CHECKPOINT_INTERVAL == 0:
                values = materialize(values)
            values = (
                join_values(values)
                .withColumn("others", neighbour_sum)
                .groupBy("node")
                .agg(smoothed)
            )
        spread_share = F.coalesce("value", "own_share").alias("spread_share")
        return tag_shares.join(values, "node", "left").select(
            "tag", "own_share", spread_share
        )

    def _uses(self) -> DataFrame:
        """Explode tag sets to one row per tag; ``n_others`` counts the other tags in the set."""
        n_others = (F.array_size("tags") - 1).alias("n_others")
        return self._tag_sets.select(
            "set_id", *_COUNT_COLUMNS, n_others, F.explode("tags").alias("tag")
        )

    def _join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return join_lookup(df, lookup, key, how, self._small)


def _cooccurring_tags(tag_sets: DataFrame) -> DataFrame:
    """Generate all tag pairs within each set, where ``tag_a`` precedes ``tag_b`` in the array."""
    n_tags = F.array_size("tags")
    slice_starts = F.explode(
        F.sequence(F.lit(0), n_tags - 1, F.lit(LONG_TAG_LIST_THRESHOLD))
    )
    slices = tag_sets.filter(n_tags > 1).withColumn("start", slice_starts)
    cores = slices.sparkSession.sparkContext.defaultParallelism
    repartitioned = slices.filter(n_tags > LONG_TAG_LIST_THRESHOLD).repartition(
        cores, "set_id", "start"
    )
    slices = slices.filter(n_tags <= LONG_TAG_LIST_THRESHOLD).union(repartitioned)

    start, position = F.col("start"), F.col("place")
    slice_tags = F.posexplode(
        F.slice("tags", start + 1, LONG_TAG_LIST_THRESHOLD)
    ).alias("place", "tag_b")
    preceding_tags = F.explode(F.slice("tags", 1, start + position))
    return slices.select("*", slice_tags).withColumn("tag_a", preceding_tags)


def _materialize_with_ids(df: DataFrame, id_column: str) -> DataFrame:
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))

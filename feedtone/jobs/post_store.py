"""The table of labelled posts, and its maintenance after post deletions or lexicon changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.operators.deliveries import latest_deliveries
from feedtone.operators.filters import filter_without_pushdown
from feedtone.operators.notices import DELETE, filter_post_notices
from feedtone.operators.scoring import score
from feedtone.operators.word_lists import StopList, WordList, WordLists
from feedtone.reports.lexicon import lexicon_lines
from feedtone.storage.folders import Folder
from feedtone.storage.ranges import RangePartitionedTable, partition_by_range
from feedtone.storage.scratch import materialize

_SCHEMA = (
    "post_id bigint, user_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, "
    "pos_hits int, neg_hits int, label string"
)
_DELIVERY_KEY = ["post_id", "received_at"]
_SCORE_COLUMNS = ["pos_hits", "neg_hits", "label"]


def strip_lexicon_hyphens(word_lists: WordLists) -> WordLists:
    """Strip hyphens from both lexicons, since hyphenated entries can never match cleaned text."""
    stripped_word = F.translate("word", "-", "").alias("word")
    lexicons = (
        lexicon.lines.select(stripped_word)
        for lexicon in (word_lists.positive, word_lists.negative)
    )
    return WordLists(word_lists.stop, *WordList.load(*lexicons))


def changed_entries(old_lists: WordLists, new_lists: WordLists) -> WordList:
    """Return the entries that were added to or removed from either lexicon."""
    old, new = (
        lexicon_lines(word_lists).withColumn("version", F.lit(version))
        for version, word_lists in enumerate([old_lists, new_lists])
    )
    is_changed = (F.min("version") == F.max("version")).alias("is_changed")
    return WordList.of(
        old.union(new).groupBy("side", "word").agg(is_changed).filter("is_changed")
    )


def filter_by_words(
    deliveries: DataFrame, words: WordList, stop_words: StopList
) -> DataFrame:
    """Keep deliveries with a token in ``words``, the only ones affected if those entries change."""
    scored = score(deliveries, WordLists(stop_words, positive=words, negative=words))
    return filter_without_pushdown(scored, F.col("pos_hits") > 0).select(
        deliveries.columns
    )


class PostStore:
    """A table with one row per post, excluding the post text.

    Updates are idempotent and rewrite only the id range partitions that contain a changed post.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = RangePartitionedTable(
            Folder(spark, path), _SCHEMA, partition_by_range("post_id")
        )

    def create(self, deliveries: DataFrame, word_lists: WordLists) -> None:
        """Create the table from the latest delivery of each post. Null text gets a null label."""
        self.table.create(
            latest_deliveries(score(deliveries, word_lists), self.table.columns[1:])
        )

    def read(self) -> DataFrame:
        if not self.table.root.exists():
            raise FileNotFoundError(f"table of posts not found: {self.table.root.path}")
        return self.table.read().select(self.table.columns)

    def apply_deletions(self, notices: DataFrame) -> None:
        """Hard-delete every post referenced by a ``delete`` notice."""
        self.table.recover()
        deleted_ids = filter_post_notices(notices, DELETE).select("post_id").distinct()
        affected_partitions = self.table.partitions_of(
            self.read().join(deleted_ids, "post_id", "semi")
        )
        self.table.rewrite(
            affected_partitions,
            lambda posts: posts.join(deleted_ids, "post_id", "anti"),
        )

    def rescore(self, deliveries: DataFrame, word_lists: WordLists) -> DataFrame:
        """Rescore the deliveries with new word lists and update the matching stored posts.

        Pre-filter the deliveries with ``filter_by_words`` to score and shuffle only affected rows.
        Returns the posts whose scores changed, with their old and new labels.
        """
        self.table.recover()
        existing = self.read().withColumnsRenamed(
            {name: f"old_{name}" for name in _SCORE_COLUMNS}
        )
        rescored = (
            score(deliveries, word_lists)
            .select(*_DELIVERY_KEY, *_SCORE_COLUMNS)
            .distinct()
        )
        is_changed = F.struct(*_SCORE_COLUMNS) != F.struct(
            *(f"old_{name}" for name in _SCORE_COLUMNS)
        )
        joined = existing.join(rescored, _DELIVERY_KEY)
        updates = materialize(
            joined.filter(is_changed).select(*self.table.columns, "old_label")
        )

        def apply_updates(posts: DataFrame) -> DataFrame:
            return posts.join(updates, "post_id", "anti").union(
                updates.drop("old_label")
            )

        self.table.rewrite(self.table.partitions_of(updates), apply_updates)
        new_label = F.col("label").alias("new_label")
        return updates.select("post_id", "old_label", new_label, "pos_hits", "neg_hits")

"""Tests for the tables and files written by the batch jobs."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedtone.jobs import list_growth
from feedtone.jobs.backfill import ScoredTopic
from feedtone.jobs.post_store import (
    PostStore,
    changed_entries,
    filter_by_words,
    strip_lexicon_hyphens,
)
from feedtone.operators.word_lists import WordLists
from feedtone.plans import posts_sql, topic_sql
from feedtone.plans.dataset import Dataset
from feedtone.sources.word_files import read_word_file
from tests.awkward_data import NEGATIVE, POSITIVE, TABLES
from tests.support import assert_tables_equal, data_files, query

FIRST_DAY = date(2025, 3, 8)
SECOND_DAY = date(2025, 3, 9)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_backfill_overwrites_only_partitions_in_date_range(spark, data, tmp_path):
    scored_topic = ScoredTopic(spark, str(tmp_path))
    records_df = data.table("topic_records")
    swapped_lists = WordLists(data.lists.stop, data.lists.negative, data.lists.positive)
    scored_topic.backfill(records_df, data.lists, last_day=FIRST_DAY)
    first_day_files = data_files(tmp_path)
    scored_topic.backfill(records_df, swapped_lists, SECOND_DAY, SECOND_DAY)
    assert {day for (day,) in scored_topic.summary().select("day").collect()} == {
        FIRST_DAY,
        SECOND_DAY,
    }

    scored_topic.backfill(records_df, data.lists, first_day=SECOND_DAY)
    assert_tables_equal(
        scored_topic.summary(), query(data.folder, topic_sql.BACKFILL_SCORED_TOPIC)
    )
    assert data_files(tmp_path / f"day={FIRST_DAY}") == first_day_files
    with pytest.raises(ValueError, match="is after the last"):
        scored_topic.backfill(records_df, data.lists, SECOND_DAY, FIRST_DAY)


def test_apply_deletions_purges_posts_and_is_idempotent(spark, data, tmp_path):
    store = PostStore(spark, str(tmp_path / "posts"))
    store.create(data.table("feed_posts"), data.lists)
    store.apply_deletions(data.table("feed_notices"))
    files = data_files(tmp_path)
    stored_ids = {
        post_id
        for path in files
        for post_id in pq.read_table(path)["post_id"].to_pylist()
    }
    deleted_ids = {
        notice[3] for notice in TABLES["feed_notices"] if notice[2] == "delete"
    }
    assert stored_ids == {post[0] for post in TABLES["feed_posts"]} - deleted_ids

    store.apply_deletions(data.table("feed_notices"))
    assert data_files(tmp_path) == files


def test_incremental_rescore_matches_full_rebuild(spark, data, tmp_path):
    posts_df = data.table("feed_posts")
    repaired_lists = strip_lexicon_hyphens(data.lists)
    updated_store, rebuilt_store = (
        PostStore(spark, str(tmp_path / name)) for name in ("updated", "anew")
    )
    updated_store.create(posts_df, data.lists)
    rebuilt_store.create(posts_df, repaired_lists)

    words = changed_entries(data.lists, repaired_lists)
    assert words.entries == {"well-made", "wellmade", "go-od", "run-down", "rundown"}
    changed_df = updated_store.rescore(
        filter_by_words(posts_df, words, repaired_lists.stop), repaired_lists
    )
    assert_tables_equal(
        changed_df, query(data.folder, posts_sql.RESCORE_WITH_REPAIRED_LISTS)
    )
    assert_tables_equal(updated_store.read(), rebuilt_store.read())
    assert updated_store.rescore(posts_df, repaired_lists).isEmpty()


def test_expanded_lexicons_contain_original_and_added_words(spark, data, tmp_path):
    added_df = list_growth.expand_lexicons(
        data.table("feed_posts"), data.lists, passes=1
    )
    list_growth.write_expanded_lexicons(data.lists, added_df, str(tmp_path))
    for polarity, old_words, expected_word in [
        ("positive", POSITIVE, "tea"),
        ("negative", NEGATIVE, "mud"),
    ]:
        new_words = [
            row.word for row in added_df.filter(F.col("side") == polarity).collect()
        ]
        written_rows = read_word_file(spark, f"{tmp_path}/{polarity}_words").collect()
        assert expected_word in new_words
        assert sorted(row.word for row in written_rows) == sorted(old_words + new_words)

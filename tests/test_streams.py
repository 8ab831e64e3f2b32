"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

from __future__ import annotations

import logging
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from feedtone.plans import streams_sql
from feedtone.plans.dataset import Dataset
from feedtone.sources.tables import stream_table
from feedtone.storage import ranges
from feedtone.streaming import hashtag_activity, live_tables
from feedtone.streaming.ingest import BrokerIngest, Ingest
from feedtone.streaming.job import StreamJob
from feedtone.streaming.retractions import DeletionMatcher, union_posts_and_deletions
from feedtone.streaming.retraining import Retrainer
from tests.awkward_data import START, TABLES
from tests.support import (
    MANY_TASKS_CONF,
    assert_tables_equal,
    data_files,
    query,
    to_sorted_rows,
    settings,
    write_rows,
)


class LandingDirectory:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.spark = spark
        self.folder = base_dir / table
        self.table = table
        self.folder.mkdir()

    def deliver(self, rows) -> None:
        n_files = len(list(self.folder.iterdir()))
        write_rows(self.folder / f"{n_files}.parquet", self.table, rows)

    def stream(self):
        return stream_table(self.spark, self.table, str(self.folder))


class RecordingTopic:
    """A fake broker topic that captures the records sent to it."""

    def __init__(self):
        self.received = []

    def send(self, records_df) -> None:
        self.received += to_sorted_rows(records_df.select("record_key", "record_value"))


def inject_failure_before_commit(job: StreamJob, stream_df) -> None:
    """Let the job write its next micro-batch, then fail before the checkpoint commit."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream_df)


def run_with_failures(job_factory, source: LandingDirectory):
    """Process a table in out-of-order batches, with an empty batch and injected failures."""
    rows = TABLES[source.table]
    source.deliver(rows[0::3])
    inject_failure_before_commit(job_factory(), source.stream())
    source.deliver([])
    job_factory().catch_up(source.stream())
    source.deliver(rows[1::3])
    inject_failure_before_commit(job_factory(), source.stream())
    source.deliver(rows[2::3])
    return job_factory().catch_up(source.stream())


def post(post_id, text, hashtags=None, minute=0):
    timestamp = START + timedelta(minutes=minute)
    return post_id, timestamp, timestamp, 1, "en", text, hashtags


def records(values, first_offset=0):
    return [
        (offset, 0, START, None, value)
        for offset, value in enumerate(values, first_offset)
    ]


@pytest.fixture(scope="module")
def keywords(spark, awkward_dir):
    return Dataset(spark, awkward_dir).keywords


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def assert_published(published_df, data_dir):
    unkeyed_df = published_df.select("record_value", "post_id", "tag_pos")
    assert_tables_equal(unkeyed_df, query(data_dir, streams_sql.PUBLISHED_RECORDS))
    rows = sorted(published_df.collect(), key=lambda row: int(row.record_key))
    assert [row.record_key for row in rows] == [str(key) for key in range(len(rows))]
    for prev_row, row in zip(rows, rows[1:]):
        is_consecutive = (row.post_id, row.tag_pos - 1) == (
            prev_row.post_id,
            prev_row.tag_pos,
        )
        assert row.tag_pos == 0 or is_consecutive


def test_ingest_assigns_sequential_keys_across_restarts(
    spark, awkward_dir, keywords, tmp_path, output
):
    broker = RecordingTopic()
    feed = LandingDirectory(spark, tmp_path, "feed_posts")
    with settings(spark, MANY_TASKS_CONF):
        published_df = run_with_failures(
            lambda: Ingest(spark, output, keywords, broker), feed
        )
    assert_published(published_df, awkward_dir)
    saved_rows = to_sorted_rows(published_df.select("record_key", "record_value"))
    assert sorted(broker.received) == sorted(saved_rows)


def test_broker_ingest_publishes_without_retaining_data_files(
    spark, awkward_dir, keywords, tmp_path, output
):
    broker = RecordingTopic()
    feed = LandingDirectory(spark, tmp_path, "feed_posts")
    run_with_failures(lambda: BrokerIngest(spark, output, keywords, broker), feed)
    n_records = query(awkward_dir, streams_sql.PUBLISHED_RECORDS).num_rows
    assert sorted(int(key) for key, _ in broker.received) == list(range(n_records))
    assert not data_files(Path(output))


def test_small_batch_is_written_as_single_file(spark, awkward_dir, keywords, output):
    original_conf = spark.conf.getAll
    Ingest(spark, output, keywords).catch_up(
        Dataset(spark, awkward_dir).stream("feed_posts")
    )
    assert len(data_files(Path(output))) == 1
    assert spark.conf.getAll == original_conf


def test_late_post_retracts_alert(spark, lists, keywords, tmp_path, output):
    feed = LandingDirectory(spark, tmp_path, "feed_posts")
    job = live_tables.NegativeAlerts(spark, output, lists, keywords)
    feed.deliver([post(1, "bad sun")] * 3 + [post(2, "good sun")] * 2)
    assert to_sorted_rows(job.catch_up(feed.stream())) == [
        ("#sun", START.replace(minute=0), 5, 3)
    ] + [("${sun}", START.replace(minute=0), 5, 3)]
    feed.deliver([post(3, "good sun")])
    assert job.catch_up(feed.stream()).isEmpty()


def test_late_post_merges_two_bursts_across_midnight(spark, lists, tmp_path, output):
    feed = LandingDirectory(spark, tmp_path, "feed_posts")
    job = hashtag_activity.HashtagBursts(spark, output, lists)
    feed.deliver([post(1, "good", ["a"], minute=20), post(2, "bad", ["A"], minute=40)])
    assert job.catch_up(feed.stream()).count() == 2
    feed.deliver([post(3, "good", ["a"], minute=30)])
    burst_start = START + timedelta(minutes=20)
    burst_end = START + timedelta(minutes=40)
    assert to_sorted_rows(job.catch_up(feed.stream())) == [
        ("a", burst_start, burst_end, 3, 2)
    ]


def test_late_post_merges_into_existing_long_burst(
    spark, lists, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(ranges, "MOST_RANGE_ROWS", 50)
    feed = LandingDirectory(spark, tmp_path, "feed_posts")
    job = hashtag_activity.HashtagBursts(spark, output, lists)
    feed.deliver(
        [post(i, "good", ["a", f"once{i}"], minute=10 * i) for i in range(400)]
    )
    job.catch_up(feed.stream())
    feed.deliver([post(400, "bad", ["a"], minute=1005)])
    bursts_df = job.catch_up(feed.stream()).filter("tag = 'a'")
    assert to_sorted_rows(bursts_df) == [
        ("a", START, START + timedelta(minutes=3990), 401, 400)
    ]


def test_single_post_upsert_rewrites_one_file_once(
    spark, sample_dir, lists, tmp_path, output, monkeypatch
):
    feed = LandingDirectory(spark, tmp_path, "feed_posts")
    rows = to_sorted_rows(query(sample_dir, "FROM feed_posts"))
    job = live_tables.CurrentPosts(spark, output, lists)
    feed.deliver(rows)
    n_posts = job.catch_up(feed.stream()).count()
    original_files = data_files(Path(output))

    writes = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_parquet(*args))
    )
    feed.deliver([post(rows[0][0], "awful", minute=10**6)])
    assert job.catch_up(feed.stream()).count() == n_posts
    assert (
        len(writes) == len(original_files - data_files(Path(output))) == 1
        and len(original_files) >= 4
    )


def test_deletions_match_posts_regardless_of_arrival_order(
    spark, awkward_dir, lists, tmp_path, output
):
    posts = LandingDirectory(spark, tmp_path, "feed_posts")
    notices = LandingDirectory(spark, tmp_path, "feed_notices")

    def union_streams():
        return union_posts_and_deletions(posts.stream(), notices.stream())

    notices.deliver(TABLES["feed_notices"][0::3])
    DeletionMatcher(spark, output, lists).catch_up(union_streams())
    posts.deliver(TABLES["feed_posts"][0::2])
    DeletionMatcher(spark, output, lists).catch_up(union_streams())
    posts.deliver(TABLES["feed_posts"][1::2])
    notices.deliver(TABLES["feed_notices"][1::3])
    inject_failure_before_commit(DeletionMatcher(spark, output, lists), union_streams())
    notices.deliver(TABLES["feed_notices"][2::3])
    result_df = DeletionMatcher(spark, output, lists).catch_up(union_streams())
    assert_tables_equal(
        result_df, query(awkward_dir, streams_sql.STREAM_MATCH_DELETIONS)
    )


def test_retrainer_promotes_only_improved_models(spark, lists, tmp_path, output):
    rng = random.Random(1)

    def generate_texts(word):
        return [f"{word} {''.join(rng.choices('klmnpq', k=8))}" for _ in range(40)]

    topic = LandingDirectory(spark, tmp_path, "topic_records")
    # The first model is trained without negative examples; the third cannot improve on the second.
    for batch_id, values in enumerate(
        [[None], generate_texts("good"), generate_texts("bad"), generate_texts("awful")]
    ):
        topic.deliver(records(values, first_offset=100 * batch_id))
        inject_failure_before_commit(Retrainer(spark, output, lists), topic.stream())
        job = Retrainer(spark, output, lists)
        decisions_df = job.catch_up(topic.stream())

    decision_rows = to_sorted_rows(
        decisions_df.select("batch_id", "switched", "model_version")
    )
    assert decision_rows == [
        (0, False, None),
        (1, True, 1),
        (2, True, 2),
        (3, False, 2),
    ]
    assert to_sorted_rows(decisions_df.selectExpr("max(n_train + n_test)")) == [(120,)]
    prediction_counts_df = (
        job.predictions.read()
        .groupBy("model_version", "label", "predicted_label")
        .count()
    )
    assert to_sorted_rows(prediction_counts_df) == [
        (1, "positive", "positive", 40),
        (2, "negative", "negative", 80),
    ]

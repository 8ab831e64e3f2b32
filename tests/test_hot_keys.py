"""Operators return correct results and keep partitions balanced under key skew."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedtone.operators import joins, ordering, repeats
from feedtone.operators.components import connected_components
from feedtone.operators.spans import SessionWindows
from feedtone.plans import catalogue
from feedtone.reports import hashtag_graph
from feedtone.reports.authors import author_profiles
from feedtone.sources.tables import create_local_table
from feedtone.storage.scratch import checkpoint
from tests.awkward_data import START
from tests.support import (
    MANY_TASKS_CONF,
    assert_tables_equal,
    query,
    to_sorted_rows,
    settings,
    get_plan_sql,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, MANY_TASKS_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 8000, numPartitions=16).select("id", key.alias("key"))


def largest_task_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.union(
        create_local_table(spark, [(-1, None)] * 100, "id bigint, key bigint")
    )
    lookup_df = spark.range(0, 8000, 3).select(
        F.col("id").alias("key"), F.lit("x").alias("found")
    )
    salted_df = joins.join_lookup(df, lookup_df, "key", how, small=False)
    assert_tables_equal(salted_df, df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = joins.join_lookup(
        skewed, spark.range(8000).toDF("key"), "key", "inner", small=False
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_broadcast_threshold_is_measured_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(
        create_local_table(spark, [("a",), (None,)], "word string")
    )
    assert not joins.fits_broadcast(
        create_local_table(spark, [("a" * 1001,)], "word string")
    )
    assert not joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.sql("SELECT sequence(1, 1000) AS numbers"))


def test_row_numbering_spreads_ties_across_partitions(skewed):
    numbered_df = ordering.number_in_order(skewed.select("key"), ["key"], "number")
    keys = sorted(key for (key,) in skewed.select("key").collect())
    assert sorted(numbered_df.select("number", "key").collect()) == list(
        enumerate(keys)
    )
    assert largest_task_share(numbered_df) < 0.25


def test_running_sums_match_window_function(skewed):
    df = skewed.withColumn("amount", F.col("id") % 7)
    blocks_df = checkpoint(ordering.assign_range_blocks(df, "key", "id"))
    sums_df = ordering.running_sums(blocks_df, ["key"], "id", ["amount"])
    window = Window.partitionBy("key")
    expected_df = df.select(
        "id",
        F.sum("amount").over(window.orderBy("id")).alias("amount_so_far"),
        F.sum("amount").over(window).alias("amount_total"),
    )
    assert_tables_equal(sums_df.select(expected_df.columns), expected_df)
    assert largest_task_share(blocks_df) < 0.25


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COPIES_AT_ONCE", 20)
    counts = {"none": 0, "one": 1, "at the limit": 20, "just above": 21, "huge": 10_007}
    df = create_local_table(spark, counts.items(), "name string, times bigint")
    repeated_df = repeats.repeat_rows(df, "times")
    assert Counter(name for (name,) in repeated_df.collect()) == +Counter(counts)
    assert largest_task_share(repeated_df) < 2 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_session_windows_match_sort_based_reference(spark):
    rng, gap = random.Random(2), timedelta(minutes=50)
    events = [("hot", START + i * gap) for i in range(100)]
    events += [
        (rng.choice("ab"), START + rng.randrange(500) * gap / 5) for _ in range(200)
    ]
    expected = []
    for key, event_time in sorted(events):
        if not expected or expected[-1][0] != key or event_time - expected[-1][2] > gap:
            expected.append((key, event_time, event_time, 0))
        expected[-1] = (*expected[-1][:2], event_time, expected[-1][3] + 1)

    windows = SessionWindows("key", gap)
    df = create_local_table(spark, events, "key string, at timestamp_ntz")
    sessions_df = windows.of_cells(windows.cells(df, "at", [F.count("*").alias("n")]))
    assert sorted(sessions_df.collect()) == expected


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = list(range(100, 160))
    random.Random(3).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 50)),
        (70, 71),
        (71, 70),
    ]
    components_df = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint"), small=True
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        list(range(50)),
        [70, 71],
        sorted(chain),
    ]


def test_candidate_links_exclude_hashtags_that_cannot_meet_thresholds(spark):
    tag_lists = [
        [f"once{i}" for i in range(10_000)] + ["a", "b", "hot"],
        ["a", "b", "hot"],
    ]
    rows = [(tags, "positive") for tags in tag_lists + [["hot"]] * 19]
    posts_df = create_local_table(spark, rows, "hashtags array<string>, label string")
    graph = hashtag_graph.HashtagGraph(posts_df)
    assert to_sorted_rows(graph.possible_links(2, 10).select("n_a", "n_b")) == [
        (2, 2),
        (2, 2),
    ]


def test_number_records_matches_sql_with_chunked_fanout(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(repeats, "COPIES_AT_ONCE", 7)
    expected = query(awkward_dir, get_plan_sql("number_records"))
    assert_tables_equal(catalogue()["number_records"](spark, awkward_dir), expected)


def test_author_negative_streak_spans_partitions(spark):
    labels = ["positive"] * 50 + ["negative"] * 600 + ["positive", "negative"] * 75
    posts_df = create_local_table(
        spark,
        [(post_id, 1, START, START, label) for post_id, label in enumerate(labels)],
        "post_id bigint, user_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, "
        "label string",
    )
    n_flips = len(list(groupby(labels))) - 1
    assert to_sorted_rows(author_profiles(posts_df)) == [
        (1, 800, 125, n_flips, 600, "negative")
    ]

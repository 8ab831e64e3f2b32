"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedtone.classifier.features import FEATURES
from feedtone.jobs.keyword_reach import KeywordReach
from feedtone.operators.word_lists import WordList
from feedtone.plans import feed, hashtags, training_data
from feedtone.plans.common_sql import WITH_POSTS
from feedtone.plans.training_data_sql import WITH_USABLE
from feedtone.reports.hashtags import reach
from tests.support import assert_tables_equal, query

MANY_AUTHORS = 100_000


def assert_is_quantile(estimate: float, values: np.ndarray, probability: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= probability + 0.01
    assert (values <= estimate).mean() >= probability - 0.01


def test_hashtag_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""{WITH_POSTS}
        SELECT tag, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors,
               count(DISTINCT user_id) FILTER (label = 'negative') AS n_negative_authors
        FROM tagged GROUP BY tag"""
    assert_tables_equal(
        hashtags.approx_hashtag_reach(spark, data_dir), query(data_dir, exact_sql)
    )


def test_reach_error_and_sketch_size_are_bounded_at_high_cardinality(spark, tmp_path):
    # Half of the second day's authors also posted on the first day.
    posts = spark.range(2 * MANY_AUTHORS).selectExpr(
        f"id - id DIV {MANY_AUTHORS} * {MANY_AUTHORS // 2} AS user_id",
        f"TIMESTAMP_NTZ '2025-01-01' + id DIV {MANY_AUTHORS} * INTERVAL 1 DAY AS created_at",
        "'' AS text",
        "array('rain') AS hashtags",
        f"if(id < {MANY_AUTHORS}, 'negative', 'positive') AS label",
    )
    tag_reach = reach(posts).first()
    assert tag_reach[2:] == pytest.approx((1.5 * MANY_AUTHORS, MANY_AUTHORS), rel=0.05)
    assert reach(posts.union(posts).repartition(3)).first()[2:] == tag_reach[2:]

    sketches = KeywordReach(spark, str(tmp_path))
    sketches.add_days(posts, WordList.from_words(spark, ["rain"]))
    second_day = max(sketches.to_date().collect())
    assert second_day[3:] == pytest.approx((MANY_AUTHORS, 1.5 * MANY_AUTHORS), rel=0.03)
    assert sketches.table.read().agg(F.max(F.length("authors"))).first()[0] < 140_000


def test_score_quantiles(spark, data_dir):
    scores_sql = f"""{WITH_POSTS}
        SELECT created_at::DATE AS day, list(ratio_pos - ratio_neg) AS scores
        FROM posts WHERE n_tokens > 0 GROUP BY day"""
    scores_by_day = {
        row["day"]: np.array(row["scores"])
        for row in query(data_dir, scores_sql).to_pylist()
    }
    rows = sorted(feed.approx_score_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(scores_by_day), (5, 25, 50, 75, 95))
    )
    for day, percentile, n_posts, estimate in rows:
        assert n_posts == len(scores_by_day[day])
        assert_is_quantile(estimate, scores_by_day[day], percentile / 100)


def test_feature_bins(spark, data_dir):
    valid_rows = query(data_dir, f"{WITH_USABLE} FROM usable")
    rows = sorted(training_data.approx_feature_bins(spark, data_dir).collect())
    for name in FEATURES:
        edges = {edge_no: edge for feature, edge_no, edge in rows if feature == name}
        values = valid_rows[name].to_numpy()
        assert list(edges) == list(range(1, 32))
        assert list(edges.values()) == sorted(edges.values())
        for edge_no, edge in edges.items():
            assert edge in values
            assert_is_quantile(edge, values, edge_no / 32)

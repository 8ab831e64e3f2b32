"""Tests for publisher run detection, using hand-written topic records."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from feedtone.plans import topic
from feedtone.reports.restarts import publisher_runs
from feedtone.sources.tables import SCHEMAS, create_local_table
from tests.awkward_data import START
from tests.support import MANY_TASKS_CONF, settings

# Each case holds the keys in publish order and the expected (n_records, highest_key, n_lost) per run.
TOPIC_CASES = {
    "a lost key 0": ([0, 1, 2, 3, 5, 1, 2, 3], [(5, 5, 1), (3, 3, 1)]),
    "unusable keys": ([0, None, 2, "x", 5, 0, 1, None], [(5, 5, 1), (3, 1, 0)]),
    "late in its own run": ([0, 1, 3, 4, 5, 2, 6, 8, 7, 9], [(10, 9, 0)]),
    "late from the run before": (
        [*range(48), 49, 0, 1, 2, 48, 3, 4, 6],
        [(50, 49, 0), (6, 6, 1)],
    ),
    "four late in their own run": (
        [*range(10), *range(14, 40), 10, 11, 12, 13, *range(40, 50)],
        [(50, 49, 0)],
    ),
    "three late from the run before": (
        [*range(47), 0, 1, 2, 47, 48, 49, *range(3, 12)],
        [(50, 49, 0), (12, 11, 0)],
    ),
    "a short run before a long one": ([0, 1, 2, *range(30)], [(3, 2, 0), (30, 29, 0)]),
    "many runs": ([*range(7)] * 30, [(7, 6, 0)] * 30),
    "no records": ([], []),
}


@pytest.mark.parametrize(("keys", "expected"), TOPIC_CASES.values(), ids=TOPIC_CASES)
def test_detects_runs_and_counts_lost_records(spark, keys, expected):
    rows = [
        (
            i // 3,
            i % 3,
            START + timedelta(seconds=i),
            None if key is None else str(key),
            "text",
        )
        for i, key in enumerate(keys)
    ]
    with settings(spark, MANY_TASKS_CONF):
        runs_df = publisher_runs(
            create_local_table(spark, rows + rows[::4], SCHEMAS["topic_records"])
        )
        actual = sorted(
            runs_df.select("run_no", "n_records", "highest_key", "n_lost").collect()
        )
    assert actual == [(run_no, *run) for run_no, run in enumerate(expected)]


def test_sample_lost_record_count_matches_missing_offsets(spark, sample_dir):
    runs = topic.publisher_runs(spark, sample_dir).collect()
    audit = topic.topic_delivery_audit(spark, sample_dir).collect()
    assert sum(run.n_lost for run in runs) == sum(
        partition.n_missing for partition in audit
    )
    assert all(run.n_records <= run.highest_key + 1 for run in runs)
    assert datetime(2025, 5, 31, 19, 47, 34, 845000) in {run.first_at for run in runs}

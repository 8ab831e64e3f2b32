"""Tests for source mixing, checked against a sequential reference scheduler."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedtone.llm import deadlines
from feedtone.llm.mixing import mix, temperature_weights
from feedtone.sources.tables import create_local_table
from tests.llm.support import bag, keeps_clashing_columns, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, source string"


def corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_local_table(
        spark, [(n, "text", source) for n, source in enumerate(sources)], DOCS_SCHEMA
    )


def earliest_deadline_first(shares: dict[str, Fraction], n_slots: int) -> list[tuple]:
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        deadline, source, release = min(
            (math.ceil((block_counts[source] + 1) / share), source, release)
            for source, share in shares.items()
            if (release := block_counts[source] // share) <= slot
        )
        schedule.append((slot, source, block_counts[source], release, deadline))
        block_counts[source] += 1
    return schedule


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1, "b": 1, "c": 1, "d": 1, "e": 12},
        {"a": 37, "b": 29, "c": 17, "d": 3, "e": 11},
    ],
)
def test_every_prefix_is_within_one_block_of_target(spark, weights):
    docs = corpus(spark, a=400, b=7, c=90, d=250, e=61)
    sampled_rows = (
        mix(docs, weights, block_rows=4).filter("position IS NOT NULL").collect()
    )
    assert sorted(row.position for row in sampled_rows) == list(range(808))

    shares = {
        source: Fraction(n, sum(weights.values())) for source, n in weights.items()
    }
    blocks = sorted(
        {(r.slot, r.source, r.block, r.release, r.deadline) for r in sampled_rows}
    )
    assert blocks == earliest_deadline_first(shares, 202)
    block_counts = Counter()
    for slot, source, _, release, deadline in blocks:
        block_counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_source_is_exhausted_before_repeating_regardless_of_partitioning(
    spark, as_if_large
):
    docs = corpus(spark, large=270, small=30)
    rows = mix(docs, {"large": 2, "small": 1}, block_rows=5).collect()
    assert Counter((row.source, row.epoch) for row in rows) == {
        ("large", 0): 200,
        ("large", None): 70,
        ("small", 0): 30,
        ("small", 1): 30,
        ("small", 2): 30,
        ("small", 3): 10,
    }
    assert len({(row.doc_id, row.epoch or 0) for row in rows}) == len(rows)
    assert bag(mix(docs.repartition(7), {"large": 2, "small": 1}, 5).collect()) == bag(
        rows
    )


def test_mix_handles_edge_case_rows_and_weights(spark):
    rows = [(1, None, "a")] * 2 + [
        (None, "", None),
        (2, "x" * 10**6, "new"),
        (3, "x", "no"),
    ]
    docs = with_clashing_columns(
        create_local_table(spark, rows, DOCS_SCHEMA)
    ).withColumn("Slot", F.lit("old"))
    mixed_df = mix(
        docs, {"a": 1, None: 1, "no": 0, "absent": 5}, block_rows=1, n_slots=4
    )
    actual = mixed_df.collect()
    assert "Slot" not in mixed_df.columns and keeps_clashing_columns(actual)
    assert bag(row[:3] for row in actual) == bag(rows)
    assert sorted(row.slot for row in actual if row.source == "a") == [0, 2]
    assert [
        (row.position, row.target_weight) for row in actual if row.source == "no"
    ] == [(None, 0)]
    with pytest.raises(ValueError):
        mix(docs, {"a": -1})


def test_empty_corpus_returns_empty_mix(spark):
    assert mix(corpus(spark), temperature_weights(corpus(spark))).isEmpty()


def test_per_source_shares_hold_with_many_skewed_sources(spark):
    sizes = {"hot": 150**2, **{f"small{n}": (1 + n % 3) ** 2 for n in range(3000)}}
    docs = corpus(spark, **sizes).union(
        create_local_table(spark, [(-1, "text", None)], DOCS_SCHEMA)
    )
    sqrt_sizes = {source: math.isqrt(size) for source, size in sizes.items()} | {
        None: 1
    }
    total = sum(sqrt_sizes.values())
    n_slots = math.ceil(docs.count() / 8)
    rows = mix(docs, temperature_weights(docs)).collect()
    targets = {source: sqrt_size / total for source, sqrt_size in sqrt_sizes.items()}
    assert {row.source: row.target_weight for row in rows} == pytest.approx(targets)

    sampled_rows = [row for row in rows if row.position is not None]
    assert sorted(row.position for row in sampled_rows) == list(range(n_slots * 8))
    blocks = sorted(
        {(r.slot, r.source, r.block, r.release, r.deadline) for r in sampled_rows}
    )
    block_counts = Counter()
    for slot, source, block, release, deadline in blocks:
        share = Fraction(sqrt_sizes[source], total)
        assert (release, deadline) == (block // share, math.ceil((block + 1) / share))
        assert block == block_counts[source] and release <= slot < deadline
        block_counts[source] += 1
    assert all(
        abs(block_counts[source] - target * n_slots) < 1
        for source, target in targets.items()
    )


def test_unlisted_sources_split_default_weight_with_large_weights(spark):
    rows = mix(
        corpus(spark, a=8, b=6, c=2), {"a": 10**6, None: 10**6}, block_rows=2
    ).collect()
    assert Counter((row.source, row.target_weight) for row in rows) == {
        ("a", 0.5): 8,
        ("b", 0.375): 6,
        ("c", 0.125): 2,
    }
    assert len({(row.slot, row.source) for row in rows}) == 8


@pytest.mark.parametrize("cell_bits", [4, deadlines.CELL_BITS])
def test_bisection_schedule_matches_sequential_schedule(spark, monkeypatch, cell_bits):
    monkeypatch.setattr(deadlines, "CELL_BITS", cell_bits)
    rng = random.Random(3)
    releases = [0] * 40 + [rng.randrange(300) for _ in range(216)]
    jobs = [
        (release + rng.randint(1, 90), n, release) for n, release in enumerate(releases)
    ]
    jobs_df = create_local_table(spark, jobs, "deadline long, name long, release long")
    expected = []
    for slot in range(280):
        if ready_jobs := [job for job in jobs if job[2] <= slot]:
            jobs.remove(min(ready_jobs))
            expected.append((*min(ready_jobs), slot))
    assert bag(
        deadlines.schedule_earliest_deadline_first(jobs_df, 280, "name").collect()
    ) == bag(expected)

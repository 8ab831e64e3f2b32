"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from feedtone.llm import embedding_dedup
from feedtone.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from feedtone.sources.tables import create_local_table
from tests.llm.support import bag, components_by_node, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def run_deduplication(spark, rows: list[tuple], **options: float) -> list[tuple]:
    vectors = with_clashing_columns(create_local_table(spark, rows, VECTORS_SCHEMA))
    return bag(find_near_duplicate_vectors(vectors, **options).collect())


def clusters() -> tuple[list[tuple], list[tuple]]:
    """Return clustered vector rows and their expected deduplication result.

    Cosine similarities fall on both sides of the threshold. One cluster holds a third of the rows.
    """
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(100, 32))[
        np.concatenate([rng.integers(100, size=400), [0] * 200])
    ]
    matrix = centres + rng.normal(scale=0.14, size=centres.shape) * (
        rng.random((600, 1)) < 0.9
    )
    labels = rng.integers(2, size=600)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = list(
        map(
            min,
            components_by_node(range(600), np.argwhere(adjacency).tolist()).values(),
        )
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], n == component_ids[n])
        for n in range(600)
    ]
    return list(zip(range(600), matrix.tolist(), labels.tolist())), bag(expected)


def test_finds_pairs_with_high_recall_and_no_false_positives(spark):
    rows, expected = clusters()
    actual_degrees = dict(row[:2] for row in run_deduplication(spark, rows))
    expected_degrees = dict(row[:2] for row in expected)
    assert all(
        actual_degrees[vec_id] <= expected_degrees[vec_id]
        for vec_id in expected_degrees
    )
    assert sum(actual_degrees.values()) >= 0.99 * sum(expected_degrees.values()) > 3000


def test_pairs_are_counted_once_across_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_NODES", 32)
    monkeypatch.setattr(embedding_dedup, "_TILES_PER_TASK", 2)
    rows, expected = clusters()
    assert run_deduplication(spark, rows, recall=1 - 1e-9) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
        (24, [-1.0, -2.0], 1),
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    singletons = [(n, 0, n, True) for n in (*range(12), *range(20, 25))]
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert run_deduplication(spark, rows) == bag(singletons + duplicates)


def test_empty_input_returns_no_rows(spark):
    assert run_deduplication(spark, []) == []


def test_lsh_bits_and_tables_grow_with_vector_count():
    small, large = (Hyperplanes.for_recall(n, 0.98, 0.999, 0) for n in (10**4, 10**10))
    assert small.n_bits < large.n_bits and small.n_tables < large.n_tables < 100

"""Test connected components against a pure-Python union-find implementation."""

from __future__ import annotations

import random

from feedtone.llm import graph
from feedtone.llm.graph import connected_components
from feedtone.sources.tables import create_local_table
from tests.llm.support import components_by_node
from tests.support import MANY_TASKS_CONF, settings


def test_finds_components_of_paths_stars_and_cycles_across_partitions(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges += [(2**62, 2**62), (5, 6), (6, 5)]
    with settings(spark, MANY_TASKS_CONF):
        actual = connected_components(
            create_local_table(spark, edges, "x long, y long"), chunk_links=60
        )
        component_ids = dict(actual.collect())

    expected = components_by_node({node for edge in edges for node in edge}, edges)
    assert component_ids.keys() == expected.keys()
    for node, component in expected.items():
        assert {
            other
            for other in component_ids
            if component_ids[other] == component_ids[node]
        } == component
        assert component_ids[node] in component


def test_empty_input_returns_no_components(spark):
    assert connected_components(
        create_local_table(spark, [], "a long, b long")
    ).isEmpty()


def test_contraction_is_independent_of_row_order_on_task_retry(spark):
    def contract_edges(edges: list[tuple]) -> list:
        single_partition = create_local_table(spark, edges, "a long, b long").coalesce(
            1
        )
        return sorted(
            graph._contract_partitions(
                single_partition, step=0, chunk_links=7
            ).collect()
        )

    star_edges = [(1000, leaf) for leaf in range(1, 100)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert contract_edges(star_edges) == contract_edges(
            random.Random(1).sample(star_edges, len(star_edges))
        )

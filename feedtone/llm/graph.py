"""Connected components by local contraction.

Each task contracts its own edges, and nodes shared between tasks connect the partial
results into a smaller graph. See Łącki, Mirrokni and Włodarczyk, "Connected components at scale via
local contractions" (2018).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.llm.words import mix64
from feedtone.operators.joins import join_stored
from feedtone.storage.scratch import materialize

# Approximate number of edges a task contracts at a time, regardless of partition size.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to a representative node, its ``component``.

    Representatives are chosen at random in every step, so even a long path is expected to lose a
    quarter of its nodes each time. A contracted graph that fits in one chunk takes one final step.
    """
    edges = edges.toDF("a", "b")
    mappings = []
    fits_chunk = False
    for step in count():
        endpoints = F.explode(F.array(F.array("a", "b"), F.array("b", "a"))).alias(
            "ends"
        )
        directed_edges = edges.select(endpoints).select(
            F.col("ends")[0].alias("a"), F.col("ends")[1].alias("b")
        )
        # Unlike repartition, rebalance lets Spark split a high-degree node's edges across tasks.
        partitioned = (
            directed_edges.repartition(1)
            if fits_chunk
            else directed_edges.hint("rebalance", "a")
        )
        contracted = _contract_partitions(partitioned, step, chunk_links)
        roots = materialize(
            contracted.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        mappings.append(roots.select("node", F.array_min("roots").alias("component")))
        edges = roots.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges = edges.filter(F.col("a") != F.col("b")).distinct()
        if not (n_edges := edges.count()):
            break
        fits_chunk = 2 * n_edges <= chunk_links

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(merge_components(mapping, components))
    return components


def merge_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` in a materialized DataFrame where it matches a node in ``components``."""
    joined = join_stored(
        df, components.toDF("component", "merged"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        df.columns
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a zero-indexed in-memory graph."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _contract_partitions(edges: DataFrame, step: int, chunk_links: int) -> DataFrame:
    """Return each ``node`` with its ``root`` in every chunk that contains it.

    After executor loss, downstream tasks may read output from different attempts of the same task,
    which only connect if the roots match. Chunking must therefore be independent of input order.
    """
    contract = partial(_contract_chunks, step=step, chunk_links=chunk_links)
    return edges.sortWithinPartitions("a", "b").mapInArrow(
        contract, "node long, root long"
    )


def _contract_chunks(
    batches: Iterable[pa.RecordBatch], step: int, chunk_links: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, chunk_links):
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        priorities = mix64(mix64(endpoints) + np.uint64(step))
        _, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[local_connected_components(len(nodes), *np.split(local_ids, 2))]
        yield pa.record_batch({"node": nodes, "root": roots})


def _iter_chunks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)

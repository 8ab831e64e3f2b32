"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.operators.joins import join_lookup
from feedtone.storage.scratch import materialize


def connected_components(edges: DataFrame, small: bool) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, identified by a representative node.

    ``edges`` has two integer columns and no self-loops. ``small`` is the result of
    ``fits_broadcast`` for a table with one row per node.

    Each iteration relabels every node with the ID of the neighbor (or itself) that has the smallest
    hash, then drops the resulting self-loops. The graph is expected to shrink by at least a quarter
    per iteration, so even a long chain converges quickly.
    """
    edges = materialize(edges.toDF("a", "b"))
    label_mappings = []
    for step in count():
        labels = _assign_component_labels(edges, step)
        label_mappings.append(labels)
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", labels, small), "b", labels, small
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize(
            relabeled.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )
        if edges.isEmpty():
            break

    # Later mappings are smaller, so compose them in reverse order.
    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        components = _relabel_nodes(labels, "component", components, small)
    return components


def _assign_component_labels(edges: DataFrame, step: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(step), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("name"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("name", "rank").alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, small: bool
) -> DataFrame:
    joined = join_lookup(df, labels.toDF(column, "new_name"), column, "left", small)
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)

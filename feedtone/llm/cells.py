"""Verify similarity join candidates without materializing a row per pair.

Items (``node``) are sorted into tiles of bounded size, co-locating similar items. Candidates are
encoded as blocks: the cross product of subsets of two tiles. Each pair of tiles is a cell, verified
by a single call that receives each required item once. This spreads a large group of similar items
over many cells, and verifies each pair only once even if it appears in many blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.operators.ordering import number_in_order
from feedtone.storage.scratch import materialize

TILE_NODES = 1024
_CELL_KEY = ("low_tile", "high_tile")

CellVerifier = Callable[[pa.Table, np.ndarray], pa.Table]


def assign_tiles(df: DataFrame, sort_cols: list[str], tile_size: Column) -> DataFrame:
    """Sort the rows, assign one ``tile`` per ``tile_size`` consecutive rows, and materialize."""
    numbered = number_in_order(df, sort_cols, "place")
    tile = F.col("place") - F.col("place") % tile_size
    return materialize(numbered.withColumn("tile", tile).drop("place"))


def verify_cells(
    blocks: DataFrame, items: DataFrame, verifier: CellVerifier, schema: str
) -> DataFrame:
    """Call ``verifier`` for each cell with its rows from ``items`` and its candidate matrix.

    ``blocks`` has ``left_tile`` and ``right_tile``, with their nodes in the ``left`` and ``right``
    arrays. The matrix is strictly upper triangular, so each candidate pair is marked once.
    """
    cell_key = (func("left_tile", "right_tile") for func in (F.least, F.greatest))
    blocks = materialize(
        blocks.select(*cell_key, "left", "right").toDF(*_CELL_KEY, "left", "right")
    )
    nodes = F.array_distinct(F.flatten(F.collect_list(F.concat("left", "right"))))
    nodes_per_cell = blocks.groupBy(*_CELL_KEY).agg(nodes.alias("nodes"))
    replicated_items = nodes_per_cell.select(
        *(F.col(name).alias(f"to_{name}") for name in _CELL_KEY),
        F.explode("nodes").alias("node"),
    ).join(items, "node")

    def verify_cell(cell_blocks: pa.Table, cell_items: pa.Table) -> pa.Table:
        sorted_items = cell_items.sort_by("node").combine_chunks()
        return verifier(
            sorted_items,
            _candidate_matrix(cell_blocks, sorted_items["node"].to_numpy()),
        )

    items_by_cell = replicated_items.groupBy(*(f"to_{name}" for name in _CELL_KEY))
    return (
        blocks.groupBy(*_CELL_KEY)
        .cogroup(items_by_cell)
        .applyInArrow(verify_cell, schema)
    )


def _candidate_matrix(blocks: pa.Table, nodes: np.ndarray) -> np.ndarray:
    def get_row_indices(side: str) -> list[np.ndarray]:
        node_lists = blocks[side].combine_chunks()
        end_offsets = np.cumsum(node_lists.value_lengths().to_numpy())
        return np.split(
            np.searchsorted(nodes, node_lists.flatten().to_numpy()), end_offsets[:-1]
        )

    is_candidate = np.zeros((len(nodes), len(nodes)), bool)
    for left, right in zip(get_row_indices("left"), get_row_indices("right")):
        is_candidate[left[:, None], right] = True
    return np.triu(is_candidate | is_candidate.T, 1)

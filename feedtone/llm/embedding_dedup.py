"""Find near-duplicate vectors with random-hyperplane LSH, exact cosines and connected components.

Two vectors at an angle t lie on the same side of a random hyperplane with probability 1 - t / pi.
Each hash table uses one sign bit per hyperplane, and vectors that collide in any table are
compared. See Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import is_finite
from feedtone.llm.cells import TILE_NODES, verify_cells, assign_tiles
from feedtone.llm.frames import content_digest, materialize_with_cleanup
from feedtone.llm.graph import connected_components, local_connected_components
from feedtone.llm.words import to_list_array
from feedtone.operators.joins import join_stored
from feedtone.storage.scratch import materialize

THRESHOLD = 0.98
RECALL = 0.999
# Target number of left-side tiles per task in a bucket's salted self-join.
_TILES_PER_TASK = 16


@dataclass(frozen=True)
class Hyperplanes:
    """``n_tables`` sets of ``n_bits`` random hyperplanes, for vectors of any dimension."""

    n_bits: int
    n_tables: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> Hyperplanes:
        """Choose enough bits to make false collisions rare and enough tables to meet ``recall``."""
        n_bits = min(n_vectors.bit_length() + 4, 62)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
        n_tables = (
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return cls(n_bits, n_tables, seed)

    def signs(self, vectors: pa.Array) -> pa.Array:
        """Return one hash code per table for each vector, with one sign bit per hyperplane."""
        codes = np.zeros((len(vectors), self.n_tables), np.int64)
        for indices, matrix in _group_by_dimension(vectors):
            shape = (matrix.shape[1], self.n_bits)
            for table in range(self.n_tables):
                planes = np.random.RandomState([self.seed, table]).standard_normal(
                    shape
                )
                codes[indices, table] = (matrix @ planes > 0) @ (
                    1 << np.arange(self.n_bits)
                )
        return to_list_array(codes.ravel(), np.full(len(vectors), self.n_tables))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows match if they share a ``label`` and their ``embedding`` cosine similarity, in double
    precision, is at least ``threshold``. Pairs at the threshold are found with probability
    ``recall``, closer pairs with higher probability, and pairs below it never. ``component_id`` is
    the smallest id in the row's connected component, and ``kept`` marks rows with that id.

    Rows never match if the label is null or the vector is null, empty, zero or has a null or
    non-finite element; nor do vectors of different dimensions. Duplicate rows match each other.
    Rows with null ids are included, but ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input produces no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, is_finite)
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, content_digest(F.to_json(F.struct("label", vector)))).alias(
            "digest"
        ),
        F.to_json(F.struct("label")).alias("label"),
        "embedding",
    )

    def compute() -> DataFrame:
        materialized = materialize(rows)
        planes = Hyperplanes.for_recall(materialized.count(), threshold, recall, seed)
        nodes = _deduplicate_vectors(materialized, planes)
        items = nodes.select("node", "label", "embedding", "n_copies")
        verifier = partial(_verify_candidates, threshold=threshold)
        matches = verify_cells(
            _candidate_blocks(nodes),
            items,
            verifier,
            "node long, root long, n_near long",
        )
        return _assign_component_ids(
            materialized.select("vec_id", "digest"), nodes, materialize(matches)
        )

    return materialize_with_cleanup(vectors.sparkSession, compute)


def _deduplicate_vectors(rows: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Collapse exact duplicates into one ``node`` and compute its bucket in each hash table."""
    distinct_vectors = (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("n_copies"),
            *(F.first(name).alias(name) for name in ("label", "embedding")),
        )
    )

    @F.arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        return planes.signs(embeddings)

    buckets = F.transform("signs", lambda code, table: F.xxhash64("label", table, code))
    new_cols = {"buckets": buckets, "node": F.monotonically_increasing_id()}
    hashed = distinct_vectors.withColumn("signs", hash_embeddings("embedding"))
    return materialize(hashed.withColumns(new_cols).drop("signs"))


def _candidate_blocks(nodes: DataFrame) -> DataFrame:
    """Generate candidate blocks with a salted self-join of the tiles in each bucket."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("node").alias("first")
    )
    collisions = materialize(
        join_stored(entries, materialize(buckets.filter("n > 1")), "bucket")
    )
    # Co-locate vectors with the same smallest colliding node, so each cluster spans few tiles.
    clustered = collisions.groupBy("node").agg(
        F.min("first").alias("family"), F.collect_list("bucket").alias("buckets")
    )
    tiled = assign_tiles(clustered, ["family", "node"], F.lit(TILE_NODES))
    bucket_tiles = (
        tiled.select("node", "tile", F.explode("buckets").alias("bucket"))
        .groupBy("bucket", "tile")
        .agg(F.collect_list("node").alias("nodes"))
    )
    n_tiles = F.count("*").over(Window.partitionBy("bucket"))
    salt_counts = bucket_tiles.select(
        "bucket", "tile", F.ceil(n_tiles / _TILES_PER_TASK).alias("n_salts")
    )
    bucket_tiles = bucket_tiles.join(salt_counts, ["bucket", "tile"])
    tile_salt = F.pmod(F.xxhash64("tile"), "n_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    left, right = (
        bucket_tiles.select("bucket", salt, "tile", "nodes").toDF(
            "bucket", "salt", f"{side}_tile", side
        )
        for side, salt in (("left", tile_salt), ("right", all_salts))
    )
    return left.join(right, ["bucket", "salt"]).filter(
        "left_tile < right_tile OR left_tile = right_tile AND size(left) > 1"
    )


def _verify_candidates(
    items: pa.Table, candidates: np.ndarray, threshold: float
) -> pa.Table:
    """Return the local component root and matching row count for each matched node in a cell."""
    labels = items["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_similar = np.zeros_like(candidates)
    for indices, matrix in _group_by_dimension(items["embedding"].combine_chunks()):
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        cosines = matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
        is_similar[np.ix_(indices, indices)] = cosines >= threshold
    src, dst = np.nonzero(candidates & is_similar & (labels[:, None] == labels))
    nodes = items["node"].to_numpy()
    n_copies = items["n_copies"].to_numpy()
    n_matches = np.bincount(src, n_copies[dst], len(nodes)) + np.bincount(
        dst, n_copies[src], len(nodes)
    )
    roots = nodes[local_connected_components(len(nodes), src, dst)]
    result = pa.table(
        {"node": nodes, "root": roots, "n_near": n_matches.astype(np.int64)}
    )
    return result.filter(n_matches > 0)


def _group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return the row indices and matrix for each group.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow in squares.
    """
    dims = vectors.value_lengths().to_numpy()
    groups = []
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        groups.append((indices, np.ldexp(matrix, -exponents)))
    return groups


def _assign_component_ids(
    rows: DataFrame, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    match_counts = matches.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    members = materialize(
        nodes.join(match_counts, "node", "left")
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("n_near") + F.col("n_copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("head"))
    )
    component_lookup = join_stored(members, min_ids, "component").select(
        "digest", "n_links", "head"
    )
    joined = join_stored(
        rows.fillna("", "digest"), materialize(component_lookup), "digest", "left"
    )
    component_id = F.coalesce("head", "vec_id")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )

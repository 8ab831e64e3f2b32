"""An exact Jaccard self-join of word shingles, by partitioning the universe of shingles.

Two matching sets differ in at most H shingles. Allocate 0, 1 or 2 units to each segment of a set,
H + 1 in total. By the pigeonhole principle, any match is then identical in a one-unit segment or
within one deletion in a two-unit segment. Units go to the shortest posting lists. See Deng, Li,
Wen and Feng, "An efficient partition based method for exact set similarity joins" (VLDB 2015).

The index is built in steps, so that only a few texts need the large one-deletion neighbourhoods:

1. Index the segments of all texts. A text with H + 1 unique segments has a zero-cost allocation,
   so it has no match and is pruned.
2. Verify the remaining candidates against the most representative text sharing each of their first
   segments. This connects a group of near duplicates in linear time.
3. Reindex the candidates and prune those with H + 1 segments unique to their own component.
4. Index the rest with their neighbourhoods, allocate by cost, and verify every cross-component
   pair. The largest component in a posting list need not probe it, as the others will find it.

Steps 2 and 3 skip pairs that are already connected, so ``find_similar_pairs`` runs only 1 and 4.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import sums
from feedtone.llm import segments
from feedtone.llm.cells import TILE_NODES, verify_cells, assign_tiles
from feedtone.llm.frames import (
    pack_rows,
    content_digest,
    sliced_udf,
    materialize_with_cleanup,
    text_or_empty,
    unpack_rows,
)
from feedtone.llm.graph import connected_components, merge_components
from feedtone.llm.segments import Similarity
from feedtone.operators.joins import HOT_SHARE, join_stored
from feedtone.storage.scratch import materialize

TILE_SHINGLES = 1 << 18
BUCKET_SHINGLES = 2_000_000
_LEAST_BUCKETS = 256


class SimilarTexts(NamedTuple):
    """Each row's exact-duplicate group (``members``), and the ``pairs`` of similar groups."""

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms one
    shingle; a null or blank text has none and matches nothing. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``kept`` flags that document.

    Each row is compared on its own full text, so duplicate rows get identical results. Null ids
    are included, but become the ``component_id`` only if the component has no other id. Other
    columns are ignored, and empty input returns no rows.
    """
    return _compute_groups(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row that ``find_near_duplicate_groups`` selects per group, with all its columns.

    Rows with the same id and text are deduplicated. ``docs`` is scanned several times.
    """
    grouped = _compute_groups(docs, similarity).groupBy(
        _row_key(F.col("digest")).alias("key"), "kept"
    )
    duplicate_keys = materialize(grouped.count().filter("count > 1 OR NOT kept"))
    keyed_rows = pack_rows(docs, key=_row_key(content_digest(text_or_empty())))
    unique_rows = join_stored(keyed_rows, duplicate_keys.select("key"), "key", "anti")
    duplicates = join_stored(
        keyed_rows, duplicate_keys.filter("kept").select("key"), "key", "semi"
    )
    return unpack_rows(unique_rows.unionByName(duplicates.dropDuplicates(["key"])))


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarTexts:
    """Find every similar pair of distinct texts, with its exact overlap.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and text ``digest``, which exact
    duplicates share. ``pairs`` has one row per pair: ``left_digest``, the greater ``right_digest``,
    ``n_common``, ``n_union`` and ``jaccard``. Texts without words never match, ids do not affect
    matching, other columns are ignored, and empty input returns no rows.

    A group of distinct near duplicates produces quadratically many pairs. That work is distributed
    across cells here, whereas ``find_near_duplicate_groups`` avoids it.
    """
    texts = _keyed_texts(docs)
    profiles = _build_profiles(texts, similarity)

    def compute() -> DataFrame:
        tiled = _colocate_candidates(_find_candidates(texts, profiles, similarity))
        nodes = _join_texts(tiled, texts).withColumn("rank", F.col("node"))
        blocks = _candidate_blocks(nodes, similarity)
        items = nodes.select("node", "text")
        pairs = verify_cells(
            blocks, items, similarity.overlaps, segments.OVERLAP_SCHEMA
        )
        for side in ("a", "b"):
            digests = tiled.select("node", "digest").toDF(side, f"{side}_digest")
            pairs = join_stored(materialize(pairs), digests, side)
        return pairs.select(
            F.least("a_digest", "b_digest").alias("left_digest"),
            F.greatest("a_digest", "b_digest").alias("right_digest"),
            "n_common",
            "n_union",
            (F.col("n_common") / F.col("n_union")).alias("jaccard"),
        )

    members = profiles.select("doc_id", "n_shingles", "digest")
    return SimilarTexts(members, materialize_with_cleanup(docs.sparkSession, compute))


def _row_key(digest: Column) -> Column:
    return F.concat_ws(":", digest, F.col("doc_id").cast("long"))


def _keyed_texts(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        content_digest(text).alias("digest"),
        F.shiftleft(F.xxhash64(text), 1).alias("key"),
    )


def _compute_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = _keyed_texts(docs)

    def compute() -> DataFrame:
        profiles = _build_profiles(texts, similarity)
        seeded = _seed_components(
            texts, _find_candidates(texts, profiles, similarity), similarity
        )
        unresolved = _find_unresolved_members(seeded, similarity)
        edges = _verify_candidates(
            _candidate_blocks(unresolved, similarity), unresolved, similarity
        )
        members = seeded.select("digest", "component")
        return _assign_component_ids(
            profiles, merge_components(members, connected_components(edges))
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _build_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    profiled = texts.withColumn(
        "profile", sliced_udf(similarity.profile, segments.PROFILE_SCHEMA)("text")
    )
    return materialize(profiled.select("doc_id", "digest", "key", "profile.*"))


def _exceeds_overlap_slack() -> Column:
    home_exceeded, guest_exceeded = (
        F.zeroifnull(f"{band}_shared") > F.col(f"{band}_slack")
        for band in ("home", "guest")
    )
    return home_exceeded | guest_exceeded


def _find_candidates(
    texts: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Step 1: assign a ``node`` id to each distinct text that may have a match."""
    n_shingles = profiles.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    n_buckets = max(_LEAST_BUCKETS, n_shingles // BUCKET_SHINGLES)
    index = texts.select("key", "text").mapInArrow(
        partial(similarity.packed_index, n_buckets=n_buckets), segments.PACKED_SCHEMA
    )
    bucket_counts = index.groupBy("bucket").applyInArrow(
        segments.count_shared, segments.SHARED_COUNTS_SCHEMA
    )
    shared_counts = bucket_counts.groupBy("key").agg(
        *sums("home_shared", "guest_shared")
    )
    distinct_texts = (
        profiles.filter("n_shingles > 0").drop("doc_id").dropDuplicates(["digest"])
    )
    # The index cannot distinguish texts with colliding keys, so none of them can be pruned.
    has_collision = F.count("*").over(Window.partitionBy("key")) > 1
    flagged = distinct_texts.join(shared_counts, "key", "left").withColumn(
        "ambiguous", has_collision
    )
    return materialize(
        flagged.filter(_exceeds_overlap_slack() | F.col("ambiguous")).select(
            F.monotonically_increasing_id().alias("node"),
            (F.col("home_slack") - F.zeroifnull("home_shared")).alias("oddity"),
            *("digest", "band", "cramped", "home_slack", "guest_slack", "anchors"),
        )
    )


def _colocate_candidates(candidates: DataFrame) -> DataFrame:
    """Add the ``leaders`` of each candidate's first segments, and group similar ones by ``tile``."""
    postings = candidates.select("node", "oddity", F.explode("anchors").alias("anchor"))
    anchor_stats = postings.groupBy("anchor").agg(
        F.min_by("node", F.struct("oddity", "node")).alias("leader"),
        F.count("*").alias("length"),
    )
    shared_anchors = join_stored(
        postings, materialize(anchor_stats.filter("length > 1")), "anchor"
    )
    node_leaders = shared_anchors.groupBy("node").agg(
        F.max_by("leader", "length").alias("family"),
        F.collect_set("leader").alias("leaders"),
    )
    capacity = F.greatest(
        F.lit(1), F.expr(f"least({TILE_NODES}, {TILE_SHINGLES} >> band)")
    )
    return assign_tiles(
        candidates.drop("anchors", "oddity").join(node_leaders, "node", "left"),
        ["band", "family", "node"],
        capacity,
    )


def _join_texts(tiled: DataFrame, texts: DataFrame) -> DataFrame:
    matched = join_stored(
        texts.select("digest", "text"), tiled.select("digest"), "digest", "semi"
    )
    return materialize(
        matched.dropDuplicates(["digest"]).join(tiled.drop("leaders"), "digest")
    )


def _seed_components(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Step 2: add each candidate's ``text``, ``tile``, initial ``component`` and its ``rank``."""
    tiled = _colocate_candidates(candidates)
    members = _join_texts(tiled, texts).withColumn("component", F.col("node"))
    followers = tiled.select(
        F.col("tile").alias("left_tile"), "node", F.explode("leaders").alias("leader")
    ).filter(F.col("node") != F.col("leader"))
    by_leader = followers.groupBy("left_tile", "leader").agg(
        F.collect_list("node").alias("left")
    )
    leaders = tiled.select(
        F.col("node").alias("leader"), F.col("tile").alias("right_tile")
    )
    blocks = by_leader.join(leaders, "leader").withColumn("right", F.array("leader"))
    return _rank_components(
        members, connected_components(_verify_candidates(blocks, members, similarity))
    )


def _rank_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``component``, and a ``rank`` that is unique to it and ordered by floor(log2(size))."""
    sizes = materialize(components.groupBy("component").count())
    rank = F.shiftleft(F.floor(F.log2("count")), 56) + F.col("component")
    ranks = join_stored(components, sizes, "component").select(
        "node", F.col("component").alias("seed"), rank.alias("rank")
    )
    return join_stored(members, materialize(ranks), "node", "left").withColumns(
        {"component": F.coalesce("seed", "node"), "rank": F.coalesce("rank", "node")}
    )


def _cross_component_postings(members: DataFrame, index_fn: Callable) -> DataFrame:
    """Return the postings whose signature spans multiple components, with posting list lengths.

    Postings are shuffled once, by signature. The few hot keys are salted across many tasks, so
    their statistics are pre-aggregated instead.
    """
    postings = members.select("node", "rank", "text").mapInArrow(
        index_fn, segments.POSTING_SCHEMA
    )
    aggs = {
        "n_whole": F.count_if(~F.col("deleted")),
        "n_deleted": F.count_if("deleted"),
        "low_rank": F.min("rank"),
        "top_rank": F.max("rank"),
    }
    is_hot = F.col("signature").isin(
        postings.stat.freqItems(["signature"], HOT_SHARE).first()[0]
    )
    hot_aggs = F.struct(*(agg.alias(name) for name, agg in aggs.items())).alias("hot")
    hot_stats = postings.filter(is_hot).groupBy("signature").agg(hot_aggs)
    salted_window = Window.partitionBy(
        "signature", F.when(F.isnotnull("hot"), F.col("node"))
    )
    window_aggs = F.struct(
        *(agg.over(salted_window).alias(name) for name, agg in aggs.items())
    )
    with_stats = postings.join(F.broadcast(hot_stats), "signature", "left").select(
        *postings.columns, F.coalesce("hot", window_aggs).alias("list")
    )
    return with_stats.select(*postings.columns, "list.*").filter(
        "low_rank < top_rank AND n_whole > 0"
    )


def _find_unresolved_members(seeded: DataFrame, similarity: Similarity) -> DataFrame:
    """Step 3: return the members that may have a match outside their component."""
    shared_counts = (
        _cross_component_postings(seeded, similarity.postings)
        .groupBy("node")
        .agg(
            F.count_if(~F.col("guest")).alias("home_shared"),
            F.count_if("guest").alias("guest_shared"),
        )
    )
    unresolved = seeded.join(shared_counts, "node", "left").filter(
        _exceeds_overlap_slack()
    )
    return materialize(
        unresolved.select(
            "node", "tile", "band", "cramped", "rank", "component", "text"
        )
    )


def _candidate_blocks(unresolved: DataFrame, similarity: Similarity) -> DataFrame:
    """Step 4: pair the nodes probing each posting list with its members, grouped by tile."""
    cramped_band = (
        unresolved.filter("cramped").agg(F.zeroifnull(F.max("band") + 1)).first()[0]
    )
    index_fn = partial(similarity.postings, deletions=True, cramped_band=cramped_band)
    postings = materialize(_cross_component_postings(unresolved, index_fn))
    join_keys = ["signature", "deleted"]
    tiles = unresolved.select("node", "tile")
    probes = materialize(
        _cheapest_probes(postings)
        .join(tiles, "node")
        .groupBy(*join_keys, F.col("tile").alias("left_tile"))
        .agg(F.collect_list("node").alias("left"), F.min("rank").alias("left_rank"))
    )
    members = (
        join_stored(postings, probes.select("signature"), "signature", "semi")
        .join(tiles, "node")
        .groupBy(*join_keys, F.col("tile").alias("right_tile"))
        .agg(F.collect_list("node").alias("right"), F.max("rank").alias("right_rank"))
    )
    return probes.join(members, join_keys).filter("left_rank < right_rank")


def _cheapest_probes(postings: DataFrame) -> DataFrame:
    """Allocate units by cost and return the posting lists (``signature``, ``deleted``) to probe.

    A segment's first unit matches identical segments; its second matches those with one shingle
    added or removed. All but the ``spare`` most expensive units are selected. Most units have zero
    cost and do not appear in ``postings``.
    """
    deleted = F.col("deleted")
    signature = F.col("signature")

    def make_probe(unit: int, in_deleted: bool, cost: Column) -> Column:
        target = F.struct(signature, F.lit(in_deleted).alias("deleted"))
        return F.struct(
            F.lit(unit).alias("unit"), target.alias("target"), cost.alias("cost")
        )

    probes = F.when(deleted, F.array(make_probe(2, False, F.col("n_whole")))).otherwise(
        F.array(
            make_probe(1, False, F.col("n_whole") - 1),
            make_probe(2, True, F.col("n_deleted")),
        )
    )
    set_keys = ["node", "guest"]
    nonempty_target = F.when(F.col("cost") > 0, F.col("target"))
    units = (
        postings.filter("rank < top_rank")
        .select(*set_keys, "rank", "spare", "segment", "units", F.inline(probes))
        .filter("unit <= units")
        .repartition(*set_keys)
        .groupBy(*set_keys, "rank", "spare", "segment", "unit")
        .agg(
            F.sum("cost").alias("cost"),
            F.collect_list(nonempty_target).alias("targets"),
        )
    )
    # Use the cumulative cost so that a segment's second unit is never selected without its first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy(*set_keys, "segment").orderBy("unit")
    )
    cost_window = Window.partitionBy(*set_keys).orderBy(
        F.desc("price"), F.desc("unit"), "segment"
    )
    with_costs = units.withColumn("price", cumulative_cost).filter("price > 0")
    ranked = with_costs.withColumn("place", F.row_number().over(cost_window))
    return ranked.filter("place > spare").select("node", "rank", F.inline("targets"))


def _verify_candidates(
    blocks: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    items = members.select("node", "component", "text")
    return verify_cells(blocks, items, similarity.verify, segments.EDGE_SCHEMA)


def _assign_component_ids(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Label each row with the smallest id in its component, or else among its exact duplicates."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    per_text = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_copies"))
        .join(components, "digest", "left")
        .filter("n_copies > 1 OR component IS NOT NULL")
    )
    group_key = F.coalesce(F.col("component").cast("string"), "digest").alias("group")
    grouped = materialize(per_text.select("digest", "first", group_key))
    canonical_docs = grouped.groupBy("group").agg(
        F.min("first")["doc_id"].alias("head_id"),
        F.min("first")["digest"].alias("head_digest"),
    )
    lookup = join_stored(
        grouped.drop("first"), materialize(canonical_docs), "group"
    ).drop("group")
    rows = join_stored(profiles, materialize(lookup), "digest", "left")
    is_singleton = F.isnull("head_digest")
    is_canonical = F.expr("doc_id <=> head_id AND digest = head_digest")
    return rows.select(
        "doc_id",
        "n_shingles",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("head_id"))
        .alias("component_id"),
        (is_singleton | is_canonical).alias("kept"),
        "digest",
    )

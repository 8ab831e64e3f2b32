"""Test the shingle-based Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtone.llm import jaccard_join, words
from feedtone.llm.frames import sliced_udf
from feedtone.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from feedtone.llm.segments import PROFILE_SCHEMA, Similarity
from tests.llm.support import (
    bag,
    documents,
    components_by_node,
    keeps_clashing_columns,
    random_words,
    with_clashing_columns,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[start : start + width]) for start in starts if tokens}


def brute_force_similar_pairs(
    texts: list, width: int = 5, percent: int = 75
) -> set[tuple[int, int]]:
    shingle_sets = [shingles(text, width) for text in texts]
    return {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (n_common := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_common
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
    }


def expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = components_by_node(
        range(len(rows)), brute_force_similar_pairs([text for _, text in rows])
    )

    def get_min_doc_id(row_index: int) -> int | None:
        return min(
            {rows[member][0] for member in groups[row_index]} - {None}, default=None
        )

    return bag(
        (doc_id, len(shingles(text)), get_min_doc_id(n))
        for n, (doc_id, text) in enumerate(rows)
    )


def make_near_duplicates(rng: random.Random) -> list[str]:
    """Generate text variants on both sides of the similarity threshold and size band boundaries."""
    texts = []
    for n_words in (6, 8, 12, 19, 21, 33, 37, 60, 70, 110, 135, 250, 270):
        original = random_words(rng, n_words)
        for _ in range(9):
            variant = original[: n_words - rng.randrange(n_words // 4 + 1)]
            for _ in range(rng.randrange(n_words // 25 + 1)):
                variant[rng.randrange(len(variant))] = random_words(rng, 1)[0]
            texts.append(
                " ".join(variant + random_words(rng, rng.randrange(n_words // 6 + 1)))
            )
    shared_prefix = random_words(rng, 80)
    return texts + [
        " ".join(shared_prefix + random_words(rng, rng.randrange(8, 40)))
        for _ in range(60)
    ]


def make_edge_case_rows(rng: random.Random) -> list[tuple]:
    long_doc = random_words(rng, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, ""),
        (5, "One two"),
        (6, "one\x0bTWO\r\n"),
        (7, "one two one"),
        (8, "one two"),
        (9, "ÉTÉ"),
        (10, "été"),
        (11, "a\0 b"),
        (12, "a b"),
        (13, "a b c d e f g"),
        (14, "a b c d e f g h"),
        (15, "a b c d e f g x y"),
        (16, "same row twice"),
        (16, "same row twice"),
        (16, "same id, other text"),
        (None, "one two"),
        (None, "nameless"),
        (None, "NAMELESS"),
        (17, " ".join(long_doc)),
        (18, " ".join(long_doc[:22_600])),
        (19, " ".join(long_doc[8000:])),
        (20, "la " * 5000),
        (21, "la " * 5),
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows(rng) + list(enumerate(make_near_duplicates(rng), 100))
    actual = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).drop("kept")
    assert bag(actual.collect()) == expected_groups(rows)


def test_groups_spanning_tiles_match_brute_force_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_NODES", 16)
    texts = make_near_duplicates(random.Random(3))
    rows = list(enumerate(texts + [texts[50]] * 90))
    actual = find_near_duplicate_groups(documents(spark, rows).repartition(3)).drop(
        "kept"
    )
    assert bag(actual.collect()) == expected_groups(rows)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_NODES", 16)
    rng = random.Random(5)
    rows = make_edge_case_rows(rng) + list(
        enumerate(make_near_duplicates(rng) + ["one two"] * 90, 100)
    )
    members, pairs = find_similar_pairs(with_clashing_columns(documents(spark, rows)))

    def hash_text(text: str | None) -> str:
        return hashlib.sha256((text or "").encode()).hexdigest()[:32]

    texts = sorted({text or "" for _, text in rows}, key=hash_text)
    shingle_sets = [shingles(text) for text in texts]
    expected = []
    for a, b in brute_force_similar_pairs(texts):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        n_union = len(shingle_sets[a] | shingle_sets[b])
        expected.append(
            (
                hash_text(texts[a]),
                hash_text(texts[b]),
                n_common,
                n_union,
                n_common / n_union,
            )
        )
    assert bag(pairs.collect()) == bag(expected)
    assert bag(members.collect()) == bag(
        (n, len(shingles(text)), hash_text(text)) for n, text in rows
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 50), (2, 90)])
def test_candidate_generation_covers_all_similar_pairs(spark, width, percent):
    rng = random.Random(percent)
    texts = make_near_duplicates(rng) + [
        " ".join(random_words(rng, rng.randrange(1, 14), 12)) for _ in range(150)
    ]
    similarity = Similarity(width, percent)
    members = documents(spark, enumerate(texts)).select(
        "text",
        sliced_udf(similarity.profile, PROFILE_SCHEMA)("text").alias("profile"),
        *(F.col("doc_id").alias(name) for name in ("node", "tile", "rank")),
    )
    blocks = jaccard_join._candidate_blocks(
        members.select("*", "profile.*"), similarity
    )
    candidate_pairs = set(
        map(tuple, blocks.select("left_tile", "right_tile").distinct().collect())
    )
    assert brute_force_similar_pairs(texts, width, percent) <= candidate_pairs
    shingle_sets = [shingles(text, width) for text in texts]
    assert (
        all(shingle_sets[a] & shingle_sets[b] for a, b in candidate_pairs)
        or percent == 50
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and keeps_clashing_columns(
        actual := deduplicated.collect()
    )
    assert bag(row[:2] for row in actual) == bag(
        [(2, "A  b"), (4, None), (5, ""), (None, "c")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_empty_input_returns_no_pairs(spark):
    assert all(table.isEmpty() for table in find_similar_pairs(documents(spark, [])))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("abAÉé\0 \n", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes, counts = words.hash_words(
        pa.array(texts, pa.string()), words.NOT_WHITE_SPACE
    )
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    tokens = [token for text_tokens in tokenized_texts for token in text_tokens]
    assert counts.tolist() == list(map(len, tokenized_texts))
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(np.unique(hashes))
    shingle_counts = (
        Similarity().profile(pa.array(texts, pa.string())).field("n_shingles")
    )
    assert shingle_counts.to_pylist() == [len(shingles(text)) for text in texts]

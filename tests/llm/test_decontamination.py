"""Test the positional index and benchmark decontamination against brute-force n-gram matching."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from feedtone.llm import inverted_index
from feedtone.llm.decontamination import measure_contamination, drop_contaminated
from feedtone.llm.inverted_index import WORD, PositionalIndex, term_of, tokenize
from feedtone.sources.tables import create_local_table
from tests.llm.support import (
    bag,
    documents,
    keeps_clashing_columns,
    random_words,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        for start in range(max(len(tokens := words(text)) - 9, 1)):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    rows = []
    for doc_id, text in docs:
        tokens = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in {len(ngram) for ngram in ngram_index} - {0}:
            for start in range(len(tokens) - width + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return bag(rows)


def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    long_item = random_words(rng, 25, 40)
    short_item = random_words(rng, 10, 40)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:])),
        (2, " ".join(short_item)),
        (2, " ".join(short_item)),
        (3, "Été, 42!"),
        (4, "solo"),
        (5, None),
        (6, "?!"),
        (None, "no name"),
        (7, "la " * 12),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, "-- " + ", ".join(long_item).upper()),
        (4, " ".join(long_item[:9])),
        (5, " ".join(long_item[:11] + ["x"] + long_item[11:])),
        (6, "Été_42 été 42 ÉTÉ 42 ÉTé 42"),
        (7, "solo SOLO solos"),
        (7, "solo SOLO solos"),
        (7, "the same id"),
        (None, "no name at all"),
        (None, "clean"),
        (8, "la " * 9),
        (9, "la " * 300),
        (11, " ".join(random_words(rng, 40_000, 40) + short_item)),
        (12, " ".join(reversed(short_item))),
    ]
    return (
        docs + [(n, " ".join(random_words(rng, 60, 40))) for n in range(20, 50)],
        items,
    )


def run_contamination_check(
    spark, docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    tables = documents(spark, docs), create_local_table(spark, items, ITEMS_SCHEMA)
    return bag(
        measure_contamination(*map(with_clashing_columns, tables))
        .drop("doc_key")
        .collect()
    )


def test_contamination_matches_brute_force(spark):
    assert run_contamination_check(spark, *corpus()) == expected(*corpus())


def test_contamination_matches_brute_force_without_broadcast(spark, as_if_large):
    assert run_contamination_check(spark, *corpus()) == expected(*corpus())


def test_tokenize_splits_on_all_separators_without_slow_character_ranges(spark):
    assert "-" not in WORD
    text = "".join(
        f"a{chr(codepoint)}Z "
        for codepoint in [*range(0x300), 0x2028, 0xFFFF, 0x1F600, 0x10FFFF]
    )
    terms = F.transform(tokenize(F.col("text")), term_of)
    assert documents(spark, [(1, text)]).select(terms).first()[0] == words(text)


def test_term_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        inverted_index, "_term_hash", lambda: F.length("term").alias("term_hash")
    )
    docs = [(1, "the old cat"), (2, "the old dog"), (3, "cat old the")]
    items = [(1, "the old cat"), (2, "the old fox"), (3, "owl"), (4, "dog")]
    assert run_contamination_check(spark, docs, items) == [
        (1, 3, 3, [1]),
        (2, 3, 1, [4]),
        (3, 3, 0, []),
    ]


def test_empty_input_returns_no_matches(spark):
    assert run_contamination_check(spark, [], [(1, "a b")]) == []
    assert run_contamination_check(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_drops_only_contaminated_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a leak"), (1, "clean"), (None, None)])
    )
    clean_docs = drop_contaminated(
        docs, create_local_table(spark, [(1, "A LEAK")], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns and keeps_clashing_columns(
        actual := clean_docs.collect()
    )
    assert bag(row[:2] for row in actual) == bag([(1, "clean"), (None, None)])


def test_saved_index_supports_proximity_search(spark, tmp_path):
    texts = [
        "the rare old cat",
        "the rare very old cat",
        "the rare x y old cat",
        "the old cat",
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    phrases = create_local_table(
        spark, [(1, texts[0].split())], "phrase long, terms array<string>"
    )
    matches = index.search(phrases, slack=1).join(index.documents, "doc_key")
    assert bag(matches.select("doc_id", "positions", "exact").collect()) == [
        (0, [0, 1, 2, 3], True),
        (1, [0, 1, 3, 4], False),
    ]

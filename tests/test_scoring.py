"""Test text cleaning, stop word removal, scoring and keyword matching against a Python reference."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtone.functions.text import (
    split_into_runs,
    distinct_tags,
    extract_hashtags,
    tokens,
    utf16_length,
)
from feedtone.operators import joins, scoring, tracking, word_lists
from feedtone.operators.word_lists import StopList, WordList, WordLists
from feedtone.sources.tables import create_local_table
from tests.awkward_data import KEYWORDS, NEGATIVE, POSITIVE, STOP, TABLES, TEXTS

SCORE_COLUMNS = ["n_tokens", "pos_hits", "neg_hits", "ratio_pos", "ratio_neg", "label"]

_TEXT_FRAGMENTS = [
    *STOP,
    *POSITIVE,
    *NEGATIVE,
    *" " * 30,
    *"\t\n\x0b\x1f\xa0#'-1",
    "axe",
    "bed",
    "K",
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=8).map(
    "".join
) | st.text(max_size=10)


def compute_expected_scores(
    raw_text: str, stop=STOP, positive=POSITIVE, negative=NEGATIVE
) -> tuple:
    """Return the expected filtered text, followed by the values of ``SCORE_COLUMNS``."""

    def remove_stop_word(match: re.Match) -> str:
        candidates = (entry for entry in stop if len(entry) == len(match[0]))
        is_stop_word = any(
            all(a in (b, ".") for a, b in zip(entry, match[0])) for entry in candidates
        )
        return "" if is_stop_word else match[0]

    text = re.sub(
        "[a-z]+",
        remove_stop_word,
        re.sub(r"[^a-zA-Z\t-\r ]", "", raw_text).strip().lower(),
    )
    words = text.split(" ")
    while text and words and not words[-1]:
        words.pop()
    pos_hits, neg_hits = (
        sum(word in lexicon for word in words) for lexicon in (positive, negative)
    )
    if not words:
        return text, 0, 0, 0, None, None, "negative"
    label = "positive" if pos_hits >= neg_hits else "negative"
    return (
        text,
        len(words),
        pos_hits,
        neg_hits,
        pos_hits / len(words),
        neg_hits / len(words),
        label,
    )


def create_texts_df(spark, texts):
    return create_local_table(spark, enumerate(texts), "no int, text string")


def collect_ordered_rows(df, *columns) -> list[tuple]:
    return [tuple(row[1:]) for row in sorted(df.select("no", *columns).collect())]


def create_word_lists(spark, stop, positive, negative) -> WordLists:
    tables = (
        create_local_table(spark, zip(words), "word string")
        for words in (stop, positive, negative)
    )
    return WordLists.from_tables(*tables)


def assert_scores_match_reference(spark, texts, lists, *entries) -> None:
    df = create_texts_df(spark, texts)
    expected = [compute_expected_scores(text, *entries) for text in texts]
    assert (
        collect_ordered_rows(
            scoring.filter_and_score(df, lists), "filtered_text", *SCORE_COLUMNS
        )
        == expected
    )
    assert collect_ordered_rows(scoring.score(df, lists), *SCORE_COLUMNS) == [
        row[1:] for row in expected
    ]


def test_cleaning_and_raw_length(spark):
    cases = {
        "  I LOVE\tthis café!! \U0001f600 co cow inch\n": (
            "i love\tthis caf  co cow inch",
            36,
        ),
        "don't see http://a.example/1": ("dont see httpaexample", 28),
        "\x0b\x1f a\xa0b c \x0c": ("abc", 10),
        "Kİ": ("", 2),
        "": ("", 0),
        None: (None, None),
    }
    actual = collect_ordered_rows(
        create_texts_df(spark, cases), split_into_runs("text"), utf16_length("text")
    )
    assert actual == list(cases.values())


def test_only_trailing_empty_tokens_are_dropped(spark):
    cases = {
        "": [""],
        " a": ["", "a"],
        "a  b  ": ["a", "", "b"],
        "   ": [],
        "a\tb ": ["a\tb"],
    }
    assert collect_ordered_rows(create_texts_df(spark, cases), tokens("text")) == list(
        zip(cases.values())
    )


def test_extracts_and_deduplicates_hashtags(spark):
    df = create_texts_df(spark, ["#b x #A #b #café in#side ##a_1 #"])
    hashtags = extract_hashtags("text")
    assert collect_ordered_rows(df, hashtags, distinct_tags(hashtags)) == [
        (["b", "A", "b", "caf", "side", "a_1"], ["b", "a", "caf", "side", "a_1"])
    ]


def test_scores_match_hand_computed_values(spark, lists):
    cases = {
        "not good the": (" good ", 2, 0.5, "positive"),
        "#bad odd": ("bad odd", 2, 0.5, "negative"),
        "good\nday": ("good\nday", 1, 0.0, "positive"),
        "co-op cow inch": ("coop  ", 1, 0.0, "positive"),
        "no-one": ("noone", 1, 0.0, "positive"),
        "the": ("", 1, 0.0, "positive"),
        "the the": (" ", 0, None, "negative"),
        None: (None, None, None, None),
    }
    scored_df = scoring.filter_and_score(create_texts_df(spark, cases), lists)
    actual = collect_ordered_rows(
        scored_df, "filtered_text", "n_tokens", "ratio_pos", "label"
    )
    assert actual == list(cases.values())


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=60, max_size=60))
def test_scores_match_reference_for_arbitrary_text(spark, lists, texts):
    assert_scores_match_reference(spark, texts, lists)
    cleaned_text = split_into_runs("text")
    assert (
        create_texts_df(spark, texts)
        .filter(split_into_runs(cleaned_text) != cleaned_text)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "entries",
    [
        ([], [], []),
        (STOP, ["", "good"], ["good\nday", "\t", "bad\n"]),
        (["...", "."], ["the"], []),
    ],
    ids=["empty lists", "entries that are no words", "only dots"],
)
def test_scores_match_reference_for_edge_case_word_lists(spark, entries):
    assert_scores_match_reference(
        spark, TEXTS[1:], create_word_lists(spark, *entries), *entries
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_scores_match_reference_when_lists_exceed_inline_limit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(word_lists, "INLINE_LINES", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lists = create_word_lists(spark, STOP, POSITIVE, NEGATIVE)
    assert (
        lists.stop.plain.entries
        is lists.positive.entries
        is lists.negative.entries
        is None
    )
    scored_df = scoring.score(create_texts_df(spark, TEXTS), lists)
    expected = [(None,) * 6, *(compute_expected_scores(text)[1:] for text in TEXTS[1:])]
    assert collect_ordered_rows(scored_df, *SCORE_COLUMNS) == expected


def test_word_list_with_oversized_entry_is_not_inlined(spark):
    words = WordList.from_words(spark, ["a", "b.", "; see the notes. " * 100])
    assert words.entries is None
    filtered_df = scoring.remove_stop_words(
        create_texts_df(spark, ["a by c"]), StopList(words)
    )
    assert collect_ordered_rows(filtered_df, "filtered_text", "n_removed") == [
        ("  c", 2)
    ]


def test_removes_stop_words_matching_long_wildcard_entry(spark):
    stop_list = StopList(WordList.from_words(spark, ["a", "b.", "c" * 299 + "."]))
    df = create_texts_df(spark, [f"a by {'c' * 299}x {'c' * 299} bye"])
    filtered_df = scoring.remove_stop_words(df, stop_list)
    assert collect_ordered_rows(filtered_df, "filtered_text", "n_removed") == [
        (f"   {'c' * 299} bye", 3)
    ]


@pytest.mark.parametrize("inline_keywords", [tracking.INLINE_KEYWORDS, 0])
def test_keyword_matches_when_post_contains_all_terms(
    spark, monkeypatch, inline_keywords
):
    def extract_terms(*texts) -> set[str]:
        return {
            term.lower()
            for text in texts
            for term in re.findall(r"(?a)\w+", text or "")
        }

    monkeypatch.setattr(tracking, "INLINE_KEYWORDS", inline_keywords)
    posts = [(i, *post[5:]) for i, post in enumerate(TABLES["feed_posts"])]
    df = create_local_table(spark, posts, "no int, text string, hashtags array<string>")
    matched_df = tracking.with_keywords(df, WordList.from_words(spark, KEYWORDS))
    assert collect_ordered_rows(matched_df, F.sort_array("keywords")) == [
        (
            sorted(
                {
                    keyword
                    for keyword in KEYWORDS
                    if set()
                    < extract_terms(keyword)
                    <= extract_terms(text, *tags or [])
                }
            ),
        )
        for _, text, tags in posts
    ]


@pytest.mark.parametrize("keywords", [[], ["", "#"]])
def test_keyword_filter_without_terms_returns_no_rows(spark, keywords):
    df = create_local_table(
        spark, [("# a", ["b"])], "text string, hashtags array<string>"
    )
    assert tracking.filter_by_keywords(
        df, WordList.from_words(spark, keywords)
    ).isEmpty()

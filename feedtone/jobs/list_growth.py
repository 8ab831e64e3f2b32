"""Lexicon expansion based on co-occurrence with existing entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.functions.measures import NEGATIVE, POSITIVE, label_of, sums
from feedtone.functions.text import is_word
from feedtone.operators.scoring import score, score_tokens, drop_null_text
from feedtone.operators.word_lists import WordList, WordLists
from feedtone.reports.lexicon import lexicon_lines
from feedtone.sources.word_files import write_word_file
from feedtone.storage.scratch import materialize

_SIDES = (POSITIVE, NEGATIVE)


def expand_lexicons(
    posts: DataFrame,
    word_lists: WordLists,
    passes: int = 3,
    min_posts: int = 5,
    min_percent: int = 90,
) -> DataFrame:
    """Return new lexicon entries, each with its pass (``round_no``) and supporting post counts.

    A post takes the polarity of the lexicon that matches more of its tokens; ties are neutral. A
    new word is added if it occurs in at least ``min_posts`` non-neutral posts and at least
    ``min_percent`` of them share a polarity. It then contributes to post polarity in later passes.

    Texts are fully scored once. Later passes match only the added words, and incrementally update
    the votes of posts whose polarity has changed.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    margin = (F.col("pos_hits") - F.col("neg_hits")).alias("margin")
    scored = materialize(
        score(drop_null_text(posts), word_lists).select("cleaned_text", margin)
    )
    tokenized = scored.select(F.split("cleaned_text", " ").alias("tokens"), "margin")

    votes = _vote_deltas(tokenized, F.lit(0), F.col("margin"))
    entries_by_pass = []
    known_words = lexicon_lines(word_lists).select("word")
    for pass_no in range(1, passes + 1):
        vote_totals = materialize(votes.groupBy("word").agg(*sums(*_SIDES)))
        candidates = _select_polar_words(vote_totals, min_posts, min_percent).join(
            known_words, "word", "anti"
        )
        new_entries = word_lists.stop.drop_from(candidates).select(
            "word", "side", F.lit(pass_no).alias("round_no"), "n_posts", "n_agreeing"
        )
        entries_by_pass.append(new_entries := materialize(new_entries))
        if pass_no == passes:
            break
        new_lexicons = WordList.load(
            *(new_entries.filter(F.col("side") == polarity) for polarity in _SIDES)
        )
        tokenized = score_tokens(
            tokenized, WordLists(word_lists.stop, *new_lexicons)
        ).select(
            "tokens",
            F.col("margin").alias("before"),
            (F.col("margin") + margin).alias("margin"),
        )
        votes = vote_totals.union(
            _vote_deltas(tokenized, F.col("before"), F.col("margin"))
        )
        known_words = known_words.union(new_entries.select("word"))
    return reduce(DataFrame.union, entries_by_pass)


def write_expanded_lexicons(
    word_lists: WordLists, new_entries: DataFrame, output_path: str
) -> None:
    """Write the existing and new entries as ``positive_words`` and ``negative_words``."""
    entries = lexicon_lines(word_lists).union(new_entries.select("side", "word"))
    for polarity in _SIDES:
        write_word_file(
            entries.filter(F.col("side") == polarity), f"{output_path}/{polarity}_words"
        )


def _vote_deltas(
    tokenized: DataFrame, old_margin: Column, new_margin: Column
) -> DataFrame:
    """Return positive and negative vote deltas per distinct word of posts that changed polarity."""
    words = F.when(
        F.signum(old_margin) != F.signum(new_margin), F.array_distinct("tokens")
    )
    return tokenized.select(
        F.explode(words).alias("word"),
        ((new_margin > 0).cast("bigint") - (old_margin > 0).cast("bigint")).alias(
            POSITIVE
        ),
        ((new_margin < 0).cast("bigint") - (old_margin < 0).cast("bigint")).alias(
            NEGATIVE
        ),
    )


def _select_polar_words(
    vote_totals: DataFrame, min_posts: int, min_percent: int
) -> DataFrame:
    n_posts = F.col(POSITIVE) + F.col(NEGATIVE)
    n_agreeing = F.greatest(*_SIDES)
    meets_thresholds = (n_posts >= min_posts) & (
        n_agreeing * 100 >= n_posts * min_percent
    )
    return vote_totals.filter(meets_thresholds & is_word("word")).select(
        "word",
        label_of(n_agreeing == F.col(POSITIVE)).alias("side"),
        n_posts.alias("n_posts"),
        n_agreeing.alias("n_agreeing"),
    )

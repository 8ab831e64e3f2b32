"""Match posts against the feed's tracked keywords.

A post matches a keyword if the keyword has at least one term and all of its terms appear in the
post's text or hashtags, in any order. Matching ignores case and punctuation such as a leading
``#``, and only whole terms match.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.functions.arrays import let
from feedtone.functions.text import TERM_PATTERN, terms, extract_matching_terms
from feedtone.operators.filters import filter_without_pushdown
from feedtone.operators.joins import join_stored, with_matches
from feedtone.operators.word_lists import WordList

# Maximum number of keywords to match with an inline expression; larger lists are joined by term.
INLINE_KEYWORDS = 500


def with_keywords(posts: DataFrame, keywords: WordList) -> DataFrame:
    """Add ``keywords``: the distinct keywords each post matches, in their original form."""
    if keywords.entries is not None and len(keywords.entries) <= INLINE_KEYWORDS:
        return posts.withColumn("keywords", _match_in_row(keywords.entries))
    return with_matches(
        posts, "keywords", lambda indexed_df: _match_by_join(indexed_df, keywords)
    )


def filter_by_keywords(posts: DataFrame, keywords: WordList) -> DataFrame:
    """Apply ``with_keywords`` and keep the posts that match at least one keyword."""
    return filter_without_pushdown(
        with_keywords(posts, keywords), F.array_size("keywords") > 0
    )


def explode_keywords(tracked_posts: DataFrame) -> DataFrame:
    """Return one row per tracked post and matched ``keyword``."""
    return tracked_posts.withColumn("keyword", F.explode("keywords"))


def fill_missing_keywords(counts: DataFrame, keywords: WordList) -> DataFrame:
    """Add zero-filled rows for keywords missing from the per-``keyword`` counts."""
    return (
        keywords.lines.toDF("keyword")
        .distinct()
        .join(counts, "keyword", "left")
        .fillna(0)
    )


def post_terms() -> Column:
    """Return the distinct terms in a post's text and hashtags."""
    return F.array_distinct(terms(_text_and_tags()))


def _text_and_tags() -> Column:
    return F.concat_ws(" ", "text", "hashtags")


def _match_in_row(keywords: frozenset[str]) -> Column:
    """Match keywords inline, checking only those whose first term appears in the post."""
    by_first_term: dict[str, list[dict]] = {}
    for keyword in sorted(keywords):
        if keyword_terms := [
            term.lower() for term in re.findall(TERM_PATTERN, keyword)
        ]:
            for term in keyword_terms:
                by_first_term.setdefault(term, [])
            by_first_term[keyword_terms[0]].append(
                {"keyword": keyword, "terms": keyword_terms}
            )
    index = F.from_json(
        F.lit(json.dumps(by_first_term)),
        "map<string, array<struct<keyword: string, terms: array<string>>>>",
    )

    def match_keywords(found_terms: Column) -> Column:
        def has_all_terms(entry: Column) -> Column:
            return F.forall(
                entry["terms"], lambda term: F.array_contains(found_terms, term)
            )

        candidates = F.flatten(F.transform(found_terms, lambda term: index[term]))
        return F.filter(candidates, has_all_terms)["keyword"]

    return let(
        F.array_distinct(extract_matching_terms(_text_and_tags(), by_first_term)),
        match_keywords,
    )


def _match_by_join(indexed_df: DataFrame, keywords: WordList) -> DataFrame:
    keyword_terms = F.array_distinct(terms("word"))
    keyword_terms_df = keywords.lines.distinct().select(
        F.col("word").alias("match"),
        F.array_size(keyword_terms).alias("n_terms"),
        F.explode(keyword_terms).alias("term"),
    )
    post_terms_df = indexed_df.select("_row", F.explode(post_terms()).alias("term"))
    match_counts = (
        join_stored(post_terms_df, keyword_terms_df, "term")
        .groupBy("_row", "match", "n_terms")
        .count()
    )
    return match_counts.filter(F.col("count") == F.col("n_terms"))

"""Lexicon-based sentiment scoring: clean text, remove stop words, count hits, assign a label.

A text is ``positive`` if it has tokens and at least as many positive as negative hits, and
``negative`` otherwise. As a result, a text with no hits is positive, while a text reduced to only
spaces is negative.

Scoring adds the following columns, all of which are null when the text is null:

- ``n_tokens``: the token count after stop word removal;
- ``pos_words``, ``neg_words``: the tokens found in each lexicon, in order;
- ``pos_hits``, ``neg_hits``: the number of matching tokens;
- ``ratio_pos``, ``ratio_neg``: hits divided by the token count, null if there are no tokens;
- ``label``.

With inlined word lists every step is a plain projection: it needs no shuffle, also works on
streaming DataFrames, and lets Spark prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.functions.measures import label_of
from feedtone.functions.text import (
    split_into_runs,
    has_breaks,
    runs,
    tokens,
    utf16_length,
)
from feedtone.operators.word_lists import StopList, WordLists, build_in_predicate


def drop_null_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows whose text is null."""
    return df.filter(F.col(column).isNotNull())


def remove_stop_words(
    df: DataFrame, stop_list: StopList, column: str = "text"
) -> DataFrame:
    """Add ``cleaned_text``, ``filtered_text``, the filtered ``tokens``, and ``n_removed``.

    Whitespace around a removed word is preserved, so the word becomes an empty token.
    """
    df = df.withColumn("cleaned_text", split_into_runs(column))
    # Split the text, then rejoin it after filtering. Most texts are delimited only by spaces,
    # and splitting on a space is much faster than using a regex.
    df = df.withColumn("_glue", F.when(has_breaks("cleaned_text"), "").otherwise(" "))
    parts = F.when(F.col("_glue") == "", runs("cleaned_text"))
    df = df.withColumn("_parts", parts.otherwise(F.split("cleaned_text", " ")))

    df, is_stop = stop_list.prepare_test(df, "_parts")
    df = df.withColumn(
        "_kept", F.expr(f"transform(_parts, word -> if({is_stop}, '', word))")
    )
    n_before, n_after = (
        F.array_size(F.array_remove(name, "")) for name in ("_parts", "_kept")
    )
    df = df.withColumns(
        {
            "filtered_text": F.expr("array_join(_kept, _glue)"),
            "n_removed": n_before - n_after,
        }
    )
    df = df.drop("_glue", "_parts", "_kept", "_listed")
    return df.withColumn("tokens", tokens("filtered_text"))


def score_tokens(df: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add score columns for the ``tokens`` array without removing stop words."""
    df = word_lists.positive.pick(df, "tokens", "pos_words")
    df = word_lists.negative.pick(df, "tokens", "neg_words")
    return _with_ratios_and_label(
        df.withColumn("n_tokens", F.array_size("tokens")), F.col("n_tokens") > 0
    )


def filter_and_score(
    df: DataFrame, word_lists: WordLists, column: str = "text"
) -> DataFrame:
    """Apply ``remove_stop_words``, then add the score columns."""
    return score_tokens(remove_stop_words(df, word_lists.stop, column), word_lists)


def score(df: DataFrame, word_lists: WordLists, column: str = "text") -> DataFrame:
    """Add ``cleaned_text`` and the score columns, avoiding the cost of building the filtered text.

    Removing stop words once from the lexicons gives the same hits as removing them from every
    text, and only trailing stop words reduce the token count.
    """
    if not word_lists.are_inlined_words:
        return filter_and_score(df, word_lists, column).drop(
            "filtered_text", "tokens", "n_removed"
        )

    df = df.withColumn("cleaned_text", split_into_runs(column))
    df = df.withColumn("_parts", F.split("cleaned_text", " "))
    df, is_stop = word_lists.stop.prepare_test(df, "_parts")
    hit_cols = {
        name: F.expr(
            f"filter(_parts, word -> {build_in_predicate(word_lists.stop.survivors(lexicon.tokens))})"
        )
        for name, lexicon in (
            ("pos_words", word_lists.positive),
            ("neg_words", word_lists.negative),
        )
    }
    # Count tokens up to the last part that is neither empty nor a stop word. A text with no
    # spaces always counts as one token, even if it ends up empty.
    can_be_last = f"array_size(_parts) = 1 OR (word != '' AND NOT {is_stop})"
    n_tokens = f"aggregate(reverse(_parts), 0, (n, word) -> if(n > 0 OR {can_be_last}, n + 1, 0))"
    df = df.withColumns({**hit_cols, "n_tokens": F.expr(n_tokens)})
    return _with_ratios_and_label(
        df, F.expr(f"exists(_parts, word -> {can_be_last})")
    ).drop("_parts")


def score_records(records: DataFrame, word_lists: WordLists) -> DataFrame:
    """Apply ``score`` to topic records with a non-null value."""
    return score(drop_null_text(records, "record_value"), word_lists, "record_value")


def score_records_as_posts(records: DataFrame, word_lists: WordLists) -> DataFrame:
    """Like ``score_records``, with the value length as ``id`` and the filtered text as ``text``."""
    scored = filter_and_score(
        drop_null_text(records, "record_value"), word_lists, "record_value"
    )
    return scored.withColumns(
        {"id": utf16_length("record_value"), "text": F.col("filtered_text")}
    )


def _with_ratios_and_label(df: DataFrame, has_tokens: Column) -> DataFrame:
    pos_hits = F.array_size("pos_words")
    neg_hits = F.array_size("neg_words")
    return df.withColumns(
        {
            "pos_hits": pos_hits,
            "neg_hits": neg_hits,
            "ratio_pos": F.try_divide(pos_hits, "n_tokens"),
            "ratio_neg": F.try_divide(neg_hits, "n_tokens"),
            "label": label_of((pos_hits >= neg_hits) & has_tokens),
        }
    )

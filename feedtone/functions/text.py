"""Cleaning and tokenization of post text."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_
from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII codes 9 to 13. Cleaning preserves them but, unlike spaces, they do not delimit tokens.
BREAKS = "\t\n\x0b\f\r"
WHITE_SPACE = " " + BREAKS
TERM_CHARS = f"{ascii_letters}{digits}_"

# Character classes list every character explicitly: Java compiles those into a single bit table,
# whereas a class with several ranges measured up to five times slower with all cores busy.
LETTERS_PATTERN = f"[{ascii_letters}]+"
TERM_PATTERN = f"[{TERM_CHARS}]+"
_DROPPED_PATTERN = f"[^{ascii_letters}{WHITE_SPACE}]+"
_RUN_PATTERN = f"[{ascii_lowercase}]+|[{WHITE_SPACE}]+"


def split_into_runs(text: Column | str) -> Column:
    """Keep only ASCII letters and whitespace, then trim and lowercase.

    Removed characters are not replaced, so ``don't`` becomes ``dont`` and a URL becomes one word.
    """
    return F.lower(
        F.btrim(F.regexp_replace(text, _DROPPED_PATTERN, ""), F.lit(WHITE_SPACE))
    )


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units (an emoji counts as two), used as a raw text's id."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1).cast("bigint")


def runs(cleaned_text: Column | str) -> Column:
    """Split cleaned text into alternating runs of letters and whitespace."""
    return F.regexp_extract_all(cleaned_text, F.lit(_RUN_PATTERN), 0)


def has_breaks(text: Column | str) -> Column:
    """Return whether the text contains whitespace other than spaces."""
    return reduce(or_, (F.contains(text, F.lit(char)) for char in BREAKS))


def tokens(text: Column | str) -> Column:
    """Split on each space, keeping leading and inner empty tokens but not trailing ones.

    An empty string yields one empty token; a string of only spaces yields none.
    """
    only_spaces = (F.octet_length(text) > 0) & (F.rtrim(text) == "")
    return F.when(only_spaces, F.array()).otherwise(F.split(F.rtrim(text), " "))


def is_word(token: Column | str) -> Column:
    """Return whether the token is non-empty and contains only the letters a-z."""
    return F.rlike(token, F.lit(r"\A[a-z]+\z"))


def terms(text: Column | str) -> Column:
    """Extract the maximal runs of ASCII letters, digits and underscores, lowercased.

    Extraction runs first because lowercasing maps some non-ASCII characters to ASCII letters.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.lower)


def extract_matching_terms(text: Column, vocabulary: Collection[str]) -> Column:
    """Extract the text's ``terms`` that are in ``vocabulary``, twice as fast as filtering them all.

    The regex skips terms whose prefix cannot match any vocabulary entry.
    """
    prefix_chars = ("".join(sorted(set(chars))) for chars in zip(*vocabulary))
    prefix_pattern = "".join(f"[{chars}{chars.upper()}]" for chars in prefix_chars)
    pattern = f"[^{TERM_CHARS}]({prefix_pattern}[{TERM_CHARS}]*)"
    candidates = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern), 1)
    return F.filter(
        F.transform(candidates, F.lower), lambda term: term.isin(sorted(vocabulary))
    )


def extract_hashtags(text: Column | str) -> Column:
    """Extract the terms that follow a ``#`` anywhere in the text, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(f"#({TERM_PATTERN})"), 1)


def distinct_tags(hashtags: Column | str) -> Column:
    """Lowercase and deduplicate a post's hashtags, dropping nulls."""
    return F.array_distinct(F.transform(F.array_compact(hashtags), F.lower))

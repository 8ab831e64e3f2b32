"""Word lists and their membership predicates.

Lists of up to ``INLINE_LINES`` lines, none longer than ``INLINE_LINE_BYTES``, are inlined into the
query plan as hash sets, so lookups need no shuffle. Larger lists are joined as tables. Both
strategies give the same results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.text import BREAKS, is_word
from feedtone.operators.joins import join_stored, with_matches
from feedtone.sources.tables import create_local_table
from feedtone.sources.word_files import read_word_file
from feedtone.storage.scratch import materialize

INLINE_LINES = 100_000
INLINE_LINE_BYTES = 256

_WORD = re.compile("[a-z]+")
_TOKEN = re.compile(f"[a-z{BREAKS}]*")
_DOTTED = re.compile("[a-z]*[.][a-z.]*")


def build_in_predicate(tokens: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate on ``word``. The tokens must not require escaping.

    A SQL string reaches the JVM in one call; ``Column.isin`` would make one call per token.
    """
    literals = ", ".join(f"'{token}'" for token in sorted(tokens))
    return f"word IN ({literals})" if literals else "false"


@dataclass(frozen=True)
class WordList:
    """A word list's raw ``lines`` and distinct ``entries`` (``None`` if too large to inline)."""

    lines: DataFrame
    entries: frozenset[str] | None

    @staticmethod
    def load(*tables: DataFrame) -> list[WordList]:
        """Load a list from each table's ``word`` column, all in one bounded Spark job."""
        word_dfs = [table.select("word") for table in tables]
        inlinable_word = F.when(
            F.octet_length("word") <= INLINE_LINE_BYTES, F.col("word")
        )
        tagged_dfs = (
            table.select(inlinable_word, F.lit(i)) for i, table in enumerate(word_dfs)
        )
        collected = (
            reduce(DataFrame.union, tagged_dfs).coalesce(1).take(INLINE_LINES + 1)
        )
        if len(collected) > INLINE_LINES or any(word is None for word, _ in collected):
            if len(word_dfs) == 1:
                return [WordList(word_dfs[0], None)]
            return [WordList.of(table) for table in word_dfs]
        return [
            WordList(
                table,
                frozenset(word for word, list_index in collected if list_index == i),
            )
            for i, table in enumerate(word_dfs)
        ]

    @staticmethod
    def of(table: DataFrame, column: str = "word") -> WordList:
        """Create a word list from one column of a table."""
        return WordList.load(table.select(F.col(column).alias("word")))[0]

    @staticmethod
    def from_words(spark: SparkSession, words: Iterable[str]) -> WordList:
        """Create a word list from a few strings, such as command-line arguments."""
        return WordList.of(
            create_local_table(spark, ((word,) for word in words), "word string")
        )

    @cached_property
    def tokens(self) -> frozenset[str]:
        """The entries of an inlined list that can match a token in cleaned text."""
        return frozenset(filter(_TOKEN.fullmatch, self.entries))

    def only_words(self) -> WordList:
        """Return a word list of the entries that contain only the letters a-z."""
        words = (
            None
            if self.entries is None
            else frozenset(filter(_WORD.fullmatch, self.entries))
        )
        return WordList(self.lines.filter(is_word("word")), words)

    def prepare_test(
        self, rows: DataFrame, tokens: Column | str
    ) -> tuple[DataFrame, str]:
        """Return the rows and a SQL membership predicate for ``word``, an element of ``tokens``.

        A list that is not inlined adds a ``_listed`` column; drop it after applying the predicate.
        """
        if self.entries is not None:
            return rows, build_in_predicate(self.tokens)

        def find_matches(indexed_df: DataFrame) -> DataFrame:
            tokens_df = indexed_df.select(
                "_row", F.explode(F.array_distinct(tokens)).alias("match")
            )
            return join_stored(tokens_df, self.lines.toDF("match"), "match", "semi")

        return (
            with_matches(rows, "_listed", find_matches),
            "array_contains(_listed, word)",
        )

    def pick(self, rows: DataFrame, tokens: str, into: str) -> DataFrame:
        """Add an array column ``into`` holding the elements of ``tokens`` found in this list."""
        rows, is_member = self.prepare_test(rows, tokens)
        matched_tokens = F.expr(f"filter({tokens}, word -> {is_member})")
        return rows.withColumn(into, matched_tokens).drop("_listed")


class StopList:
    """Stop words to remove before scoring. A dot in an entry is a single-letter wildcard.

    All other characters are literal, so an entry with an uppercase letter or hyphen never matches.
    """

    def __init__(self, source: WordList):
        self.lines = source.lines
        self.plain = source.only_words()
        if source.entries is None:
            source = WordList.of(
                source.lines.filter(F.col("word").rlike(rf"\A{_DOTTED.pattern}\z"))
            )
        self._joined = source.lines if source.entries is None else None
        self._dotted = sorted(filter(_DOTTED.fullmatch, source.entries or ()))
        self._dotted_pattern = "|".join(self._dotted).replace(".", "[a-z]")

    def prepare_test(
        self, rows: DataFrame, tokens: Column | str
    ) -> tuple[DataFrame, str]:
        """Like ``WordList.prepare_test``, but the predicate checks if ``word`` is a stop word."""
        rows, is_stop = self.plain.prepare_test(rows, tokens)
        if self._joined is not None:
            rows = with_matches(
                rows, "_dotted", partial(self._join_dotted, tokens=tokens)
            )
            rows = rows.withColumn("_listed", F.concat("_listed", "_dotted")).drop(
                "_dotted"
            )
        if self._dotted:
            lengths = ", ".join(
                map(str, sorted({len(entry) for entry in self._dotted}))
            )
            pattern = rf"\A(?:{self._dotted_pattern})\z"
            is_stop += (
                f" OR (octet_length(word) IN ({lengths}) AND word RLIKE r'{pattern}')"
            )
        return rows, f"({is_stop})"

    def _join_dotted(self, indexed_df: DataFrame, tokens: Column | str) -> DataFrame:
        """Apply every wildcard mask of the same length to each word, then join to the entries."""
        tokens_df = indexed_df.select(
            "_row", F.explode(F.array_distinct(tokens)).alias("match")
        )
        masks = self._joined.select(
            F.length("word").alias("length"),
            F.regexp_replace("word", "[a-z]", "-").alias("shape"),
        )
        words = tokens_df.select("match", F.length("match").alias("length")).filter(
            is_word("match")
        )
        masked_chars = F.zip_with(
            F.split("match", ""),
            F.split("shape", ""),
            lambda char, mask_char: F.when(mask_char == ".", mask_char).otherwise(char),
        )
        candidates = join_stored(words.distinct(), masks.distinct(), "length")
        masked_words = candidates.select(
            "match", F.array_join(masked_chars, "").alias("word")
        )
        matched_words = masked_words.join(self._joined, "word", "semi").select("match")
        return join_stored(tokens_df, materialize(matched_words), "match", "semi")

    def drop_from(self, words: DataFrame) -> DataFrame:
        """Drop rows whose ``word`` is a stop word."""
        rows, is_stop = self.prepare_test(words, F.array("word"))
        return rows.filter(f"NOT {is_stop}").drop("_listed")

    def survivors(self, words: frozenset[str]) -> set[str]:
        """Return the ``words`` that are not stop words. Requires an inlined list."""
        wildcard_re = re.compile(self._dotted_pattern)
        return {
            word
            for word in words - self.plain.entries
            if not wildcard_re.fullmatch(word)
        }


@dataclass(frozen=True)
class WordLists:
    """The stop list and the positive and negative lexicons used for scoring."""

    stop: StopList
    positive: WordList
    negative: WordList

    @staticmethod
    def from_tables(
        stop: DataFrame, positive: DataFrame, negative: DataFrame
    ) -> WordLists:
        """Load the lists from three tables with a ``word`` column."""
        stop_words, *lexicons = WordList.load(stop, positive, negative)
        return WordLists(StopList(stop_words), *lexicons)

    @staticmethod
    def from_files(
        spark: SparkSession, stop: str, positive: str, negative: str
    ) -> WordLists:
        """Load the lists from three text files with one verbatim entry per line."""
        paths = (stop, positive, negative)
        return WordLists.from_tables(*(read_word_file(spark, path) for path in paths))

    @property
    def are_inlined_words(self) -> bool:
        """Whether all lists are inlined and only alphabetic tokens can match the lexicons."""
        if any(
            word_list.entries is None
            for word_list in (self.stop.plain, self.positive, self.negative)
        ):
            return False
        return all(map(_WORD.fullmatch, self.positive.tokens | self.negative.tokens))

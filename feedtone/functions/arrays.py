"""Array helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression used inside a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def word_counts(words: Column | str) -> Column:
    """Return one ``struct<word, n_hits>`` per distinct word, by sorting and run-length encoding."""

    def run_length_encode(sorted_words: Column) -> Column:
        def run_end_index(word: Column, index: Column) -> Column:
            return F.when(~word.eqNullSafe(F.get(sorted_words, index + 1)), index)

        def compute_run_lengths(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    F.get(sorted_words, end).alias("word"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))).alias(
                        "n_hits"
                    ),
                ),
            )

        return let(
            F.array_compact(F.transform(sorted_words, run_end_index)),
            compute_run_lengths,
        )

    return let(F.sort_array(words), run_length_encode)

"""Replicate rows by a count column, spreading large counts across tasks to avoid skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of copies generated from one row in a single explode.
COPIES_AT_ONCE = 4096


def split_count(rows: DataFrame, count_col: str, n_parts: Column) -> DataFrame:
    """Split each row into ``n_parts`` rows with near-equal counts that sum to the original."""
    exploded = rows.withColumn("_parts", n_parts.cast("bigint")).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    part_size = F.expr(f"({count_col} + _part) DIV _parts")
    return exploded.withColumn(count_col, part_size).drop("_part", "_parts")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Only rows with a large count are shuffled: they are first split and spread across all cores.
    """
    count = F.col(count_col)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_chunks = F.ceil(count / COPIES_AT_ONCE)
    large_rows = rows.filter(count > COPIES_AT_ONCE)
    slices = split_count(
        large_rows, count_col, F.least(n_chunks, F.lit(COPIES_AT_ONCE))
    ).repartition(parallelism)
    chunks = rows.filter(count.between(1, COPIES_AT_ONCE)).union(
        split_count(slices, count_col, n_chunks)
    )
    return chunks.withColumn(count_col, F.explode(F.sequence(F.lit(1), count))).drop(
        count_col
    )


def number_copies(rows: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Like ``repeat_rows``, but add each copy's zero-based index as ``output_col``."""
    count, start = F.col(count_col), F.col("_first")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    slice_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_AT_ONCE)))
    slices = (
        rows.filter(count > COPIES_AT_ONCE)
        .withColumn("_first", slice_starts)
        .repartition(parallelism)
    )
    unsplit = rows.filter(count.between(1, COPIES_AT_ONCE)).withColumn(
        "_first", F.lit(0)
    )
    indices = F.sequence(start, F.least(start + COPIES_AT_ONCE, count) - 1)
    return (
        unsplit.union(slices)
        .withColumn(output_col, F.explode(indices))
        .drop(count_col, "_first")
    )

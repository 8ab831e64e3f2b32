"""Skew-aware joins between a large DataFrame and a lookup table.

The lookup table is broadcast if its measured size is small enough. Otherwise a shuffle join is
used, with hot keys salted to spread their rows across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.storage.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
# Keys with at least this fraction of the rows are hot, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
SALTS = 512
_BYTES_PER_VALUE = 24


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold.

    Nested values are measured as JSON. This scans the table once, so it should be materialized.
    """
    flat_cols = [
        F.col(name) for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]
    nested_cols = [F.to_json(name) for name, dtype in lookup.dtypes if "<" in dtype]
    size_aggs = (F.sum(F.octet_length(column)) for column in flat_cols + nested_cols)
    n_rows, *col_sizes = lookup.agg(F.count("*"), *size_aggs).first()
    size_bytes = n_rows * len(lookup.columns) * _BYTES_PER_VALUE + sum(
        n or 0 for n in col_sizes
    )
    return size_bytes <= BROADCAST_BYTES


def numbers_fit_broadcast(n_values: int) -> bool:
    """Like ``fits_broadcast``, but for a numeric table with a known number of values."""
    return n_values * _BYTES_PER_VALUE <= BROADCAST_BYTES


def make_lookup_joiner(
    df: DataFrame, key: str, how: str, small: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that joins ``df`` to a lookup table on ``key``.

    ``df`` should be cheap to rescan. ``small`` is the result of ``fits_broadcast`` for the lookup
    tables.
    """
    if small:
        return lambda lookup: df.join(F.broadcast(lookup), key, how)

    is_hot = F.col(key).isin(df.stat.freqItems([key], HOT_SHARE).first()[0])
    # Rows keep their input partition across task retries, so this salt is deterministic.
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % SALTS).otherwise(0)
    )
    salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0)))

    def join(lookup: DataFrame) -> DataFrame:
        salted_lookup = lookup.withColumn("_salt", salts).hint("merge")
        return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")

    return join


def join_stored(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key`` with an inner, left, semi or anti join.

    ``df`` should be cheap to rescan.
    """
    return make_lookup_joiner(df, key, how, fits_broadcast(lookup))(lookup)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, small: bool
) -> DataFrame:
    """Like ``join_stored``, but for a lookup table of known size; ``rows`` is evaluated only once."""
    return make_lookup_joiner(rows if small else materialize(rows), key, how, small)(
        lookup
    )


def with_matches(
    rows: DataFrame, output_col: str, matcher: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``output_col``, an array of the distinct strings that ``matcher`` finds for each row.

    ``matcher`` receives the rows with a unique ``_row`` ID and returns ``_row`` and ``match``.
    """
    with_ids = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    matches = (
        matcher(with_ids).groupBy("_row").agg(F.collect_set("match").alias(output_col))
    )
    joined = with_ids.join(matches, "_row", "left").drop("_row")
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))

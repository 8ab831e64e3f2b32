"""Filters that control partition pruning and predicate pushdown."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_date_range(
    df: DataFrame, time_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows dated from ``start`` to ``end`` inclusive; None leaves that side unbounded.

    If the table is partitioned by the date of ``time_col``, in a column of the same name with the
    suffix ``_on`` instead of ``_at``, the filter uses that column to enable partition pruning.
    """
    if start and end and start > end:
        raise ValueError(f"the first day, {start}, is after the last, {end}")
    partition_col = time_col.removesuffix("_at") + "_on"
    day = F.col(partition_col if partition_col in df.columns else time_col).cast("date")
    if start:
        df = df.filter(day >= start)
    if end:
        df = df.filter(day <= end)
    return df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Like ``df.where(condition)``, but prevent predicate pushdown.

    Spark pushes filters down to the scan, inlining the expressions they reference. For text
    processing this evaluates those expressions twice, once before the rows are repartitioned.
    """
    singleton_if_true = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_if_true)).drop("_kept")

"""Compute row numbers, running sums and top-N rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.measures import sums
from feedtone.storage.scratch import checkpoint


def number_rows(
    df: DataFrame, output_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive zero-based row numbers in the existing order, without shuffling ``df``.

    ``df`` is scanned twice and must be cached or checkpointed. If ``group_by`` is given, numbering
    restarts for each group; ``df`` must be sorted by those columns, and they must have low
    cardinality. One offset per partition and group is broadcast.
    """
    with_ids = df.withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    partition_stats = with_ids.groupBy(*group_by, "_part").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy("_part")
    ) - F.col("_size")
    offsets = partition_stats.select(
        *group_by, "_part", (n_preceding - F.col("_first")).alias("_offset")
    )
    joined = with_ids.join(F.broadcast(offsets), [*group_by, "_part"])
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )


def number_in_order(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Sort globally, then apply ``number_rows``. Tied rows get consecutive numbers."""
    # Break ties by source partition so a heavily skewed sort key can span multiple tasks.
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    sorted_df = with_origin.orderBy(*group_by, *order_by, "_origin").drop("_origin")
    return number_rows(checkpoint(sorted_df), output_col, group_by)


def assign_range_blocks(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``block``.

    Blocks are roughly equal in size and numbered in sort order. Their boundaries are sampled, so
    materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())


def running_sums(
    blocks: DataFrame, group_by: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each value column's inclusive running sum ``<name>_so_far`` and ``<name>_total`` per group.

    ``blocks`` must derive from a materialized result of ``assign_range_blocks``. Each block computes
    a local running sum, offset by the totals of the preceding blocks.
    """
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = blocks.groupBy(*group_by, "block").agg(*sums(*value_cols))
    block_offsets = block_totals.select(
        *group_by,
        "block",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    block_window = Window.partitionBy(*group_by, "block").orderBy(order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return blocks.join(block_offsets, [*group_by, "block"]).withColumns(
        {
            f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in value_cols
        }
    )


def top(
    df: DataFrame, n: int, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so skewed groups add no extra cost.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)

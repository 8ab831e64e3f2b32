"""Publisher restart detection based on the sequence numbers in record keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedtone.operators.deliveries import RECORD_POSITION
from feedtone.operators.joins import join_stored
from feedtone.operators.ordering import assign_range_blocks, running_sums
from feedtone.storage.scratch import checkpoint

_ORDER_COLUMNS = ("published_at", "number")
# Number of rows on each side of a record that are used to classify it.
_NEIGHBOUR_ROWS = 8


def publisher_runs(records: DataFrame) -> DataFrame:
    """Split the topic into runs at publisher restarts and count the lost records in each run.

    A restart is a sustained drop in the key sequence: either recent keys are reused, or the key is
    below all of them and most following keys also stay low. This detects a restart even if key 0
    was lost, and tolerates up to four consecutive late records. Outlier keys above their neighbours
    are assigned to the previous run if they are closer to that run's highest key.

    The loss count is the number of missing sequence numbers up to the run's highest key, minus the
    records without a valid key up to that point. Offsets cannot reveal these losses because a
    record that never arrives is not assigned an offset. Runs are numbered from 0.
    """
    key = F.col("record_key")
    seq_no = F.when(key.rlike(r"\A[0-9]{1,18}\z"), key.try_cast("bigint")).alias(
        "number"
    )
    deduplicated = records.select(*RECORD_POSITION, "published_at", seq_no).distinct()
    blocks = checkpoint(
        assign_range_blocks(
            deduplicated.groupBy(*_ORDER_COLUMNS).count(), *_ORDER_COLUMNS
        )
    )
    keyless = blocks.filter("number IS NULL").withColumn("restarts", F.lit(0))
    flagged = _mark_restarts(blocks.filter("number IS NOT NULL")).unionByName(
        keyless, True
    )
    with_sort_key = checkpoint(flagged.withColumn("place", F.struct(*_ORDER_COLUMNS)))
    with_restart_count = running_sums(with_sort_key, [], "place", ["restarts"])
    return _summarise_runs(
        checkpoint(with_restart_count.withColumnRenamed("restarts_so_far", "run_no"))
    )


def _mark_restarts(keyed: DataFrame) -> DataFrame:
    def true_if_null(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(True))

    def majority_matches(
        values: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return 2 * F.size(F.filter(values, predicate)) > F.size(values)

    seq_no = F.col("number")
    preceding = F.col("before")
    following = F.col("after")
    prev_no = F.get(preceding, 0)
    second_prev_no = F.get(preceding, 1)
    next_no = F.get(following, 0)
    is_drop = (
        (seq_no < prev_no)
        & true_if_null(seq_no < second_prev_no)
        & true_if_null(next_no <= prev_no)
    )
    reuses_keys = F.arrays_overlap(preceding, F.array_compact(F.array(seq_no, next_no)))
    is_sustained = (seq_no < F.array_min(preceding)) & ~majority_matches(
        following, lambda x: x > prev_no
    )

    min_following = F.array_min(following)
    run_continues = (min_following > F.array_min(preceding)) & ~F.arrays_overlap(
        preceding, following
    )
    is_outlier = run_continues & majority_matches(following, lambda x: x < seq_no)
    return _with_neighbours(keyed).select(
        *keyed.columns,
        F.zeroifnull((is_drop & (reuses_keys | is_sustained)).cast("int")).alias(
            "restarts"
        ),
        F.when(is_outlier, seq_no - min_following).alias("excess"),
    )


def _with_neighbours(blocks: DataFrame) -> DataFrame:
    """Add arrays of the sequence numbers ``before`` and ``after`` each row, nearest first.

    Only rows near block boundaries go through the global sort.
    """

    def add_neighbour_arrays(df: DataFrame, window: WindowSpec) -> DataFrame:
        def build_array(shift_fn: Callable[[str, int], Column]) -> Column:
            shifted = (
                shift_fn("number", i + 1).over(window) for i in range(_NEIGHBOUR_ROWS)
            )
            return F.array_compact(F.array(*shifted))

        return df.withColumns(
            {"before": build_array(F.lag), "after": build_array(F.lead)}
        )

    block_window = Window.partitionBy("block")
    row_no = F.row_number().over(block_window.orderBy(*_ORDER_COLUMNS))
    df = blocks.withColumn(
        "depth", F.least(row_no - 1, F.count("*").over(block_window) - row_no)
    )
    depth = F.col("depth")
    interior = add_neighbour_arrays(df, block_window.orderBy(*_ORDER_COLUMNS)).filter(
        depth >= _NEIGHBOUR_ROWS
    )
    boundary = add_neighbour_arrays(
        df.filter(depth < 2 * _NEIGHBOUR_ROWS), Window.orderBy(*_ORDER_COLUMNS)
    )
    return interior.unionByName(boundary.filter(depth < _NEIGHBOUR_ROWS))


def _summarise_runs(run_records: DataFrame) -> DataFrame:
    seq_no, run_no = F.col("number"), F.col("run_no")
    inliers = run_records.filter("number IS NOT NULL AND excess IS NULL")
    run_ends = inliers.groupBy("run_no").agg(
        F.max(seq_no).alias("key"), F.max("published_at").alias("at")
    )
    prev_run_ends = run_ends.select(
        (run_no + 1).alias("run_no"), F.col("key").alias("key_before")
    )
    bounds = checkpoint(run_ends.drop("key").join(prev_run_ends, "run_no", "left"))
    with_bounds = join_stored(run_records, bounds, "run_no", "left")

    is_from_prev_run = F.abs(seq_no - F.col("key_before")) < F.col("excess")
    fills_gap = seq_no.isNull() & (F.col("published_at") <= F.col("at"))
    n_received = F.count_distinct(seq_no) + F.zeroifnull(
        F.sum(F.when(fills_gap, F.col("count")))
    )
    return with_bounds.groupBy(
        F.when(is_from_prev_run, run_no - 1).otherwise(run_no).alias("run_no")
    ).agg(
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
        F.sum("count").alias("n_records"),
        F.max(seq_no).alias("highest_key"),
        (F.max(seq_no) + 1 - n_received).alias("n_lost"),
    )

"""Earliest-deadline-first scheduling of unit-time jobs, without iterating over the slots.

Jobs are ranked by priority (``turn``) and recursively bisected. The high-priority half never waits
for the other half, and the slots it fills do not depend on its internal order: a slot is idle
exactly when none of its jobs is pending, which a running sum detects. Each half is then bisected
again over its own slots, so every pass determines one more bit of the rank assigned to each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedtone.operators.ordering import number_in_order
from feedtone.storage.scratch import materialize

# At most 2**CELL_BITS slots are sorted together. This does not affect the resulting schedule.
CELL_BITS = 15


def schedule_earliest_deadline_first(
    jobs: DataFrame, n_slots: int, *tiebreakers: str
) -> DataFrame:
    """Return the jobs scheduled in the first ``n_slots`` slots, each with its ``slot``.

    Each slot is assigned the first pending job, ordered by ``deadline`` and then by the
    ``tiebreakers`` columns. A job is pending from its ``release`` time until it is scheduled.
    """
    ranked_jobs = materialize(number_in_order(jobs, ["deadline", *tiebreakers], "turn"))
    n_bits = max(ranked_jobs.count() - 1, 0).bit_length()
    releases = ranked_jobs.select(
        "turn", F.col("release").alias("time"), F.lit(False).alias("is_slot")
    )
    slots = jobs.sparkSession.range(n_slots).select(
        F.lit(0).cast("long").alias("turn"),
        F.col("id").alias("time"),
        F.lit(True).alias("is_slot"),
    )
    for bit in reversed(range(CELL_BITS, n_bits)):
        slots = materialize(_bisect_across_cells(releases.union(slots), bit))

    events = releases.union(slots).withColumn("cell", F.shiftright("turn", CELL_BITS))
    events = events.repartition("cell")
    for bit in reversed(range(min(CELL_BITS, n_bits))):
        events = _bisect_within_cells(events, bit)
    assigned = ranked_jobs.join(
        events.filter("is_slot").select("turn", F.col("time").alias("slot")), "turn"
    )
    # Unused slots all map to the last rank, so keep only the earliest eligible slot per job.
    return (
        assigned.filter("slot >= release")
        .groupBy(jobs.columns)
        .agg(F.min("slot").alias("slot"))
    )


def _bisect_within_cells(events: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in ``turn`` for slots left idle by the high-priority half of their group."""
    time_window = Window.partitionBy("cell", "group").orderBy("time", "is_slot")
    levels = events.select("*", _group_id(bit)).withColumn(
        "level", F.sum(_level_delta(bit)).over(time_window)
    )
    rank = F.when(F.col("is_slot"), _slot_turn(time_window, F.lit(0), bit)).otherwise(
        F.col("turn")
    )
    return levels.select(rank.alias("turn"), "time", "is_slot", "cell")


def _bisect_across_cells(events: DataFrame, bit: int) -> DataFrame:
    """Bisect large groups, computing the running sum per time bucket. Return only the slots."""
    deltas = events.groupBy(_group_id(bit), "time", "is_slot").agg(
        F.sum(_level_delta(bit)).alias("step")
    )
    deltas = deltas.withColumn("stretch", F.shiftright("time", CELL_BITS))
    time_window = Window.partitionBy("group", "stretch").orderBy("time", "is_slot")
    levels = deltas.withColumn("level", F.sum("step").over(time_window))

    group_window = Window.partitionBy("group").orderBy("stretch")
    prior_min = _preceding_min(F.col("start") + F.col("dip"), group_window, F.lit(0))
    initial_mins = (
        levels.groupBy("group", "stretch")
        .agg(F.sum("step").alias("net"), F.min("level").alias("dip"))
        .withColumn("start", F.sum("net").over(group_window) - F.col("net"))
        .select("group", "stretch", (prior_min - F.col("start")).alias("floor"))
    )
    rank = _slot_turn(time_window, F.col("floor"), bit).alias("turn")
    joined = levels.join(initial_mins, ["group", "stretch"])
    return joined.select(rank, "time", "is_slot").filter("is_slot")


def _group_id(bit: int) -> Column:
    return F.shiftright("turn", bit + 1).alias("group")


def _level_delta(bit: int) -> Column:
    """Return the change in ``level``: +1 for a high-priority release, -1 for a slot, else 0."""
    return F.when(F.col("is_slot"), -1).otherwise(1 - F.getbit("turn", F.lit(bit)))


def _slot_turn(time_window: WindowSpec, initial_min: Column, bit: int) -> Column:
    """Return the slot's rank, setting ``bit`` at a new minimum (no high-priority job pending)."""
    is_idle = F.col("level") < _preceding_min(F.col("level"), time_window, initial_min)
    return F.shiftleft(F.col("group") * 2 + is_idle.cast("long"), bit)


def _preceding_min(level: Column, window: WindowSpec, initial_min: Column) -> Column:
    return F.least(
        F.min(level).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        initial_min,
    )

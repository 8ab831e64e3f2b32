"""An as-of join that unions and sorts events and states instead of joining to the full history.

The sorted rows are range-partitioned into similarly sized blocks, spreading a skewed key over many
tasks. States are forward-filled within each block, falling back to the last state of prior blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtone.operators.ordering import assign_range_blocks
from feedtone.storage.scratch import materialize


def join_as_of(
    events: DataFrame, states: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each event to the latest state with the same ``keys`` and ``since <= at``.

    The inputs must share only the join keys, which are compared null-safely. Events with a null
    timestamp or no matching state are dropped, as are states with a null timestamp. Timestamp ties
    resolve to the greatest state. Duplicate events are preserved; empty inputs produce no rows.
    """
    state = F.struct(*keys, since, *states.drop(*keys, since).columns).alias("state")
    event = F.struct(*events.drop(*keys).columns).alias("event")
    timeline = states.select(*keys, F.col(since).alias("moment"), state).unionByName(
        events.select(*keys, F.col(at).alias("moment"), event), allowMissingColumns=True
    )
    # State rows have a null event, so they sort before events with the same timestamp.
    sort_cols = ["moment", "event"]
    blocks = materialize(
        assign_range_blocks(timeline.filter(F.isnotnull("moment")), *keys, *sort_cols)
    )

    # The state struct starts with the keys and timestamp, so its running max is the latest state.
    latest_state = F.max("state")
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_per_block = blocks.groupBy("block").agg(latest_state.alias("state"))
    prior_states = latest_per_block.select(
        "block", latest_state.over(preceding_blocks).alias("carried")
    )
    block_window = Window.partitionBy("block", *keys).orderBy(*sort_cols)
    filled = blocks.withColumn("state", latest_state.over(block_window)).filter(
        F.isnotnull("event")
    )
    matched = filled.join(F.broadcast(prior_states), "block").withColumn(
        "state", F.coalesce("state", "carried")
    )
    for key in keys:
        matched = matched.filter(F.col("state")[key].eqNullSafe(F.col(key)))
    return matched.filter(F.isnotnull("state")).select("event.*", "state.*")

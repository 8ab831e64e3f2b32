"""Test the as-of join against a brute-force search of all states for each event."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedtone.llm.as_of import join_as_of
from feedtone.sources.tables import create_local_table
from tests.llm.support import bag
from tests.support import MANY_TASKS_CONF, settings

EVENTS = "key string, at int"
STATES = "key string, since int, value int"


def test_events_match_latest_effective_state_across_blocks(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "z", None]
    states = [(rng.choice(keys), rng.randrange(10, 50, 10), n) for n in range(12)]
    states += [("a", None, 0), ("unasked", 1, 0), (None, 30, 0)]
    events = [(rng.choice([*keys, "unknown"]), rng.randrange(200)) for _ in range(500)]

    expected = []
    for key, event_time in events:
        candidates = [
            s for s in states if s[0] == key and s[1] is not None and s[1] <= event_time
        ]
        expected += [(event_time, *max(candidates))] if candidates else []
    events.append(("hot", None))
    tables = create_local_table(spark, events, EVENTS), create_local_table(
        spark, states, STATES
    )
    with settings(spark, MANY_TASKS_CONF):
        assert bag(join_as_of(*tables, ["key"], "at", "since").collect()) == bag(
            expected
        )


def test_hot_key_with_long_history_avoids_join_explosion(spark):
    """A naive join on the key would produce eight billion rows."""
    key_col = F.lit("hot").alias("key")
    id_col = F.col("id")
    events = spark.range(200_000).select(key_col, id_col.alias("at"))
    states = spark.range(0, 200_000, 5).select(key_col, id_col.alias("since"))
    with settings(spark, MANY_TASKS_CONF):
        joined = join_as_of(events, states, ["key"], "at", "since")
        n_rows, n_correct = joined.selectExpr(
            "count(*)", "count_if(since = at - at % 5)"
        ).first()
    assert n_rows == n_correct == 200_000

"""Built-in plans: functions that take a SparkSession and a data directory and return a DataFrame.

Plans that persist tables or models write them to a new directory under ``spark.checkpoint.dir``. To
choose the output location, run the underlying job from Python or the command line.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedtone.plans import (
    feed,
    hashtags,
    models,
    posts,
    topic,
    training_data,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    posts,
    topic,
    feed,
    hashtags,
    words,
    training_data,
    models,
)


def catalogue() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedtone.llm.pseudonyms import KEY_CONFIG
from feedtone.operators import joins
from tests.support import MANY_TASKS_CONF, settings


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and spreading rows over many tasks."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    monkeypatch.setattr(joins, "SALTS", 4)
    with settings(spark, {**MANY_TASKS_CONF, "spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def keyed(spark: SparkSession) -> Iterator[None]:
    spark.conf.set(KEY_CONFIG, "made up for the test")
    yield
    spark.conf.unset(KEY_CONFIG)

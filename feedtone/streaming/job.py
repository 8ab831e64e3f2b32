"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtone.storage.folders import Folder
from feedtone.storage.scratch import scratch_scope

INTERVAL_MS = 5000

_COALESCE_CACHED_ROWS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoint in one output folder.

    Starting a job on a previously used folder resumes from its checkpoint. Spark then replays the
    in-flight micro-batch, so ``process`` must be idempotent.
    """

    # Input columns required by ``process``. Spark cannot prune columns across ``foreachBatch``.
    reads: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = Folder(spark, output)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self, stream_df: DataFrame, interval_ms: int | None = INTERVAL_MS
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval_ms``, or with ``availableNow`` if None."""
        if interval_ms is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{interval_ms} milliseconds"}
        return (
            stream_df.select(*self.reads)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", (self.output / "_checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the ``result``."""
        self.start(stream_df, interval_ms=None).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Without this, a cached batch is written as one file per shuffle partition. Each streaming
        # query has its own session, so the caller's session is unaffected.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_ROWS, "true")
        # A file or topic partition is read by a single task. Rebalancing scales the task count to
        # the batch size, so a small batch still uses one task and writes one file.
        if (
            batch_df.rdd.getNumPartitions()
            <= self.spark.sparkContext.defaultParallelism
        ):
            batch_df = batch_df.hint("rebalance")
        with scratch_scope():
            self.process(batch_df, batch_id)

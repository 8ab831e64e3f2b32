"""Compaction of the scorer's many small batch folders into one table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.measures import mean_ratios, n_positive
from feedtone.operators.joins import join_stored
from feedtone.sources import scored_text
from feedtone.storage.folders import Folder
from feedtone.storage.partitioned import PartitionedTable, Partitioning
from feedtone.storage.scratch import materialize


class ScoreArchive:
    """A table of scored records, each with its batch time and source file id."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            Folder(spark, path),
            f"batch_time timestamp_ntz, file_id bigint, {scored_text.SCORED_SCHEMA}",
            Partitioning.by_day("batch_time"),
        )

    def add(self, files: DataFrame) -> DataFrame:
        """Load the files' well-formed records, replacing any previously loaded from the same files.

        Returns the files with a ``fault``: ``undated`` files are skipped entirely, while in
        ``damaged`` files only the malformed content is skipped.
        """
        with_batch_time = files.withColumn(
            "batch_time", scored_text.batch_time("folder")
        )
        is_dated = F.col("batch_time").isNotNull()
        dated_files = with_batch_time.filter(is_dated)
        records = dated_files.select(
            "batch_time", "file_id", F.inline(scored_text.records_in("content"))
        )
        if self.table.root.exists():
            self.table.recover()
            file_ids = materialize(dated_files.select("file_id"))
            self.table.rewrite(
                self.table.partitions_of(dated_files),
                lambda existing: join_stored(
                    existing, file_ids, "file_id", "anti"
                ).unionByName(records),
            )
        else:
            self.table.create(records)

        fault = F.when(~is_dated, "undated").when(
            scored_text.is_damaged("content"), "damaged"
        )
        file_faults = with_batch_time.select(
            "file_id", "folder", "file_name", fault.alias("fault")
        )
        return file_faults.filter(F.col("fault").isNotNull())

    def batches(self) -> DataFrame:
        """Return each batch's file, record, distinct text and positive counts, and mean ratios."""
        return (
            self.table.read()
            .groupBy("batch_time", "day")
            .agg(
                F.count_distinct("file_id").alias("n_files"),
                F.count("*").alias("n_records"),
                F.count_distinct("text").alias("n_texts"),
                n_positive(),
                *mean_ratios(),
            )
        )

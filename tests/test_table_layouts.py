"""Tests that streaming reads match across single-file, multi-file and partitioned layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from feedtone.plans.dataset import Dataset
from tests.awkward_data import TABLES
from tests.support import assert_tables_equal, write_tables

TIMESTAMP_COLUMNS = {
    "feed_posts": "created_at",
    "feed_notices": "received_at",
    "topic_records": "published_at",
    "json_records": "received_at",
}


@pytest.fixture(scope="module")
def layouts(spark, awkward_dir, tmp_path_factory):
    layout_dirs = {}
    for layout, candidate_cols in {
        "files": [],
        "days": ["day"],
        "both": ["topic_partition", "day"],
    }.items():
        layout_dir = tmp_path_factory.mktemp(layout)
        for table, timestamp_col in TIMESTAMP_COLUMNS.items():
            source_df = Dataset(spark, awkward_dir).table(table)
            dated_df = source_df.withColumn(
                "day", F.col(timestamp_col).cast("date")
            ).repartition(2)
            partition_cols = [
                name for name in candidate_cols if name in dated_df.columns
            ]
            dated_df.write.partitionBy(partition_cols).parquet(
                str(layout_dir / f"{table}.parquet")
            )
        remaining_tables = {
            name: TABLES[name] for name in TABLES.keys() - TIMESTAMP_COLUMNS
        }
        layout_dirs[layout] = write_tables(layout_dir, remaining_tables)
    return layout_dirs


@pytest.mark.parametrize("layout", ["files", "days", "both"])
def test_streaming_read_matches_batch_read(spark, awkward_dir, layouts, layout):
    for table in TIMESTAMP_COLUMNS:
        expected_df = Dataset(spark, awkward_dir).table(table)
        query_name = f"{table}_in_{layout}"
        stream_df = (
            Dataset(spark, layouts[layout]).stream(table).select(expected_df.columns)
        )
        writer = (
            stream_df.writeStream.format("memory")
            .queryName(query_name)
            .trigger(availableNow=True)
        )
        writer.start().awaitTermination()
        assert_tables_equal(spark.table(query_name), expected_df)

"""Tests for storage failure recovery, idempotent replays and shared directory configuration."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedtone.functions.measures import sums
from feedtone.sources.tables import create_local_table
from feedtone.storage import ranges, scratch
from feedtone.storage.folders import Folder, creating
from feedtone.storage.partitioned import PartitionedTable, Partitioning
from feedtone.storage.ranges import (
    RangePartitionedLog,
    RangePartitionedTable,
    partition_by_range,
)
from tests.support import data_files, to_sorted_rows

COUNTS_SCHEMA = "key int, n bigint"


@pytest.fixture
def root(spark, tmp_path):
    return Folder(spark, str(tmp_path / "root"))


def create_counts_table(root: Folder) -> PartitionedTable:
    return PartitionedTable(
        root, COUNTS_SCHEMA, Partitioning("parity", "int", "key % 2")
    )


def add(table: PartitionedTable, counts: dict[int, int], change_id: int) -> None:
    updates_df = create_local_table(table.root.spark, counts.items(), COUNTS_SCHEMA)
    table.merge(updates_df, lambda df: df.groupBy("key").agg(*sums("n")), change_id)


def read_stored_rows(table: PartitionedTable) -> list[tuple]:
    return to_sorted_rows(table.read().select(table.columns))


def test_folder_creation_is_atomic(root):
    with pytest.raises(RuntimeError), creating(root) as staging_dir:
        staging_dir.write_text("note", "half")
        raise RuntimeError
    assert not root.exists()
    with creating(root) as staging_dir:
        staging_dir.write_text("note", "whole")
    with pytest.raises(FileExistsError), creating(root):
        pass
    assert root.read_text("note") == "whole"


def test_merge_is_idempotent_and_skips_unaffected_partitions(root):
    table = create_counts_table(root)
    add(table, {1: 1, 2: 1}, change_id=0)
    unaffected_files = data_files(Path(root.path, "parity=0"))
    for change_id in (0, 1, 1):
        add(table, {1: 10, 3: 10}, change_id)
    assert read_stored_rows(table) == [(1, 11), (2, 1), (3, 10)]
    assert data_files(Path(root.path, "parity=0")) == unaffected_files


def test_interrupted_merge_completes_after_restart(root, monkeypatch):
    def fail_between_renames(df):
        """Simulate a partial commit: one partition replaced, one deleted and one unchanged."""
        staging_dir = Path(root.path, ".spark-staging-0")
        df.withColumn("rest", F.col("key") % 3).write.partitionBy("rest").parquet(
            str(staging_dir)
        )
        for partition in ("rest=0", "rest=1"):
            shutil.rmtree(Path(root.path, partition))
        (staging_dir / "rest=0").rename(Path(root.path, "rest=0"))
        raise OSError("stopped on purpose")

    failing_table, restarted_table = (
        PartitionedTable(root, COUNTS_SCHEMA, Partitioning("rest", "int", "key % 3"))
        for _ in range(2)
    )
    add(failing_table, {0: 1, 1: 1, 2: 1}, change_id=0)
    monkeypatch.setattr(failing_table, "replace", fail_between_renames)
    with pytest.raises(OSError, match="stopped on purpose"):
        add(failing_table, {0: 10, 1: 10, 2: 10}, change_id=1)

    add(restarted_table, {0: 10, 1: 10, 2: 10}, change_id=1)
    assert read_stored_rows(restarted_table) == [(0, 11), (1, 11), (2, 11)]


def test_oversized_ranges_are_split_across_restarts(root, monkeypatch):
    monkeypatch.setattr(ranges, "MOST_RANGE_ROWS", 10)
    failing_table, restarted_table = (
        RangePartitionedTable(root, COUNTS_SCHEMA, partition_by_range("key"))
        for _ in range(2)
    )
    add(failing_table, dict.fromkeys(range(-20, 20), 1), change_id=0)
    assert len(failing_table.starts()) == 4

    allowed_writes = iter([failing_table._replace, failing_table._replace])
    monkeypatch.setattr(
        failing_table, "_replace", lambda *args: next(allowed_writes)(*args)
    )
    with pytest.raises((StopIteration, RuntimeError)):
        add(failing_table, dict.fromkeys(range(19, 60), 1), change_id=1)

    add(restarted_table, dict.fromkeys(range(19, 60), 1), change_id=1)
    assert sorted(read_stored_rows(restarted_table)) == [
        (key, 1 + (key == 19)) for key in range(-20, 60)
    ]
    assert (
        max(
            dict(
                restarted_table.read().groupBy("range_start").count().collect()
            ).values()
        )
        < 20
    )


def test_rewrite_can_empty_a_partition(spark, root):
    table = create_counts_table(root)
    add(table, {1: 1, 2: 1}, change_id=0)
    table.rewrite([1], lambda df: df.filter(F.col("n") > 1))
    assert to_sorted_rows(spark.read.parquet(root.path)) == [(2, 1, 0)]


def test_log_overwrites_replayed_batch_and_prunes_range_partitions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(ranges, "MOST_RANGE_ROWS", 10)
    log = RangePartitionedLog(root, "id bigint, n int", partition_by_range("id"))
    for batch_id, step in [(0, 1), (1, 10), (1, 10)]:
        log.append(spark.range(0, 40, step).withColumn("n", F.lit(batch_id)), batch_id)
    assert log.table.read().count() == 44
    prior_rows = to_sorted_rows(log.before(1, near=spark.range(39, 40)))
    assert (
        (39, 0) in prior_rows
        and len(prior_rows) < 15
        and {n for _, n in prior_rows} == {0}
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        path, *_ = scratch.materialize(spark.range(3)).inputFiles()
        assert scratch.shared_folder(spark).removeprefix("file:") in path
        assert Folder(spark, path).exists()
    assert not Folder(spark, path).exists()
    assert outer_scope_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [scratch.shared_folder(configured_spark)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )

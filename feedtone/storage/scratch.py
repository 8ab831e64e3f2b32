"""Intermediate results kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedtone.storage.folders import StagingFolder, Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staging_folders_in_scope: ContextVar[list[StagingFolder]] = ContextVar(
    "drafts_in_scope"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedtone-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/feedtone/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a new temporary folder that the enclosing ``scratch_scope`` deletes on exit."""
    staging_folder = StagingFolder(Folder(spark, scratch_path(spark, "rows")))
    _staging_folders_in_scope.get([]).append(staging_folder)
    return staging_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Round-trip the rows through Parquet to truncate lineage and get accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_folder(spark).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every ``scratch_folder`` created within the block."""
    staging_folders: list[StagingFolder] = []
    token = _staging_folders_in_scope.set(staging_folders)
    try:
        yield
    finally:
        _staging_folders_in_scope.reset(token)
        for staging_folder in staging_folders:
            staging_folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to reliable storage, preserving partitions and their row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

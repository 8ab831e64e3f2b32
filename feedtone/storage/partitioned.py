"""Plain partitioned Parquet tables with incremental, partition-level updates."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtone.storage.folders import Bookmark, Folder, creating
from feedtone.storage.scratch import cached

Transform = Callable[[DataFrame], DataFrame]

# Prefix of the empty marker folder in a partition pending overwrite. The overwrite removes it.
_STALE = "_stale"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives it from a row."""

    column: str
    data_type: str
    expression: str

    @staticmethod
    def by_day(time_column: str) -> Partitioning:
        return Partitioning("day", "date", f"CAST({time_column} AS DATE)")


UNPARTITIONED = Partitioning("part", "int", "0")


class PartitionedTable:
    """A single-writer partitioned table that any Parquet reader can open.

    Spark writes new partitions to a staging folder, then renames them into place one by one.
    A job can fail partway through, so each change first marks its target partitions as stale.
    A retry rewrites only the partitions that still have that change's marker, which makes
    micro-batch replays idempotent.
    """

    def __init__(self, root: Folder, schema: str, partitioning: Partitioning):
        self.root = root
        self.columns = StructType.fromDDL(schema).names
        self.partitioning = partitioning
        self.last_change = Bookmark(root, "change")
        self._schema = f"{schema}, {partitioning.column} {partitioning.data_type}"

    def folder(self, partition: object) -> Folder:
        return self.root / f"{self.partitioning.column}={partition}"

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column.

        File listing is skipped for all other partitions.
        """
        folders = [self.root] if partitions is None else map(self.folder, partitions)
        paths = [folder.path for folder in folders if folder.exists()]
        reader = self.root.spark.read.schema(self._schema)
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.root.path).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> list[object]:
        """Return the distinct partition values for the rows in ``df``."""
        return [value for (value,) in df.select(self._placement()).distinct().collect()]

    def create(self, df: DataFrame, change_id: int | None = None) -> None:
        """Create the table atomically. It must not already exist."""
        self._create(df, self._placement(), change_id)

    def append(self, df: DataFrame) -> None:
        """Append the rows to their partitions as new files."""
        self._writer(df, self._placement()).mode("append").parquet(self.root.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions that have rows in ``df``."""
        self._replace(df, self._placement())

    def merge(self, changes_df: DataFrame, combine: Transform, change_id: int) -> None:
        """Merge ``changes_df`` into the table exactly once per ``change_id``. IDs must increase.

        ``combine`` reduces the union of existing and new rows to the rows to store, and must not
        move rows between partitions. ``changes_df`` must already be reduced.
        """
        if not self.root.exists():
            self.create(changes_df, change_id)
            return
        self.recover()
        with cached(changes_df.select(self.columns)) as new_df:
            partitions = self.partitions_of(new_df)
            self.rewrite(
                partitions,
                lambda stored_df: combine(stored_df.union(new_df)),
                change_id,
            )

    def rewrite(
        self,
        partitions: list[object],
        transform: Transform,
        change_id: int | None = None,
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them with the result.

        Call ``recover`` first. Without a ``change_id``, ``transform`` must be idempotent.
        """
        marker, (last_change_id,) = (
            f"{_STALE}-{change_id}",
            self.last_change.read() or (-1,),
        )
        if change_id is None or change_id > last_change_id:
            for partition in partitions:
                (self.folder(partition) / marker).mkdir()
            if change_id is not None:
                self.last_change.write(change_id)

        def get_stale_partitions() -> list[object]:
            return [
                value for value in partitions if (self.folder(value) / marker).exists()
            ]

        if stale := get_stale_partitions():
            df = transform(self.read(stale).select(self.columns))
            self.replace(
                df if stale == partitions else df.filter(self._placement().isin(stale))
            )
        # Dynamic overwrite skips partitions with no output rows, so clear those explicitly.
        for empty_partition in get_stale_partitions():
            empty_df = self.read([]).select(self.columns)
            empty_df.write.mode("overwrite").parquet(self.folder(empty_partition).path)

    def recover(self) -> None:
        """Restore missing partitions from staging after a failure between delete and rename."""
        staged_folders = self.root.glob(
            f".spark-staging-*/{self.partitioning.column}=*"
        )
        for folder in sorted(staged_folders, key=Folder.modified_at, reverse=True):
            if not (self.root / folder.name).exists():
                folder.rename(self.root / folder.name)

    def _placement(self) -> Column:
        return F.expr(self.partitioning.expression)

    def _create(
        self, df: DataFrame, partition_expr: Column, change_id: int | None
    ) -> None:
        with creating(self.root) as staging_folder:
            self._writer(df, partition_expr).parquet(staging_folder.path)
            if change_id is not None:
                Bookmark(staging_folder, self.last_change.name).write(change_id)

    def _replace(self, df: DataFrame, partition_expr: Column) -> None:
        writer = self._writer(df, partition_expr).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.root.path)

    def _writer(self, df: DataFrame, partition_expr: Column) -> DataFrameWriter:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        column = self.partitioning.column
        output_df = df.select(*self.columns, partition_expr.alias(column))
        return output_df.hint("rebalance", column).write.partitionBy(column)

"""Range-partitioned tables and logs whose partitions are split as they grow.

Post IDs, offsets and timestamps all increase over time. A batch therefore touches only the latest
range, plus a few more for late-arriving rows, regardless of how much history is stored.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.storage.folders import Folder, creating
from feedtone.storage.partitioned import PartitionedTable, Partitioning, Transform
from feedtone.storage.scratch import cached

# Within these bounds, range size and range count both scale with the square root of table size.
LEAST_RANGE_ROWS = 1000
MOST_RANGE_ROWS = 4_000_000
# A log partition is compacted once it has this many files below this size.
CROWDED_FILES = 6
SMALL_FILE_BYTES = 16 * 1024 * 1024

_FIRST_START = -(2**63)
_ROWS_PER_RANGE_SQUARED = 256


def partition_by_range(key: str) -> Partitioning:
    """Return a range partitioning on ``key``, a non-null integer SQL expression."""
    return Partitioning("range_start", "bigint", key)


def partition_by_minute_range(ts: str) -> Partitioning:
    """Return a range partitioning on a ``timestamp_ntz``, keyed by minutes since the epoch."""
    return partition_by_range(
        f"unix_date(date({ts})) * 1440L + hour({ts}) * 60 + minute({ts})"
    )


class RangePartitionedTable(PartitionedTable):
    """A table whose partition values are the inclusive lower bounds of its key ranges."""

    def starts(self) -> list[int]:
        partition_values = (
            name.partition("=")[2] for name in self.root.names("range_start=*")
        )
        return sorted({_FIRST_START, *map(int, partition_values)})

    def create(self, rows: DataFrame, change_id: int | None = None) -> None:
        with cached(rows.select(self.columns)) as cached_df:
            n_rows = cached_df.count()
            split_points = self._cuts(
                cached_df, n_rows // _target_rows_per_range(n_rows)
            )
            self._create(
                cached_df, self._among([_FIRST_START, *split_points]), change_id
            )

    def rewrite(
        self, partitions: list, transform: Transform, change_id: int | None = None
    ) -> None:
        """Rewrite the partitions, then split any that have reached twice the target row count."""
        super().rewrite(partitions, transform, change_id)
        counts = dict(self.read(partitions).groupBy("range_start").count().collect())
        target_rows = _target_rows_per_range(
            _ROWS_PER_RANGE_SQUARED * len(self.starts()) ** 2 + sum(counts.values())
        )
        for start, n_rows in counts.items():
            if split_points := self._cuts(self.read([start]), n_rows // target_rows):
                with creating(self.folder(start) / "_split") as plan_folder:
                    plan_folder.write_text("starts", json.dumps([start, *split_points]))
                self._split(self.folder(start) / "_split")

    def recover(self) -> None:
        super().recover()
        for plan_folder in self.root.glob("range_start=*/_split"):
            self._split(plan_folder)

    def _split(self, plan_folder: Folder) -> None:
        """Apply a split plan. Overwrite the original range last, as that also deletes the plan."""
        starts = json.loads(plan_folder.read_text("starts"))
        df = self.read(starts[:1])
        partition_expr = self._among(starts)
        self._replace(df.filter(self._key() >= starts[1]), partition_expr)
        self._replace(df.filter(self._key() < starts[1]), partition_expr)

    def _cuts(self, rows: DataFrame, n_ranges: int) -> list[int]:
        """Return split points at approximate quantiles of the key, excluding its minimum."""
        if n_ranges < 2:
            return []
        fractions = F.from_json(
            F.lit(str([n / n_ranges for n in range(n_ranges)])), "array<double>"
        )
        quantiles = F.percentile_approx(self._key(), fractions, 100 * n_ranges)
        min_key, quantile_keys = rows.agg(F.min(self._key()), quantiles).first()
        return sorted(set(quantile_keys) - {min_key})

    def _key(self) -> Column:
        return F.expr(self.partitioning.expression)

    def _placement(self) -> Column:
        return self._among(self.starts())

    def _among(self, starts: list[int]) -> Column:
        """Binary-search the ascending ``starts`` for the largest value at or below the key."""
        starts_array = F.from_json(F.lit(json.dumps(starts)), "array<bigint>")
        steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

        def advance_index(index: Column, step: Column) -> Column:
            candidate = index + step
            return F.when(
                F.get(starts_array, candidate) <= self._key(), candidate
            ).otherwise(index)

        return F.get(starts_array, F.aggregate(steps, F.lit(0), advance_index))


class RangePartitionedLog:
    """A range-partitioned log that persists state across micro-batches.

    Used instead of streaming state that no watermark could expire. Each batch appends a file to
    the ranges it touches and reads only those. Ranges that accumulate small files are rewritten
    through ``compact``, which may merge rows and must preserve the ``batch`` column.
    """

    def __init__(
        self,
        root: Folder,
        schema: str,
        partitioning: Partitioning,
        compact: Transform | None = None,
    ):
        self.table = RangePartitionedTable(
            root, f"{schema}, batch bigint", partitioning
        )
        self.columns = self.table.columns[:-1]
        self._compact = compact or (lambda rows: rows)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, which should be cheap to re-read. A replay replaces the batch's rows."""
        table = self.table
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        if not table.root.exists():
            table.create(batch_df, batch_id)
            return
        table.recover()
        is_replay = table.last_change.read() == (batch_id,)
        partitions = table.partitions_of(batch_df)
        if to_rewrite := [
            start for start in partitions if is_replay or self._crowded(start)
        ]:
            table.rewrite(
                to_rewrite,
                lambda log_df: self._compact(log_df.filter(F.col("batch") < batch_id)),
            )
        table.last_change.write(batch_id)
        table.append(batch_df)

    def before(self, batch_id: int, near: DataFrame) -> DataFrame:
        """Read rows logged before ``batch_id`` from the ranges covering the keys in ``near``."""
        log_df = self.table.read(self.table.partitions_of(near))
        return log_df.filter(F.col("batch") < batch_id).select(self.columns)

    def _crowded(self, start: int) -> bool:
        file_sizes = self.table.folder(start).sizes("*.parquet")
        return sum(size < SMALL_FILE_BYTES for size in file_sizes) >= CROWDED_FILES


def _target_rows_per_range(total_rows: int) -> int:
    target_rows = math.isqrt(_ROWS_PER_RANGE_SQUARED * total_rows)
    return min(max(target_rows, LEAST_RANGE_ROWS), MOST_RANGE_ROWS)

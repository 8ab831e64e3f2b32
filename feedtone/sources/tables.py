"""Schemas and batch and streaming readers for the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtone.storage.folders import Folder

# Shuffling text costs about a third of scoring it, so repartition only below this utilisation.
_MIN_CORE_UTILISATION = 2 / 3
# Default limit on the bytes a stream reads per core in one micro-batch.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
_WORD_LIST_SCHEMA = "line_no bigint, word string"

SCHEMAS = {
    "feed_posts": (
        "post_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, user_id bigint, "
        "lang string, text string, hashtags array<string>"
    ),
    "feed_notices": (
        "notice_id bigint, received_at timestamp_ntz, kind string, post_id bigint, "
        "user_id bigint, missed_posts int"
    ),
    "topic_records": (
        "record_offset bigint, topic_partition bigint, published_at timestamp_ntz, "
        "record_key string, record_value string"
    ),
    "json_records": "message_id bigint, received_at timestamp_ntz, payload string",
    "training_lines": "line_id bigint, csv_line string",
    "training_rows": (
        "row_id bigint, id bigint, text string, ratio_pos_words double, ratio_neg_words double, "
        "no_words int, no_chars int, label string"
    ),
    "saved_score_files": "file_id bigint, folder string, file_name string, content string",
    "stop_words": _WORD_LIST_SCHEMA,
    "positive_words": _WORD_LIST_SCHEMA,
    "negative_words": _WORD_LIST_SCHEMA,
    "track_keywords": "keyword_no bigint, keyword string",
}


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet files at or below ``path`` using the schema declared for ``table``."""
    return (
        spark.read.schema(SCHEMAS[table])
        .options(**_layout_options(spark, path))
        .parquet(path)
    )


def _layout_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Use recursive file lookup only for unpartitioned paths, as it disables partition discovery."""
    return {"recursiveFileLookup": not Folder(spark, path).holds("*=*")}


def read_texts(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Like ``read_table``, for rows that are far more expensive to process than to read.

    Each Parquet row group is read by a single task even if other cores are idle, so a table with
    too few row groups is repartitioned across all cores. A large table is never shuffled.
    """
    df = read_table(spark, table, path)
    cores = spark.sparkContext.defaultParallelism
    if _has_enough_parallelism(df, cores):
        return df
    # The row index spreads duplicate rows across partitions and is deterministic on task retry.
    return df.repartition(cores, "_metadata.row_index")


def _has_enough_parallelism(df: DataFrame, cores: int) -> bool:
    n_splits = df.rdd.getNumPartitions()
    if not _MIN_CORE_UTILISATION * cores <= n_splits <= 2 * cores:
        return n_splits > cores
    # Splits are byte ranges and may contain no row group. Counting their rows reads no columns.
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return sum(sizes) >= _MIN_CORE_UTILISATION * cores * max(sizes, default=0)


def stream_table(
    spark: SparkSession, table: str, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below ``path`` as they arrive, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **_layout_options(spark, path)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if Folder(spark, path).is_file():
        # The file source accepts a single file only if its path is a glob pattern.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    fields = StructType.fromDDL(schema)
    row_dicts = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(fields)), fields
    )

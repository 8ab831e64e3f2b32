"""CSV parsing with built-in Spark expressions, so malformed lines never fail a job.

Double-quoted fields may contain commas, line breaks and escaped (doubled) quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtone.storage.scratch import materialize

# Lines with unbalanced quotes are paired in chunks of this many lines.
STRETCH_LINES = 1 << 18

_INSIDE = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_INSIDE}"|(?!")[^,]*+)'


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    pattern = F.lit(f'("{_INSIDE}"|[^,]*+),')
    quoted = F.regexp_extract_all(F.concat(record, F.lit(",")), pattern, 1)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty or its quote is unterminated."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(~field.startswith('"'), field).when(field.endswith('"'), unescaped)
    return F.when(~field.isin("", '"', '""'), value)


def read_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Read CSV records into ``csv_line``, keeping large files splittable across tasks.

    ``line_id`` is the global index of a record's first line, with files ordered by path; it does
    not depend on the input splits. Lines are merged only if an opening quote and the next unmatched
    quote yield a record with ``n_fields`` fields, so a truncated line remains a separate record.
    """
    lines = _read_numbered_lines(spark, path)
    spans = _find_multiline_spans(lines, n_fields)
    span_lines = spans.select(
        "first", F.explode(F.sequence("first", "last")).alias("line_id")
    )
    with_span = lines.drop("file").join(materialize(span_lines), "line_id", "left")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "value")))["value"]
    multiline = (
        with_span.filter("first IS NOT NULL")
        .groupBy("first")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records = (
        with_span.filter("first IS NULL").select("line_id", "value").union(multiline)
    )
    return records.select("line_id", F.rtrim("value", F.lit("\r")).alias("csv_line"))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    split_keys = ["file", "start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    # This table stays small: one row per file split, like Spark's own scan plan.
    split_sizes = lines.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    n_preceding = F.sum("size").over(Window.orderBy(split_keys)) - F.col("size")
    offsets = materialize(
        split_sizes.select(*split_keys, (n_preceding - F.col("first")).alias("offset"))
    )
    line_id = (F.col("place") + F.col("offset")).alias("line_id")
    return lines.join(F.broadcast(offsets), split_keys).select("file", line_id, "value")


def _find_multiline_spans(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return the ``first`` and ``last`` line ID of each record with quoted line breaks."""
    line = F.col("value")

    def count_fields_if(pattern: str, balanced_line: Column) -> Column:
        return F.when(line.rlike(pattern), F.size(split_fields(balanced_line)))

    unbalanced = lines.filter(F.size(F.split(line, '"')) % 2 == 0).select(
        "file",
        F.floor(F.col("line_id") / STRETCH_LINES).alias("stretch"),
        "line_id",
        count_fields_if(
            rf'\A(?:{_FIELD},)*+"{_INSIDE}\z', F.concat(line, F.lit('"'))
        ).alias("opens"),
        count_fields_if(rf'\A{_INSIDE}"(?:,|\r?\z)', F.concat(F.lit('"'), line)).alias(
            "closes"
        ),
    )
    # Append the next unbalanced line to each chunk so that records can span chunk boundaries.
    first_lines = unbalanced.groupBy("file", "stretch").agg(
        F.min("line_id").alias("line_id"), F.min_by("closes", "line_id").alias("closes")
    )
    prev_chunk = F.lag("stretch").over(Window.partitionBy("file").orderBy("stretch"))
    candidates = unbalanced.unionByName(
        first_lines.withColumn("stretch", prev_chunk), allowMissingColumns=True
    )

    chunk_window = Window.partitionBy("file", "stretch").orderBy("line_id")
    pairs = candidates.select(
        F.col("line_id").alias("first"),
        F.lead("line_id").over(chunk_window).alias("last"),
        (F.col("opens") + F.lead("closes").over(chunk_window) - 1).alias("n_fields"),
    )
    return pairs.filter(F.col("n_fields") == n_fields)

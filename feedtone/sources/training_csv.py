"""The classifier's CSV format: a fixed seven-field schema and no header."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.functions.measures import is_finite
from feedtone.sources.csv_text import read_records, split_fields, unquote

FIELDS = {
    "id": "bigint",
    "text": "string",
    "ratio_pos_words": "double",
    "ratio_neg_words": "double",
    "no_words": "int",
    "no_chars": "int",
    "label": "string",
}

# Limit file size because Spark's CSV source cannot split files with quoted line breaks.
RECORDS_PER_FILE = 1_000_000

# Cells are read as strings and validated, because Spark's own cast accepts values such as NaN.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_training_lines(lines: DataFrame) -> DataFrame:
    """Parse ``csv_line`` into ``line_id``, the seven fields and ``is_valid``.

    A missing, empty or malformed cell becomes null without affecting the other cells. A line is
    valid if it has exactly seven fields and no nulls outside ``text``.
    """
    fields = lines.select("line_id", split_fields(F.col("csv_line")).alias("fields"))
    cells = fields.select(
        "line_id",
        F.size("fields").alias("n_fields"),
        *(
            unquote(F.get("fields", index)).alias(name)
            for index, name in enumerate(FIELDS)
        ),
    )
    parsed = cells.withColumns(
        {name: _cell(name, dtype) for name, dtype in FIELDS.items()}
    )
    not_null_checks = [F.col(name).isNotNull() for name in FIELDS if name != "text"]
    is_valid = reduce(and_, not_null_checks, F.col("n_fields") == len(FIELDS)).alias(
        "is_valid"
    )
    # The generator blocks predicate pushdown, which would re-split the line for every cell.
    return parsed.select("line_id", F.inline(F.array(F.struct(*FIELDS, is_valid))))


def parse_training_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any origin and size and parse them with ``parse_training_lines``."""
    return parse_training_lines(read_records(spark, path, len(FIELDS)))


def write_training_csv(df: DataFrame, path: str) -> None:
    """Write the seven fields to a new folder, preserving surrounding whitespace and line breaks."""
    df.select(*FIELDS).write.options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
        lineSep="\n",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``write_training_csv``, failing on any malformed record."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in FIELDS.items())
    reader = spark.read.schema(schema).options(multiLine=True, escape='"', lineSep="\n")
    return reader.csv(path, mode="FAILFAST").fillna({"text": ""})


def _cell(name: str, dtype: str) -> Column:
    cell = F.col(name)
    if dtype == "string":
        return cell
    number = cell.try_cast(dtype)
    if dtype == "double":
        return F.when(cell.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
    return F.when(cell.rlike(_INTEGER_PATTERN), number)

"""Word lists as text files with one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtone.storage.folders import Folder


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or a folder of text files, into the ``word`` column.

    Lines are read verbatim, with no trimming, lower-casing or comment handling.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"word list not found: {path}")
    return spark.read.text(path).toDF("word")


def write_word_file(lines: DataFrame, path: str) -> None:
    """Write the ``word`` column to a new folder of text files readable by ``read_word_file``."""
    lines.select("word").write.text(path)

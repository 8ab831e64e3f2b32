"""The corpus tables, each stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. It must have the columns in ``SCHEMAS`` and may have extra ones."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

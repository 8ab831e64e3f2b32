"""Test corpus helpers and pure-Python reference implementations for the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm.tables import SCHEMAS
from feedtone.sources.tables import create_local_table

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "digest",
    "node",
    "count",
    "lot",
    "doc_key",
    "_salt",
    "start",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def keeps_clashing_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random synthetic words that contain no digits."""
    to_letters = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocab_size)}".translate(to_letters) for _ in range(n_words)
    ]


def bag(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def components_by_node(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))

"""Helpers for writing small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtone.plans import catalogue
from feedtone.sources.tables import SCHEMAS

# Disable partition coalescing and auto-broadcast so small tables span many tasks, like large ones.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for table_name, rows in tables.items():
        write_rows(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def data_files(directory: Path) -> set[Path]:
    """Find all Parquet files under the directory recursively, including hidden ones."""
    return set(directory.rglob("*.parquet"))


def get_plan_sql(plan_name: str) -> str | None:
    """Return the reference SQL for a plan, or None if it has none."""
    sql_module = importlib.import_module(f"{catalogue()[plan_name].__module__}_sql")
    return getattr(sql_module, plan_name.upper(), None)


def query(data_dir: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir`` and the named Spark DataFrames."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first to tolerate rounding errors."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [None if isinstance(value, float) else [value] for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in _as_arrow(table).columns)), key=sort_key
    )


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding errors."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert actual_table.column_names == expected_table.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected_table)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_concurrently(request: pytest.FixtureRequest, func: Callable) -> Iterator[dict]:
    """Call ``func`` with the parameters of each test that uses the calling fixture.

    Calls run concurrently because small tables leave most cores idle. Yields futures keyed by test.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {test: pool.submit(func, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)

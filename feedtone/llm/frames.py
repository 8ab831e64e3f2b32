"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm.words import slice_bounds
from feedtone.storage.scratch import scratch_folder, scratch_scope


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of SHA-256 in hex. Equal digests are treated as equal content."""
    return F.substring(F.sha2(content, 256), 1, 32)


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and append ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_cols), *extra_cols
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to slices of a text column and any other columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        bounds = slice_bounds(columns[0])
        return pa.concat_arrays(
            [func(*(col[start:end] for col in columns)) for start, end in bounds]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_folder(spark).path
    with scratch_scope():
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

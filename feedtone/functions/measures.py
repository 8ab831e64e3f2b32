"""Sentiment labels and the aggregate expressions shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def label_of(is_positive: Column) -> Column:
    """Map true to ``positive`` and false to ``negative``, preserving nulls."""
    return F.get(F.array(F.lit(NEGATIVE), F.lit(POSITIVE)), is_positive.cast("int"))


def n_posts() -> Column:
    """Count the rows in a group."""
    return F.count("*").alias("n_posts")


def n_positive() -> Column:
    """Count the rows in a group that are labelled positive."""
    return F.count_if(F.col("label") == POSITIVE).alias("n_positive")


def n_negative() -> Column:
    """Count the rows in a group that are labelled negative."""
    return F.count_if(F.col("label") == NEGATIVE).alias("n_negative")


def mean_ratios() -> list[Column]:
    """Average a group's positive and negative ratios, excluding rows without tokens."""
    return [F.avg(name).alias(f"mean_{name}") for name in ("ratio_pos", "ratio_neg")]


def sums(*column_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and infinite values, null for null. Spark orders NaN above infinity."""
    return F.abs(
        F.col(number).cast("double") if isinstance(number, str) else number
    ) < float("inf")

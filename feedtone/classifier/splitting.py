"""Deterministic, hash-based train/test splits and fold assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.classifier.features import FEATURES, SHARES

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = 0.7
SEED = 42
_SPLIT_BUCKETS = 1_000_000


def draw(key_cols: Sequence[str], n_buckets: int, seed: int = SEED) -> Column:
    """Hash the row's key and the seed into a bucket from 0 to ``n_buckets - 1``.

    Unlike ``rand`` or ``randomSplit``, the result is stable across repartitioning and task retries.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(n_buckets))


def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split_name``: ``train`` with probability ``train_fraction``, otherwise ``test``."""
    is_train = draw(key_cols, _SPLIT_BUCKETS, seed) < train_fraction * _SPLIT_BUCKETS
    return df.withColumn("split_name", F.when(is_train, TRAIN).otherwise(TEST))


def side(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split_name") == split_name)


def split_features(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each row's ``row_id``, split, features and label, replacing NaN ratios with null."""
    ratios = {name: F.when(~F.isnan(name), F.col(name)) for name in SHARES}
    split_df = with_split(df.withColumns(ratios), ["row_id"], seed)
    return split_df.select("row_id", "split_name", *FEATURES, "label")

"""Feature drift between incoming texts and the classifier's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.classifier.features import FEATURES, SHARES, filter_usable_rows

# Number of equal-width bins for ratio features. Count features use log2 bins instead.
SHARE_BINS = 20


def compute_daily_drift(incoming_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Measure drift of incoming rows from the usable training rows, per ``day`` and feature.

    ``distance`` is the total variation distance between the two histograms: 0 if they are equal,
    1 if they have no bin in common. A spike indicates that the model should be retrained.
    """
    baseline = _build_histograms(filter_usable_rows(train_df)).select(
        "feature", "bin", F.col("share").alias("before")
    )
    bins = _build_histograms(incoming_df, "day").join(
        baseline, ["feature", "bin"], "left"
    )
    positive_diff = F.greatest(F.col("share") - F.zeroifnull("before"), F.lit(0))
    grouped = bins.groupBy("day", "feature")
    return grouped.agg(
        F.sum("count").alias("n_records"), F.sum(positive_diff).alias("distance")
    )


def _build_histograms(df: DataFrame, *group_cols: str) -> DataFrame:
    binned_df = df.withColumns({name: _bin_index(name) for name in FEATURES})
    unpivoted_df = binned_df.unpivot(list(group_cols), FEATURES, "feature", "bin")
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy(*group_cols, "feature")
    )
    return (
        unpivoted_df.groupBy(*group_cols, "feature", "bin")
        .count()
        .withColumn("share", share)
    )


def _bin_index(feature: str) -> Column:
    value = F.greatest(feature, F.lit(0))
    return (
        F.floor(F.least(value, F.lit(1)) * SHARE_BINS)
        if feature in SHARES
        else _bit_length(value)
    )


def _bit_length(value: Column) -> Column:
    return F.length(F.bin(value))

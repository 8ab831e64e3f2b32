"""Feature profiling and candidate split statistics, computed before training a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.classifier.features import FEATURES, unpivot_features, filter_usable_rows
from feedtone.functions.measures import is_finite
from feedtone.operators.ordering import assign_range_blocks, running_sums
from feedtone.sources.tables import create_local_table
from feedtone.storage.scratch import checkpoint

# Approximate bin edges have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_features(df: DataFrame) -> DataFrame:
    """Compute per-feature null and non-finite counts, and summary statistics of finite values."""
    value = F.col("feature_value")
    n_rows = F.col("count")
    finite_value = F.when(is_finite(value), value)

    def count_rows_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, n_rows)))

    counts = unpivot_features(df).groupBy("feature", value).count()
    # Union in the feature names so each feature gets a row even if the input is empty.
    feature_names = create_local_table(df.sparkSession, zip(FEATURES), "feature string")
    by_feature = counts.unionByName(feature_names, allowMissingColumns=True).groupBy(
        "feature"
    )
    return by_feature.agg(
        count_rows_if(value.isNull()).alias("n_null"),
        count_rows_if(~is_finite(value)).alias("n_not_finite"),
        count_rows_if(is_finite(value)).alias("n_values"),
        F.count(finite_value).alias("n_distinct"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.try_divide(
            F.sum(finite_value * n_rows), count_rows_if(is_finite(value))
        ).alias("mean_value"),
    )


def estimate_bin_edges(df: DataFrame, n_bins: int = 32) -> DataFrame:
    """Estimate each feature's equal-frequency bin edges, a tree's candidate split thresholds."""
    quantiles = [edge_no / n_bins for edge_no in range(1, n_bins)]
    edges = [
        F.percentile_approx(
            F.col(name).cast("double"), quantiles, QUANTILE_ACCURACY
        ).alias(name)
        for name in FEATURES
    ]
    by_feature = (
        filter_usable_rows(df).agg(*edges).unpivot([], FEATURES, "feature", "edges")
    )
    edges_df = by_feature.select(
        "feature", F.posexplode("edges").alias("edge_no", "edge")
    )
    return edges_df.withColumn("edge_no", F.col("edge_no") + 1)


def split_impurities(df: DataFrame) -> DataFrame:
    """Compute the weighted Gini impurity of splitting the usable rows after each feature value.

    A child's impurity is derived from the sum of its squared label counts. Moving the threshold
    past a value only changes the terms for labels at that value, so both children's sums are
    cumulative sums of those deltas. This avoids a column or row per label, at any cardinality.
    """
    value_col = "feature_value"
    counts = (
        unpivot_features(filter_usable_rows(df), "label")
        .groupBy("feature", value_col, "label")
        .count()
    )
    blocks = checkpoint(assign_range_blocks(counts, "feature", value_col))

    by_label = running_sums(blocks, ["feature", "label"], value_col, ["count"])
    value_count = F.col("count")
    left_count = F.col("count_so_far")
    right_count = F.col("count_total") - left_count
    deltas = by_label.groupBy("feature", "block", value_col).agg(
        F.lit(1).alias("values"),
        F.sum(value_count).alias("rows"),
        F.sum(_difference_of_squares(left_count, left_count - value_count)).alias(
            "left_gain"
        ),
        F.sum(_difference_of_squares(right_count + value_count, right_count)).alias(
            "right_loss"
        ),
    )

    splits = running_sums(
        deltas, ["feature"], value_col, ["values", "rows", "left_gain", "right_loss"]
    )
    n_left = F.col("rows_so_far")
    n_right = F.col("rows_total") - F.col("rows_so_far")
    left_sum_sq = F.col("left_gain_so_far").cast("double")
    right_sum_sq = (F.col("right_loss_total") - F.col("right_loss_so_far")).cast(
        "double"
    )
    purity = (left_sum_sq / n_left + right_sum_sq / n_right) / F.col("rows_total")
    return splits.filter(n_right > 0).select(
        "feature",
        F.col("values_so_far").cast("int").alias("threshold_no"),
        F.col(value_col).alias("threshold"),
        n_left.alias("n_left"),
        n_right.alias("n_right"),
        (1 - purity).alias("gini"),
    )


def _difference_of_squares(larger: Column, smaller: Column) -> Column:
    """Compute ``larger**2 - smaller**2`` as a decimal; squaring a few billion overflows bigint."""
    return (larger - smaller).cast("decimal(18, 0)") * (larger + smaller).cast(
        "decimal(18, 0)"
    )

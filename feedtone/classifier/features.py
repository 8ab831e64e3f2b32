"""The four input features used by the tree models."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtone.functions.measures import is_finite, label_of

SHARES = ["ratio_pos_words", "ratio_neg_words"]
FEATURES = [*SHARES, "no_words", "no_chars"]


def with_features(scored_df: DataFrame) -> DataFrame:
    """Add positive and negative word ratios (0 if no tokens), token count and length in bytes."""
    return scored_df.withColumns(
        {
            "ratio_pos_words": F.zeroifnull("ratio_pos"),
            "ratio_neg_words": F.zeroifnull("ratio_neg"),
            "no_words": F.col("n_tokens"),
            "no_chars": F.octet_length("filtered_text"),
        }
    )


def has_features() -> Column:
    """Return a predicate that is true if all four features are finite, otherwise false or null."""
    return reduce(and_, map(is_finite, FEATURES))


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null label and four finite features."""
    return df.filter(F.col("label").isNotNull() & has_features())


def unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the feature columns into rows of ``feature`` and ``feature_value`` (a double)."""
    return df.unpivot(list(id_cols), FEATURES, "feature", "feature_value")


def rule_label() -> Column:
    """Return the lexicon rule's label, the baseline that a trained model has to match."""
    return label_of(F.col("ratio_pos_words") >= F.col("ratio_neg_words"))

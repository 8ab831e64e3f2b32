"""Decision tree and random forest training on weighted examples.

Ratios and lengths of short texts are highly repetitive, so rows are pre-aggregated by features and
label. That is the only full scan of the data; the many training passes read the aggregate.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.classifier.features import FEATURES, filter_usable_rows
from feedtone.classifier.indexing import CATEGORY_COLUMNS, CategoryIndex, IndexedModel
from feedtone.classifier.models import (
    INDEXED_LABEL,
    create_null_model,
    fit,
    label_summary,
)
from feedtone.classifier.splitting import SEED
from feedtone.functions.measures import sums
from feedtone.operators.repeats import split_count
from feedtone.storage.scratch import checkpoint

MAX_DEPTH = 5
MAX_BINS = 32

_COLUMN_PARAMS = {
    "labelCol": INDEXED_LABEL,
    "weightCol": "weight",
    "rawPredictionCol": "",
}


def aggregate_examples(df: DataFrame, *group_cols: str) -> DataFrame:
    """Group by ``group_cols``, features and label, with the row count as ``weight``."""
    return df.groupBy(*group_cols, *FEATURES, "label").agg(F.count("*").alias("weight"))


def reaggregate_examples(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Sum example weights by ``group_cols``, features and label."""
    return examples.groupBy(*group_cols, *FEATURES, "label").agg(*sums("weight"))


def prepare_training_examples(df: DataFrame) -> DataFrame:
    """Aggregate all usable rows into weighted examples and checkpoint them for training."""
    return checkpoint(aggregate_examples(filter_usable_rows(df)))


def train_tree(
    examples: DataFrame, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> PipelineModel:
    """Train a Gini decision tree on continuous features. The model also outputs ``leaf``."""
    return _train(
        examples,
        [_build_assembler(FEATURES)],
        _build_tree_classifier(max_depth, MAX_BINS, seed),
    )


def train_categorical_tree(
    examples: DataFrame,
    categories: CategoryIndex,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> IndexedModel:
    """Train a Gini decision tree, treating each value in ``categories`` as a separate category."""
    tree = _build_tree_classifier(
        max_depth, max(MAX_BINS, max(categories.sizes.values()) + 1), seed
    )
    encoded_df = checkpoint(
        categories.encode(examples).select(*CATEGORY_COLUMNS, "label", "weight")
    )
    return IndexedModel(
        _train(encoded_df, [_build_assembler(CATEGORY_COLUMNS)], tree).stages,
        categories,
    )


def train_forest(
    examples: DataFrame, n_trees: int = 20, seed: int = SEED
) -> PipelineModel:
    """Train a random forest on continuous features. The model also outputs ``probability``."""
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        seed=seed,
        **_COLUMN_PARAMS,
    )
    return _train(examples, [_build_assembler(FEATURES)], forest)


def _build_tree_classifier(
    max_depth: int, max_bins: int, seed: int
) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        leafCol="leaf",
        probabilityCol="",
        **_COLUMN_PARAMS,
    )


def _build_assembler(input_cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=input_cols, outputCol="features")


def _train(
    examples: DataFrame, encoders: list[Transformer], estimator: Estimator
) -> PipelineModel:
    """Fit on weighted ``examples``, which are read several times and so should be checkpointed."""
    summary = label_summary(examples)
    if not summary:
        return create_null_model()
    target_rows = max(sum(row.n_examples for row in summary), estimator.getMaxBins())
    expanded_df = _split_heavy_examples(
        examples, sum(row.weight for row in summary), target_rows
    )
    return fit(expanded_df, [row.label for row in summary], [*encoders, estimator])


def _split_heavy_examples(
    examples: DataFrame, total_weight: int, target_rows: int
) -> DataFrame:
    """Split high-weight examples to produce between ``target_rows`` and ``2 * target_rows`` rows.

    Spark picks thresholds from a sample that ignores weights, and caps the number of bins at the
    number of examples. Rows of roughly equal weight work around both limitations.
    """
    # Weights are split as integers, so scale them up first if the total weight is too small.
    scale_factor = 1 if total_weight >= target_rows else target_rows
    scaled_df = examples.withColumn("units", F.col("weight") * scale_factor)
    expanded_df = split_count(
        scaled_df, "units", F.ceil(F.col("weight") / (total_weight / target_rows))
    )
    return expanded_df.withColumn("weight", F.col("units") / scale_factor).drop("units")

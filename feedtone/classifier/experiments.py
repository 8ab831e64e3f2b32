"""Experiments that train classifiers on a 70% split and score the full dataset."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.classifier import trees
from feedtone.classifier.evaluation import label_metrics
from feedtone.classifier.features import FEATURES, filter_usable_rows
from feedtone.classifier.indexing import (
    INDEXED_COLUMNS,
    UNSEEN_INDEX,
    build_category_index,
)
from feedtone.classifier.models import (
    is_null_model,
    predict,
    save_and_reload,
    save_model,
)
from feedtone.classifier.splitting import SEED, TRAIN, side, with_split
from feedtone.classifier.word_counts import train_naive_bayes
from feedtone.storage.scratch import checkpoint

_BASE_COLUMNS = ["row_id", "label", "split_name"]


def run_numeric_tree(df: DataFrame, model_path: str, seed: int = SEED) -> DataFrame:
    """Train, save and reload a numeric tree, then predict each row's leaf and label."""
    split_df, examples = _split_and_aggregate(df, seed)
    model = trees.train_tree(side(examples, TRAIN), seed=seed)
    reloaded = save_and_reload(df.sparkSession, model, model_path)
    return predict(reloaded, split_df, F.col("leaf").cast("int").alias("leaf_id")).drop(
        *FEATURES
    )


def evaluate_holdout(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute a numeric tree's per-label precision and recall and its error on the test set."""
    _, examples = _split_and_aggregate(df, seed)
    return label_metrics(
        predict(trees.train_tree(side(examples, TRAIN), seed=seed), examples)
    )


def evaluate_unseen_categories(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Classify rows with a categorical tree whose index is built from the training set only.

    This avoids test data leakage. ``n_unseen`` counts a row's feature values not seen in training.
    """
    split_df, examples = _split_and_aggregate(df, seed)
    train_df = side(examples, TRAIN)
    model = trees.train_categorical_tree(
        train_df, build_category_index(train_df), seed=seed
    )
    n_unseen = sum(
        (F.col(name) == UNSEEN_INDEX).cast("int") for name in INDEXED_COLUMNS
    )
    return predict(model, split_df, n_unseen.alias("n_unseen")).drop(*FEATURES)


def tree_against_forest(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each row's decision tree and random forest predictions, with forest confidence."""
    split_df, examples = _split_and_aggregate(df, seed)
    tree = trees.train_tree(side(examples, TRAIN), seed=seed)
    forest = trees.train_forest(side(examples, TRAIN), seed=seed)
    probabilities = (
        F.lit(None) if is_null_model(forest) else vector_to_array(F.col("probability"))
    )
    confidence = F.array_max(probabilities.cast("array<double>")).alias(
        "forest_confidence"
    )
    predictions = predict(
        forest,
        predict(tree, split_df, into="tree_label"),
        confidence,
        into="forest_label",
    )
    return predictions.select(
        *_BASE_COLUMNS, "tree_label", "forest_label", "forest_confidence"
    )


def run_word_count_classifier(
    df: DataFrame, model_path: str, seed: int = SEED
) -> DataFrame:
    """Train and save a bag-of-words classifier, then score every row with text and a label."""
    split_df = with_split(
        df.select("row_id", "label", "text").dropna(), ["row_id"], seed
    )
    model = train_naive_bayes(side(split_df, TRAIN))
    save_model(df.sparkSession, model, model_path)
    return predict(model, split_df).drop("text")


def _split_and_aggregate(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    split_df = with_split(filter_usable_rows(df), ["row_id"], seed).select(
        *_BASE_COLUMNS, *FEATURES
    )
    return split_df, checkpoint(trees.aggregate_examples(split_df, "split_name"))

"""Plans for training, evaluating and inspecting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier import drift, experiments, inspection, trees, validation
from feedtone.classifier.features import with_features
from feedtone.classifier.indexing import build_category_index
from feedtone.classifier.models import load_model, save_and_reload
from feedtone.jobs import saved_models, training
from feedtone.operators.scoring import score_records_as_posts
from feedtone.plans.dataset import Dataset
from feedtone.sources.training_csv import parse_training_lines
from feedtone.storage.scratch import scratch_path


def train_tree_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a categorical tree on the training CSV, report its test error, save and reload it."""
    return training.train_from_lines(
        _load_training_lines(spark, data_dir), scratch_path(spark, "model") + "/"
    )


def apply_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a categorical tree from the training CSV, then classify the training rows."""
    output_path = scratch_path(spark, "predictions")
    return saved_models.apply_model(
        _saved_tree_path(spark, data_dir),
        _load_training_rows(spark, data_dir),
        output_path,
    )


def inspect_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and print a categorical tree, then count the correct predictions per rule."""
    model_path = _saved_tree_path(spark, data_dir)
    saved_models.show_model(spark, model_path)
    examples = trees.aggregate_examples(
        _load_training_lines(spark, data_dir).filter("is_valid")
    )
    return inspection.evaluate_nodes(load_model(spark, model_path), examples)


def feed_to_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, scoring and training end to end, from the raw feed to a saved classifier."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "feed-to-classifier")
    return training.feed_to_classifier(
        dataset.stream("feed_posts"), dataset.keywords, dataset.lists, output_dir
    )


def train_numeric_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on raw numeric features, save and reload it, then predict every row."""
    return experiments.run_numeric_tree(
        _load_training_rows(spark, data_dir), scratch_path(spark, "model")
    )


def tree_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every row with a tree whose categories are indexed from the training split only."""
    return experiments.evaluate_unseen_categories(_load_training_rows(spark, data_dir))


def tree_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a tree's per-label precision and recall and overall error on the holdout set."""
    return experiments.evaluate_holdout(_load_training_rows(spark, data_dir))


def compare_tree_and_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-row predictions of a tree and a 20-tree random forest on the same split."""
    return experiments.tree_against_forest(_load_training_rows(spark, data_dir))


def word_count_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a bag-of-words sentiment classifier, then predict every row."""
    training_rows = Dataset(spark, data_dir).texts("training_rows")
    return experiments.run_word_count_classifier(
        training_rows, scratch_path(spark, "model")
    )


def tree_depth_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the maximum depth with three-fold cross-validation and save a tree of that depth."""
    return validation.tune_max_depth(
        _load_training_rows(spark, data_dir), scratch_path(spark, "model")
    )


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy on each day's topic records using a tree trained on all earlier days."""
    return validation.daily_backtest(_load_dated_records(spark, data_dir))


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each day's topic records and the training rows."""
    return drift.compute_daily_drift(
        _load_dated_records(spark, data_dir), _load_training_rows(spark, data_dir)
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on all valid rows and return its split and leaf nodes with row counts."""
    model = trees.train_tree(
        trees.prepare_training_examples(_load_training_rows(spark, data_dir))
    )
    return inspection.node_table(spark, model)


def tree_debug_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a categorical tree on all valid rows and return its nested rules, one row per line."""
    examples = trees.prepare_training_examples(_load_training_rows(spark, data_dir))
    model = trees.train_categorical_tree(examples, build_category_index(examples))
    return inspection.rule_table(spark, model)


def model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters of a saved and reloaded tree with their values and descriptions."""
    model = trees.train_tree(
        trees.prepare_training_examples(_load_training_rows(spark, data_dir))
    )
    reloaded_model = save_and_reload(spark, model, scratch_path(spark, "model"))
    return inspection.params_table(spark, reloaded_model)


def _load_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_training_lines(Dataset(spark, data_dir).table("training_lines"))


def _saved_tree_path(spark: SparkSession, data_dir: str) -> str:
    prefix = scratch_path(spark, "model") + "/"
    training.train_from_lines(_load_training_lines(spark, data_dir), prefix)
    return prefix + training.MODEL_NAME


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("training_rows")


def _load_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    records = with_features(
        score_records_as_posts(dataset.texts("topic_records"), dataset.lists)
    )
    return records.withColumn("day", F.col("published_at").cast("date"))

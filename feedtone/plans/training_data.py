"""Plans for preparing and profiling the classifier's training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtone.classifier import evaluation, indexing, splitting, statistics
from feedtone.jobs import training
from feedtone.plans.dataset import Dataset
from feedtone.sources import training_csv
from feedtone.storage.scratch import scratch_path
from feedtone.streaming.scorers import TopicScorer


def build_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored topic records as the seven-column training CSV, and read it back."""
    dataset = Dataset(spark, data_dir)
    csv_path = scratch_path(spark, "training-csv")
    training.build_training_csv(dataset.texts("topic_records"), dataset.lists, csv_path)
    return training_csv.read_training_csv(spark, csv_path)


def convert_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scorer, convert its text output to a training CSV, and read it back."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "saved-scores")
    TopicScorer(spark, f"{output_dir}/scored", dataset.lists).catch_up(
        dataset.stream("topic_records")
    )
    training.convert_saved_scores(spark, f"{output_dir}/scored", f"{output_dir}/csv")
    return training_csv.read_training_csv(spark, f"{output_dir}/csv")


def load_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training CSV lines with the declared schema, setting malformed fields to null."""
    return training_csv.parse_training_lines(
        Dataset(spark, data_dir).texts("training_lines")
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mapping between labels and class indices, assigned by descending frequency."""
    return indexing.label_index(_load_training_rows(spark, data_dir))


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each feature's values as categories by descending frequency."""
    return indexing.feature_index(_load_training_rows(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training rows as an indexed label and a vector of four indexed features."""
    return indexing.feature_vectors(_load_training_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 70/30 train/test split of the training rows."""
    return splitting.split_features(_load_training_rows(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values, range, mean and cardinality."""
    return statistics.profile_features(_load_training_rows(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins for each feature."""
    return statistics.estimate_bin_edges(_load_training_rows(spark, data_dir))


def split_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini impurity of every candidate root split."""
    return statistics.split_impurities(_load_training_rows(spark, data_dir))


def rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon rule's confusion matrix and error rate against the stored labels."""
    return evaluation.rule_confusion_matrix(_load_training_rows(spark, data_dir))


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("training_rows")

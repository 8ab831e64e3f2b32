"""Evaluation metrics over aggregated rows with ``label``, ``predicted_label`` and ``weight``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.classifier.features import rule_label, filter_usable_rows
from feedtone.classifier.splitting import TEST
from feedtone.storage.scratch import checkpoint


def weighted_count_if(condition: Column) -> Column:
    """Return the weighted count of rows that match ``condition``."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("weight"))))


def n_correct() -> Column:
    """Return the weighted count of correct predictions."""
    return weighted_count_if(F.col("predicted_label") == F.col("label")).alias(
        "n_correct"
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the weighted accuracy, or None if the input is empty."""
    return predictions.agg(F.try_divide(n_correct(), F.sum("weight"))).first()[0]


def error_rate(predictions: DataFrame) -> float | None:
    """Return ``1 - accuracy``, or None if the input is empty."""
    accuracy_score = accuracy(predictions)
    return None if accuracy_score is None else 1 - accuracy_score


def rule_confusion_matrix(df: DataFrame) -> DataFrame:
    """Compute the lexicon rule's confusion matrix, accuracy and error against the stored labels."""
    by_label_pair = filter_usable_rows(df).groupBy(
        "label", rule_label().alias("predicted_label")
    )
    counts = checkpoint(by_label_pair.agg(F.count("*").alias("weight")))
    overall_accuracy = F.lit(accuracy(counts)).cast("double")
    return counts.select(
        "label",
        "predicted_label",
        F.col("weight").alias("n_rows"),
        (F.col("weight") / F.sum("weight").over(Window.partitionBy("label"))).alias(
            "label_share"
        ),
        overall_accuracy.alias("accuracy"),
        (1 - overall_accuracy).alias("test_error"),
    )


def label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each label's total row count, test precision and recall, plus overall test error."""
    is_test = F.col("split_name") == TEST
    label_name = F.col("name")
    has_label = F.col("label") == label_name
    is_predicted = F.col("predicted_label") == label_name
    exploded_labels = F.explode(F.array_distinct(F.array("label", "predicted_label")))
    by_label = predictions.withColumn("name", exploded_labels).groupBy(
        label_name.alias("label")
    )
    counts = by_label.agg(
        weighted_count_if(has_label).alias("n_rows"),
        weighted_count_if(is_test & has_label).alias("n_test"),
        weighted_count_if(is_test & is_predicted).alias("n_predicted"),
        weighted_count_if(is_test & has_label & is_predicted).alias("n_correct"),
    )
    return counts.withColumns(
        {
            "label_precision": F.try_divide("n_correct", "n_predicted"),
            "label_recall": F.try_divide("n_correct", "n_test"),
            "test_error": F.lit(error_rate(predictions.filter(is_test))).cast("double"),
        }
    )

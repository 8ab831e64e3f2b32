"""Jobs that build the training CSV, train a decision tree, or run the pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier.evaluation import error_rate
from feedtone.classifier.features import FEATURES, with_features
from feedtone.classifier.indexing import build_category_index
from feedtone.classifier.inspection import format_tree_rules
from feedtone.classifier.models import predict, save_and_reload
from feedtone.classifier.splitting import SEED, TEST, TRAIN, side, with_split
from feedtone.classifier.trees import (
    aggregate_examples,
    train_categorical_tree,
    train_tree,
)
from feedtone.functions.text import tokens
from feedtone.operators.scoring import score_records_as_posts
from feedtone.operators.word_lists import WordList, WordLists
from feedtone.sources.scored_text import read_scored_text
from feedtone.sources.training_csv import (
    parse_training_files,
    read_training_csv,
    write_training_csv,
)
from feedtone.storage.folders import Folder
from feedtone.storage.scratch import checkpoint, materialize
from feedtone.streaming.ingest import Ingest

MODEL_NAME = "decision_tree"


def build_training_csv(records: DataFrame, word_lists: WordLists, path: str) -> None:
    """Score the topic records and write them as the seven-column training CSV."""
    write_training_csv(with_features(score_records_as_posts(records, word_lists)), path)


def convert_saved_scores(spark: SparkSession, scores_path: str, csv_path: str) -> None:
    """Convert the stream scorer's saved output to training CSV, keeping the original labels."""
    saved_scores = read_scored_text(spark, scores_path).withColumns(
        {"n_tokens": F.array_size(tokens("text")), "filtered_text": F.col("text")}
    )
    write_training_csv(with_features(saved_scores), csv_path)


def train_from_csv(
    spark: SparkSession,
    model_prefix: str,
    csv_path: str,
    seed: int = SEED,
    numeric: bool = False,
) -> DataFrame:
    """Run ``train_from_lines`` on a CSV file or folder, which must have at least one valid line."""
    parsed_lines = parse_training_files(spark, csv_path)
    if parsed_lines.filter("is_valid").isEmpty():
        raise ValueError(f"{csv_path} has no valid line to train on")
    return train_from_lines(parsed_lines, model_prefix, seed, numeric)


def train_from_lines(
    parsed_lines: DataFrame, model_prefix: str, seed: int = SEED, numeric: bool = False
) -> DataFrame:
    """Train a decision tree on 70% of the valid lines, save and reload it, and print a report.

    Unless ``numeric`` is set, features are treated as categorical and indexed over all valid
    lines. The model is saved to ``model_prefix + MODEL_NAME``, which must not exist. Returns each
    valid line's label, split and prediction, along with the test error.
    """
    spark = parsed_lines.sparkSession
    model_path = model_prefix + MODEL_NAME
    Folder(spark, model_path).require_absent()
    parsed_lines.filter("is_valid").drop("is_valid").show(10, truncate=False)

    lines = materialize(parsed_lines.select("line_id", *FEATURES, "label", "is_valid"))
    print(f"invalid lines left out: {lines.filter('NOT is_valid').count()}")
    dataset = with_split(lines.filter("is_valid").drop("is_valid"), ["line_id"], seed)
    examples = checkpoint(aggregate_examples(dataset, "split_name"))
    if numeric:
        fitted_model = train_tree(side(examples, TRAIN), seed=seed)
    else:
        fitted_model = train_categorical_tree(
            side(examples, TRAIN), build_category_index(examples), seed=seed
        )
    model = save_and_reload(spark, fitted_model, model_path)

    predictions = predict(model, dataset)
    preview = spark.createDataFrame(
        side(predictions, TEST).limit(20).toArrow(), predictions.schema
    )
    preview.show(20, truncate=False)
    preview.select("predicted_label", "label").show(5, truncate=False)
    test_error = error_rate(predict(model, side(examples, TEST)))
    print(f"test error: {test_error}", *format_tree_rules(spark, model), sep="\n")
    return predictions.drop(*FEATURES).withColumn(
        "test_error", F.lit(test_error).cast("double")
    )


def feed_to_classifier(
    feed: DataFrame,
    keywords: WordList,
    word_lists: WordLists,
    output_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Ingest a stream of posts, score the records and train a tree, writing to a new folder.

    The stages write ``topic``, ``training_csv`` and the model, each reading the previous output.
    The CSV's ``id`` is the record offset, used as the join key from predictions back to posts.
    """
    spark = feed.sparkSession
    csv_path = f"{output_path}/training_csv"
    records = Ingest(spark, f"{output_path}/topic", keywords).catch_up(feed)

    training_rows = with_features(score_records_as_posts(records, word_lists))
    write_training_csv(training_rows.withColumn("id", F.col("record_offset")), csv_path)

    csv_rows = read_training_csv(spark, csv_path)
    lines = csv_rows.withColumns({"line_id": F.col("id"), "is_valid": F.lit(True)})
    predictions = train_from_lines(lines, f"{output_path}/", seed)
    joined = records.join(predictions, F.col("record_offset") == F.col("line_id"))
    return joined.select("post_id", "tag_pos", "label", "split_name", "predicted_label")

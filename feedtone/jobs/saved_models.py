"""Batch inference and inspection for saved models. These jobs never train or modify a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier import inspection
from feedtone.classifier.features import FEATURES, has_features
from feedtone.classifier.indexing import INDEXED_COLUMNS, IndexedModel
from feedtone.classifier.models import load_model, predict
from feedtone.storage.folders import Folder, creating


def apply_model(model_path: str, df: DataFrame, output_path: str) -> DataFrame:
    """Write each row's ``features`` and ``predicted_label`` to a new folder, and read it back.

    For a categorical tree the features are the saved category indices, with -1 for unseen values.
    Rows with a missing or non-finite value get nulls.
    """
    spark = df.sparkSession
    model = load_model(spark, model_path)
    feature_columns = INDEXED_COLUMNS if isinstance(model, IndexedModel) else FEATURES
    features = F.array(*feature_columns).cast("array<double>").alias("features")
    input_df = df.select("row_id", "label", *FEATURES)
    predictions = predict(model, input_df.filter(has_features()), features)
    result = predictions.unionByName(
        input_df.filter(~has_features().eqNullSafe(True)), True
    )
    result = result.drop(*FEATURES)
    with creating(Folder(spark, output_path)) as staging:
        result.write.parquet(staging.path)
    return spark.read.schema(result.schema).parquet(output_path)


def show_model(spark: SparkSession, model_path: str) -> None:
    """Print a saved tree's rules, followed by each parameter's value and description."""
    model = load_model(spark, model_path)
    print(*inspection.format_tree_rules(spark, model), sep="\n")
    for _, stage, param, value, description in inspection.params_table(
        spark, model
    ).collect():
        print(f"{stage}.{param} = {value}: {description}")

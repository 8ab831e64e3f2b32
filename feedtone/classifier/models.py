"""Shared classifier utilities: label indexing, prediction and model persistence.

Each model is an end-to-end ``PipelineModel`` from input columns to ``predicted_label``, so a saved
model is self-contained for inference. Categorical models are saved with their index table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier.indexing import CategoryIndex, IndexedModel
from feedtone.storage.folders import Folder, creating

INDEXED_LABEL = "indexed_label"

_INDEX_FOLDER = "feature_index"
_NULL_PREDICTION_SQL = (
    "SELECT *, double(NULL) AS leaf, string(NULL) AS predicted_label FROM __THIS__"
)


def label_summary(examples: DataFrame) -> list[Row]:
    """Return the total ``weight`` and ``n_examples`` per ``label``, sorted by descending weight."""
    totals = examples.groupBy("label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_examples")
    )
    return sorted(totals.collect(), key=lambda row: (-row.weight, row.label))


def create_null_model() -> PipelineModel:
    """Create a model that always predicts null, used when the training set is empty."""
    return PipelineModel([SQLTransformer(statement=_NULL_PREDICTION_SQL)])


def is_null_model(model: PipelineModel) -> bool:
    return not isinstance(model.stages[-1], IndexToString)


def fit(
    examples: DataFrame,
    labels: Sequence[str],
    stages: Iterable[Transformer | Estimator],
) -> PipelineModel:
    """Fit ``stages``, which must end in an ``INDEXED_LABEL`` classifier, and add a label decoder."""
    indexer = StringIndexerModel.from_labels(list(labels), "label", INDEXED_LABEL)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=list(labels)
    )
    return Pipeline(stages=[*stages, decoder]).fit(indexer.transform(examples))


def get_classifier(model: PipelineModel) -> Transformer:
    """Return the fitted classifier stage, such as the decision tree."""
    return model.stages[-2]


def predict(
    model: PipelineModel,
    df: DataFrame,
    *extra_cols: Column,
    into: str = "predicted_label",
) -> DataFrame:
    """Add the predicted label and ``extra_cols``, which may reference other model outputs."""
    predictions = model.transform(df)
    return predictions.select(
        *df.columns, *extra_cols, F.col("predicted_label").alias(into)
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model atomically to a new path."""
    with creating(Folder(spark, path)) as staging_dir:
        PipelineModel(model.stages).write().session(spark).save(staging_dir.path)
        if isinstance(model, IndexedModel):
            model.categories.index.write.parquet((staging_dir / _INDEX_FOLDER).path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    model_dir = Folder(spark, path)
    if not model_dir.exists():
        raise FileNotFoundError(f"model not found: {path}")
    model = PipelineModel.read().session(spark).load(path)
    if not (model_dir / _INDEX_FOLDER).exists():
        return model
    index = spark.read.schema(CategoryIndex.schema).parquet(
        (model_dir / _INDEX_FOLDER).path
    )
    return IndexedModel(model.stages, CategoryIndex(index))


def save_and_reload(
    spark: SparkSession, model: PipelineModel, path: str
) -> PipelineModel:
    """Save and reload the model, so downstream results verify that the saved copy is usable."""
    save_model(spark, model, path)
    return load_model(spark, path)

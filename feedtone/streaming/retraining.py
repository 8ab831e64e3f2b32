"""A streaming job that continuously retrains its decision tree classifier."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier.evaluation import accuracy
from feedtone.classifier.features import FEATURES, with_features
from feedtone.classifier.models import load_model, predict, save_model
from feedtone.classifier.splitting import TEST, TRAIN, side, with_split
from feedtone.classifier.trees import (
    reaggregate_examples,
    aggregate_examples,
    train_tree,
)
from feedtone.operators.deliveries import POSITION_SCHEMA, RECORD_POSITION
from feedtone.operators.scoring import score_records_as_posts
from feedtone.operators.word_lists import WordLists
from feedtone.sources.tables import create_local_table
from feedtone.storage.batch_folders import BatchFolders
from feedtone.storage.partitioned import UNPARTITIONED, PartitionedTable
from feedtone.storage.scratch import cached
from feedtone.streaming.job import StreamJob

_EXAMPLES_SCHEMA = (
    "split_name string, ratio_pos_words double, ratio_neg_words double, no_words int, "
    "no_chars int, label string, weight bigint"
)
_PREDICTIONS_SCHEMA = (
    f"{POSITION_SCHEMA}, label string, predicted_label string, model_version bigint"
)
_DECISIONS_SCHEMA = (
    "batch_id bigint, n_train bigint, n_test bigint, running_accuracy double, "
    "new_accuracy double, switched boolean, model_version bigint"
)


class PromotionDecision(NamedTuple):
    """A batch's candidate and current model accuracies, and the model version selected."""

    batch_id: int
    n_train: int
    n_test: int
    running_accuracy: float | None = None
    new_accuracy: float | None = None
    switched: bool = False
    model_version: int | None = None


class Retrainer(StreamJob):
    """Train a candidate model after every batch and promote it if it outperforms the current one.

    Records are labelled by the lexicon rule and merged into a table of weighted examples, so
    training never re-reads earlier text. The train/test split is keyed on text to keep duplicate
    posts in the same split, and both models are evaluated on the full test set. A promoted model
    is saved under its batch ID so a restarted job can load it. The selected model then classifies
    the batch.
    """

    reads = (*RECORD_POSITION, "record_value")

    def __init__(self, spark: SparkSession, output: str, word_lists: WordLists):
        super().__init__(spark, output)
        self.lists = word_lists
        self.examples = PartitionedTable(
            self.output / "examples", _EXAMPLES_SCHEMA, UNPARTITIONED
        )
        self.predictions = BatchFolders(
            self.output / "predictions", _PREDICTIONS_SCHEMA
        )
        self.decisions = BatchFolders(self.output / "decisions", _DECISIONS_SCHEMA)
        self.models = self.output / "models"
        self._loaded: dict[int, PipelineModel] = {}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.decisions.folder(batch_id).exists():
            return
        split_df = with_split(
            with_features(score_records_as_posts(batch_df, self.lists)), ["text"]
        )
        with cached(
            split_df.select(*RECORD_POSITION, "split_name", *FEATURES, "label")
        ) as features_df:
            examples_df = aggregate_examples(features_df, "split_name")
            self.examples.merge(
                examples_df, lambda df: reaggregate_examples(df, "split_name"), batch_id
            )
            decision = self._compete(batch_id)
            self.predictions.write(
                self._classify(features_df, decision.model_version), batch_id
            )
        self.decisions.write(
            create_local_table(self.spark, [decision], _DECISIONS_SCHEMA), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per batch with both models' accuracies and the selected model version."""
        return self.decisions.read()

    def _compete(self, batch_id: int) -> PromotionDecision:
        examples_df = self.examples.read()
        split_counts = dict(examples_df.groupBy("split_name").sum("weight").collect())
        n_train = split_counts.get(TRAIN, 0)
        n_test = split_counts.get(TEST, 0)
        saved_versions = [int(folder.name) for folder in self.models.glob("[0-9]*")]
        current_version = max((v for v in saved_versions if v < batch_id), default=None)
        if not n_train:
            return PromotionDecision(
                batch_id, n_train, n_test, model_version=current_version
            )

        # A batch replayed after its model was saved must reach the same promotion decision.
        already_promoted = batch_id in saved_versions
        candidate = (
            self._model(batch_id)
            if already_promoted
            else train_tree(side(examples_df, TRAIN))
        )
        test_df = side(examples_df, TEST)
        new_accuracy = accuracy(predict(candidate, test_df))
        current_accuracy = (
            None
            if current_version is None
            else accuracy(predict(self._model(current_version), test_df))
        )
        promote = (
            already_promoted
            or current_version is None
            or (n_test > 0 and new_accuracy > current_accuracy)
        )
        if promote and not already_promoted:
            save_model(self.spark, candidate, (self.models / str(batch_id)).path)
            self._loaded = {batch_id: candidate}
        version = batch_id if promote else current_version
        return PromotionDecision(
            batch_id, n_train, n_test, current_accuracy, new_accuracy, promote, version
        )

    def _classify(self, df: DataFrame, version: int | None) -> DataFrame:
        df = df.withColumn("model_version", F.lit(version).cast("bigint"))
        if version is None:
            return df.withColumn("predicted_label", F.lit(None).cast("string"))
        return predict(self._model(version), df)

    def _model(self, version: int) -> PipelineModel:
        if version not in self._loaded:
            self._loaded = {
                version: load_model(self.spark, (self.models / str(version)).path)
            }
        return self._loaded[version]

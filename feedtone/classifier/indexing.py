"""Index labels and feature values by descending frequency, in DataFrames of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.classifier.features import FEATURES, unpivot_features, filter_usable_rows
from feedtone.functions.measures import sums
from feedtone.operators.joins import fits_broadcast, join_lookup, numbers_fit_broadcast
from feedtone.operators.ordering import number_in_order
from feedtone.storage.scratch import materialize

INDEXED_COLUMNS = [f"indexed_{name}" for name in FEATURES]
UNSEEN_INDEX = -1
# Tree input columns: the same indexes, plus one final category for all unseen values.
CATEGORY_COLUMNS = [f"category_{name}" for name in FEATURES]


class CategoryIndex:
    """A materialized ``feature_index`` lookup table, applied by join rather than held in memory."""

    schema = "feature string, value_index int, feature_value double, n_rows bigint"

    def __init__(self, index: DataFrame):
        self.index = index
        self.sizes = dict.fromkeys(FEATURES, 0) | dict(
            index.groupBy("feature").count().collect()
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``INDEXED_COLUMNS`` and ``CATEGORY_COLUMNS`` to ``df``."""
        can_broadcast = numbers_fit_broadcast(2 * sum(self.sizes.values()))
        for name, indexed_col, category_col in zip(
            FEATURES, INDEXED_COLUMNS, CATEGORY_COLUMNS
        ):
            lookup = self.index.filter(F.col("feature") == name).select(
                "feature_value", "value_index"
            )
            df = join_lookup(
                df, lookup.toDF(name, indexed_col), name, "left", can_broadcast
            )
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": self.sizes[name] + 1}
            }
            category_id = F.coalesce(indexed_col, F.lit(self.sizes[name])).cast(
                "double"
            )
            df = df.select("*", category_id.alias(category_col, metadata=metadata))
        return df.withColumns(
            {name: F.coalesce(name, F.lit(UNSEEN_INDEX)) for name in INDEXED_COLUMNS}
        )


class IndexedModel(PipelineModel):
    """A pipeline model that encodes its input with ``categories`` before running its stages."""

    def __init__(self, stages: list[Transformer], categories: CategoryIndex):
        super().__init__(stages)
        self.categories = categories

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return super()._transform(self.categories.encode(dataset))


def label_index(df: DataFrame) -> DataFrame:
    """Index labels from 0 by descending frequency, breaking ties by ascending label."""
    index = _index_by_frequency(df.select("label").dropna())
    return index.select("label", F.col("value_index").alias("label_index"), "n_rows")


def feature_index(df: DataFrame) -> DataFrame:
    """Index each feature's values in the usable rows from 0, breaking ties by ascending value."""
    return _index_features(filter_usable_rows(df).withColumn("weight", F.lit(1)))


def build_category_index(examples: DataFrame) -> CategoryIndex:
    """Build and materialize a ``feature_index`` from weighted examples."""
    return CategoryIndex(materialize(_index_features(examples)))


def _index_features(examples: DataFrame) -> DataFrame:
    values = unpivot_features(examples, "weight").withColumnRenamed("weight", "n_rows")
    index = _index_by_count(
        values.groupBy("feature", "feature_value").agg(*sums("n_rows")), ["feature"]
    )
    return index.select("feature", "value_index", "feature_value", "n_rows")


def feature_vectors(df: DataFrame) -> DataFrame:
    """Encode each usable row as a label index and an array of four feature indexes."""
    df = filter_usable_rows(df).select(
        "row_id", "label", *(F.col(n).cast("double") for n in FEATURES)
    )
    labels = df.select(F.lit("label").alias("feature"), "label")
    values = unpivot_features(df).unionByName(labels, allowMissingColumns=True)
    index = materialize(_index_by_frequency(values, ["feature"]))
    can_broadcast = fits_broadcast(index)
    for name in ["label", *FEATURES]:
        lookup = index.filter(F.col("feature") == name).select(
            F.col("label" if name == "label" else "feature_value").alias(name),
            F.col("value_index").cast("double").alias(f"indexed_{name}"),
        )
        df = join_lookup(df, lookup, name, "inner", can_broadcast)
    vector = F.array(*(f"indexed_{name}" for name in FEATURES))
    return df.select("row_id", "indexed_label", vector.alias("features"))


def _index_by_frequency(
    values: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    return _index_by_count(
        values.groupBy(values.columns).agg(F.count("*").alias("n_rows")), partition_cols
    )


def _index_by_count(counts: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    sort_cols = [F.desc("n_rows"), *counts.drop("n_rows", *partition_cols).columns]
    indexed_df = number_in_order(counts, sort_cols, "value_index", partition_cols)
    return indexed_df.withColumn("value_index", F.col("value_index").cast("int"))

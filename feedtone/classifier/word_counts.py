"""Bag-of-words text classifier that does not require a lexicon."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtone.classifier.models import (
    INDEXED_LABEL,
    create_null_model,
    fit,
    label_summary,
)
from feedtone.functions.text import LETTERS_PATTERN
from feedtone.storage.scratch import checkpoint

# Number of feature hashing buckets, which bounds model size regardless of vocabulary size.
WORD_BUCKETS = 2**18
# Salt the group key so each label is aggregated across this many tasks instead of one.
_SHARDS = 64

_TOKENIZE_SQL = f"""
    SELECT *,
        transform(regexp_extract_all(text, '{LETTERS_PATTERN}', 0), run -> lower(run)) AS words
    FROM __THIS__
"""


def train_naive_bayes(df: DataFrame) -> PipelineModel:
    """Train multinomial naive Bayes to predict ``label`` from ``text``, in a single pass."""
    encoders = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
    ]
    encoded_df = PipelineModel(encoders).transform(df.select("text", "label"))
    # The model only needs total term counts per label, which count-weighted means preserve.
    shards = encoded_df.withColumn("shard", F.spark_partition_id() % _SHARDS).groupBy(
        "label", "shard"
    )
    mean_counts = Summarizer.mean(F.col("features")).alias("features")
    shard_means = checkpoint(shards.agg(mean_counts, F.count("*").alias("weight")))
    labels = [row.label for row in label_summary(shard_means)]
    if not labels:
        return create_null_model()
    model = fit(
        shard_means, labels, [NaiveBayes(labelCol=INDEXED_LABEL, weightCol="weight")]
    )
    return PipelineModel([*encoders, *model.stages])

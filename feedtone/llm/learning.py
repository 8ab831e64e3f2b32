"""Shared classifier utilities: text preprocessing, bounded sampling and model persistence."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm.frames import text_or_empty
from feedtone.storage.folders import Folder, creating

_MODEL_FILE = "model.json"


def sanitised_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty())


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, with their ``labels`` and a random key ``lot``.

    Both tables have a ``doc_id``, and all other columns of ``labels`` hold 0 or 1. Label rows
    containing a null are dropped, and conflicting labels for a document or text resolve to 1.
    Sampling depends only on the ids and the seed.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    feature_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    label_aggs = [
        F.max((F.col(name) != 0).cast("int")).alias(name) for name in label_cols
    ]
    valid_labels = labels.dropna().groupBy("doc_id").agg(*label_aggs)
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    shuffled = matched_labels.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id")
    ).orderBy("lot")
    sample = docs.join(F.broadcast(shuffled.limit(max_rows)), "doc_id")
    return sample.groupBy("text").agg(
        *(F.min(name).alias(name) for name in ("lot", *feature_cols)), *label_aggs
    )


def save_classifier(spark: SparkSession, model: Any, path: str) -> None:
    """Write the fields of a toxicity chain or a factorisation machine to a new folder as JSON."""
    with creating(Folder(spark, path)) as staging_dir:
        staging_dir.write_text(
            _MODEL_FILE, json.dumps(asdict(model), default=np.ndarray.tolist)
        )


def load_classifier_fields(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(Folder(spark, path).read_text(_MODEL_FILE))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

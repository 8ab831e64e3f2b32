"""Out-of-sample validation of decision trees: k-fold cross-validation and daily backtesting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import accumulate
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier.evaluation import n_correct, weighted_count_if
from feedtone.classifier.features import filter_usable_rows
from feedtone.classifier.inspection import extract_tree_nodes
from feedtone.classifier.models import predict, save_model
from feedtone.classifier.splitting import SEED, draw
from feedtone.classifier.trees import aggregate_examples, train_tree
from feedtone.functions.measures import POSITIVE
from feedtone.sources.tables import create_local_table
from feedtone.storage.folders import Folder
from feedtone.storage.scratch import checkpoint

DEPTHS = (2, 3, 5, 7, 10)
# Train trees concurrently, since one fit on aggregated examples rarely saturates the cluster.
CONCURRENT_FITS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def tune_max_depth(
    df: DataFrame,
    model_path: str,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate each depth, then refit on all usable rows at the best one and save the model.

    Trees grow greedily, so a shallow tree is a truncated deep one and one fit per fold is enough.
    """
    spark = df.sparkSession
    Folder(spark, model_path).require_absent()
    folds_df = filter_usable_rows(df).withColumn(
        "fold", draw(["row_id"], n_folds, seed)
    )
    examples = checkpoint(aggregate_examples(folds_df, "fold"))

    def count_correct_by_depth(fold: int) -> dict[int, int]:
        model = train_tree(examples.filter(F.col("fold") != fold), max(depths), seed)
        predictions = predict_at_depths(
            model, examples.filter(F.col("fold") == fold), depths
        )
        return dict(predictions.groupBy("max_depth").agg(n_correct()).collect())

    results = _run_concurrently(spark, count_correct_by_depth, range(n_folds))
    correct_counts = {
        depth: sum(result.get(depth, 0) for result in results)
        for depth in sorted(depths)
    }
    best_depth = max(correct_counts, key=correct_counts.get)
    save_model(spark, train_tree(examples, best_depth, seed), model_path)

    n_rows = examples.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    return create_local_table(
        spark,
        [
            (depth, n_rows, n, n / n_rows if n_rows else None, depth == best_depth)
            for depth, n in correct_counts.items()
        ],
        "max_depth int, n_rows bigint, n_correct bigint, accuracy double, is_best boolean",
    )


def predict_at_depths(
    model: PipelineModel, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Predict each row once per ``max_depth``, using the tree truncated to that depth."""
    spark = df.sparkSession
    nodes = extract_tree_nodes(spark, model)
    leaf_ids = [node.node_id for node in nodes.values() if node.feature is None]
    # Right-shifting a node ID by one bit gives its parent's ID.
    label_rows = [
        (
            float(leaf),
            depth,
            nodes[leaf_id >> max(leaf_id.bit_length() - 1 - depth, 0)].label,
        )
        for leaf, leaf_id in enumerate(leaf_ids)
        for depth in depths
    ]
    lookup = create_local_table(
        spark, label_rows, "leaf double, max_depth int, predicted_label string"
    )
    leaf_assignments = model.transform(df).select(*df.columns, "leaf")
    return leaf_assignments.join(lookup, "leaf").drop("leaf")


def daily_backtest(df: DataFrame, seed: int = SEED) -> DataFrame:
    """For each ``day`` after the first, evaluate a tree trained on all earlier days."""
    spark, day = df.sparkSession, F.col("day")
    examples = checkpoint(aggregate_examples(df, "day"))
    daily_counts = examples.groupBy("day").agg(
        F.sum("weight").alias("n_test"),
        weighted_count_if(F.col("label") == POSITIVE).alias("n_positive"),
    )
    days = sorted(daily_counts.collect())

    def count_correct_for_day(test_day: date) -> int:
        model = train_tree(examples.filter(day < test_day), seed=seed)
        return (
            predict(model, examples.filter(day == test_day)).agg(n_correct()).first()[0]
        )

    correct_counts = _run_concurrently(
        spark, count_correct_for_day, (row.day for row in days[1:])
    )
    train_counts = accumulate(row.n_test for row in days)
    return create_local_table(
        spark,
        [
            (row.day, n_train, row.n_test, row.n_positive, n, n / row.n_test)
            for row, n_train, n in zip(days[1:], train_counts, correct_counts)
        ],
        "day date, n_train bigint, n_test bigint, n_positive bigint, "
        "n_correct bigint, accuracy double",
    )


def _run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        # Wrap each call so its thread gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

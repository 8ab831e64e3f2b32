"""Inspection utilities for trained models. Result sizes are bounded by the size of the tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier.evaluation import n_correct
from feedtone.classifier.features import FEATURES
from feedtone.classifier.indexing import IndexedModel
from feedtone.classifier.models import get_classifier, is_null_model, predict
from feedtone.sources.tables import create_local_table
from feedtone.storage.scratch import scratch_folder, scratch_scope

_OTHER_VALUES = "any unseen value"


@dataclass(frozen=True)
class Node:
    """A decision tree node. The root has ID 1; node n has children 2n (left) and 2n + 1 (right)."""

    node_id: int
    n_rows: int
    label: str
    gini: float
    feature: str | None = None
    threshold: float | None = None
    left_values: list[float] | None = None
    unseen_go_left: bool = False


def extract_tree_nodes(spark: SparkSession, model: PipelineModel) -> dict[int, Node]:
    """Return the tree's nodes in pre-order, keyed by ID.

    PySpark only exposes the tree structure through the saved model's data table.
    """
    if is_null_model(model):
        return {}
    with scratch_scope():
        path = scratch_folder(spark).path
        get_classifier(model).write().session(spark).save(path)
        nodes_df = spark.read.parquet(f"{path}/data")
        if isinstance(model, IndexedModel):
            nodes_df = nodes_df.join(
                _left_split_values(nodes_df, model.categories.index), "id", "left"
            )
        rows_by_id = {row.id: row for row in nodes_df.collect()}
    labels = model.stages[-1].getLabels()

    def traverse(saved_id: int, node_id: int) -> Iterator[Node]:
        row = rows_by_id[saved_id]
        summary = (
            node_id,
            round(sum(row.impurityStats)),
            labels[int(row.prediction)],
            row.impurity,
        )
        if row.leftChild < 0:
            yield Node(*summary)
            return
        feature_idx, split_values, _ = row.split
        if isinstance(model, IndexedModel):
            yield Node(
                *summary,
                FEATURES[feature_idx],
                None,
                row.known,
                len(row.known) < len(split_values),
            )
        else:
            yield Node(*summary, FEATURES[feature_idx], threshold=split_values[0])
        yield from traverse(row.leftChild, 2 * node_id)
        yield from traverse(row.rightChild, 2 * node_id + 1)

    return {node.node_id: node for node in traverse(0, 1)}


def _left_split_values(nodes_df: DataFrame, index: DataFrame) -> DataFrame:
    """Decode the left-branch categories of each internal node ``id`` to sorted ``known`` values."""
    left_categories = nodes_df.select(
        "id",
        F.get(F.lit(FEATURES), "split.featureIndex").alias("feature"),
        F.explode("split.leftCategoriesOrThreshold").alias("value_index"),
    )
    values = F.sort_array(F.collect_list("feature_value")).alias("known")
    return (
        left_categories.join(index, ["feature", "value_index"])
        .groupBy("id")
        .agg(values)
    )


def evaluate_nodes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return a categorical tree's nodes with weighted counts of rows and correct predictions."""
    spark = examples.sparkSession
    nodes = extract_tree_nodes(spark, model)
    leaves = [node for node in nodes.values() if node.feature is None]
    by_leaf = predict(model, examples, F.col("leaf")).groupBy("leaf")
    row_counts, correct_counts = Counter(), Counter()
    for leaf, row_count, correct_count in by_leaf.agg(
        F.sum("weight"), n_correct()
    ).collect():
        node_id = leaves[int(leaf)].node_id
        while node_id:
            row_counts[node_id] += row_count
            correct_counts[node_id] += correct_count
            node_id //= 2
    labels = {leaf.node_id: leaf.label for leaf in leaves}
    rows = [
        (
            n,
            node.feature,
            node.left_values,
            labels.get(n),
            row_counts[n],
            correct_counts[n],
        )
        for n, node in nodes.items()
    ]
    schema = (
        "node_id int, feature string, left_values array<double>, predicted_label string, "
        "n_lines bigint, n_correct bigint"
    )
    return create_local_table(spark, rows, schema)


def node_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a numeric tree's splits and leaves with the training row count at each node."""
    rows = [
        (node.node_id, node.feature, node.threshold, node.n_rows, node.label, node.gini)
        for node in extract_tree_nodes(spark, model).values()
    ]
    schema = (
        "node_id int, feature string, threshold double, n_rows bigint, "
        "predicted_label string, gini double"
    )
    return create_local_table(spark, rows, schema)


def format_tree_rules(spark: SparkSession, model: PipelineModel) -> list[str]:
    """Format a tree as nested if/else rules with feature names, values and labels."""
    nodes = extract_tree_nodes(spark, model)

    def format_subtree(node: Node, indent: str) -> Iterator[str]:
        if node.feature is None:
            yield f"{indent}predict {node.label} ({node.n_rows} rows, gini {node.gini:.3f})"
            return
        yield f"{indent}if {node.feature} {_format_split_condition(node)}:"
        yield from format_subtree(nodes[2 * node.node_id], indent + "  ")
        yield f"{indent}else:"
        yield from format_subtree(nodes[2 * node.node_id + 1], indent + "  ")

    return list(format_subtree(nodes[1], "")) if nodes else []


def _format_split_condition(node: Node) -> str:
    if node.left_values is None:
        return f"<= {node.threshold}"
    values = [str(value).removesuffix(".0") for value in node.left_values]
    return f"in {{{', '.join(values + [_OTHER_VALUES] * node.unseen_go_left)}}}"


def rule_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the ``format_tree_rules`` output as a DataFrame with 1-based line numbers."""
    numbered_lines = enumerate(format_tree_rules(spark, model), start=1)
    return create_local_table(spark, numbered_lines, "line_no int, line string")


def params_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """List each pipeline stage's params with their values (null if unset) and descriptions."""
    rows = [
        (
            stage_no,
            type(stage).__name__,
            param.name,
            str(stage.getOrDefault(param)) if stage.isDefined(param) else None,
            param.doc,
        )
        for stage_no, stage in enumerate(model.stages, start=1)
        for param in stage.params
    ]
    schema = (
        "stage_no int, stage string, setting string, value string, explanation string"
    )
    return create_local_table(spark, rows, schema)

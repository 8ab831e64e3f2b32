"""Classifier tests: holdout accuracy against the lexicon baseline, and decision tree invariants."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from feedtone.classifier import experiments, inspection, trees, validation
from feedtone.classifier.features import FEATURES, filter_usable_rows
from feedtone.classifier.indexing import (
    INDEXED_COLUMNS,
    build_category_index,
    feature_index,
)
from feedtone.classifier.models import (
    INDEXED_LABEL,
    get_classifier,
    fit,
    load_model,
    predict,
    save_and_reload,
)
from feedtone.classifier.splitting import split_features
from feedtone.classifier.word_counts import train_naive_bayes
from feedtone.plans import models, training_data
from feedtone.plans.common_sql import WITH_POSTS, WITH_RECORDS
from feedtone.plans.dataset import Dataset
from feedtone.plans.training_data_sql import LOAD_TRAINING_CSV
from feedtone.sources.tables import SCHEMAS, create_local_table
from tests.support import assert_tables_equal, query, to_sorted_rows, write_tables


def load_usable_rows(data_dir: str) -> pd.DataFrame:
    pdf = query(data_dir, "FROM training_rows").to_pandas()
    return pdf[pdf.label.notna() & pdf[FEATURES].map(math.isfinite).all(axis=1)]


def join_with_features(result_df, data_dir: str) -> pd.DataFrame:
    """Join the result to its features, asserting that each usable row appears exactly once."""
    result_pdf = result_df.toPandas()
    usable_pdf = load_usable_rows(data_dir)
    joined_pdf = result_pdf.merge(usable_pdf, on=["row_id", "label"], validate="1:1")
    assert len(joined_pdf) == len(result_pdf) == len(usable_pdf)
    return joined_pdf


def rule_based_accuracy(pdf: pd.DataFrame) -> float:
    is_positive = pdf.ratio_pos_words >= pdf.ratio_neg_words
    return (is_positive.map({True: "positive", False: "negative"}) == pdf.label).mean()


def holdout_accuracy(
    pdf: pd.DataFrame, prediction_col: str = "predicted_label"
) -> float:
    test_pdf = pdf[pdf.split_name == "test"]
    return (test_pdf[prediction_col] == test_pdf.label).mean()


def majority_class_share(pdf: pd.DataFrame) -> float:
    return pdf.label[pdf.split_name == "test"].value_counts(normalize=True).max()


def assert_train_split_ratio(pdf: pd.DataFrame) -> None:
    n_train = (pdf.split_name == "train").sum()
    assert set(pdf.split_name) <= {"train", "test"}
    assert abs(n_train - 0.7 * len(pdf)) <= 4 * math.sqrt(0.21 * len(pdf))


def assert_model_accuracy(pdf: pd.DataFrame, prediction_col: str, slack: float) -> None:
    assert_train_split_ratio(pdf)
    assert set(pdf[prediction_col]) <= set(pdf.label[pdf.split_name == "train"])
    assert pdf.groupby(FEATURES)[prediction_col].nunique().max() == 1
    if len(pdf) >= 2000:
        assert holdout_accuracy(pdf, prediction_col) >= rule_based_accuracy(pdf) - slack


def training_rows(spark, rows):
    """Create a training DataFrame from tuples of feature values and a label."""
    rows_with_ids = [(row_id, 0, "", *row) for row_id, row in enumerate(rows)]
    return create_local_table(spark, rows_with_ids, SCHEMAS["training_rows"])


def test_split_preserves_rows_and_train_ratio_per_label(spark, data_dir):
    split_df = training_data.train_test_split(spark, data_dir)
    expected_sql = """
        SELECT row_id, if(isnan(ratio_pos_words), NULL, ratio_pos_words) AS ratio_pos_words,
               if(isnan(ratio_neg_words), NULL, ratio_neg_words) AS ratio_neg_words,
               no_words, no_chars, label
        FROM training_rows"""
    assert_tables_equal(split_df.drop("split_name"), query(data_dir, expected_sql))
    pdf = split_df.toPandas()
    assert_train_split_ratio(pdf)
    for _, label_pdf in pdf.groupby("label", dropna=False):
        assert_train_split_ratio(label_pdf)


def test_split_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    df = Dataset(spark, sample_dir).table("training_rows")
    assert_tables_equal(split_features(df.repartition(7)), split_features(df))
    assert to_sorted_rows(split_features(df, seed=1)) != to_sorted_rows(
        split_features(df)
    )


def test_numeric_tree(spark, data_dir):
    pdf = join_with_features(models.train_numeric_tree(spark, data_dir), data_dir)
    assert_model_accuracy(pdf, "predicted_label", slack=0.05)
    assert pdf.leaf_id.nunique() <= 32
    assert pdf.groupby(FEATURES).leaf_id.nunique().max() == 1
    for _, leaf_pdf in pdf[pdf.split_name == "train"].groupby("leaf_id"):
        (predicted_label,) = set(leaf_pdf.predicted_label)
        assert (
            leaf_pdf.label == predicted_label
        ).sum() == leaf_pdf.label.value_counts().max()


def test_metrics_match_tree_predictions(spark, data_dir):
    counts_sql = """
        WITH test AS (FROM predicted WHERE split_name = 'test')
        SELECT label, count(*) AS n_rows,
               (SELECT count(*) FROM test WHERE test.label = p.label) AS n_test,
               (SELECT count(*) FROM test WHERE predicted_label = p.label) AS n_predicted,
               count(*) FILTER (split_name = 'test' AND predicted_label = label) AS n_correct,
               (SELECT avg((label != predicted_label)::INT) FROM test) AS test_error
        FROM predicted AS p GROUP BY label"""
    metrics_sql = f"""
        SELECT * EXCLUDE (test_error), n_correct / nullif(n_predicted, 0) AS label_precision,
               n_correct / nullif(n_test, 0) AS label_recall, test_error
        FROM ({counts_sql})"""
    predictions_df = models.train_numeric_tree(spark, data_dir)
    assert_tables_equal(
        models.tree_test_metrics(spark, data_dir),
        query(data_dir, metrics_sql, predicted=predictions_df),
    )


def test_unseen_values_are_counted_and_classified(spark, data_dir):
    pdf = join_with_features(models.tree_unseen_categories(spark, data_dir), data_dir)
    assert_model_accuracy(pdf, "predicted_label", slack=0.15)
    train_pdf = pdf[pdf.split_name == "train"]
    n_unseen = sum(~pdf[name].isin(train_pdf[name]) for name in FEATURES)
    assert n_unseen.max() > 0
    assert (pdf.n_unseen == n_unseen).all()


def test_high_cardinality_features_get_distinct_category_indices(spark):
    cardinality = 101_000 // len(FEATURES)
    df = spark.range(cardinality).selectExpr(
        *(f"id AS {name}" for name in FEATURES), "string(id % 2) AS label"
    )
    examples_df = trees.prepare_training_examples(df)
    model = trees.train_categorical_tree(
        examples_df, build_category_index(examples_df), max_depth=1
    )
    predictions_df = predict(
        model, df, (F.array(*INDEXED_COLUMNS) == F.array(*FEATURES)).alias("is_own")
    )
    assert (
        predictions_df.where("is_own AND predicted_label = label").count()
        == cardinality
    )


def test_tree_supports_high_cardinality_labels(spark):
    rare_label_rows = [(0.0, 0.0, i, 1, f"stray {i}") for i in range(149)]
    df = training_rows(spark, rare_label_rows + [(1.0, 0.0, 1, 1, "usual")] * 99)
    model = trees.train_tree(trees.prepare_training_examples(df))
    assert get_classifier(model).numClasses == 150
    assert predict(model, df).where("predicted_label = 'usual'").count() == 99


def test_saved_model_includes_feature_index(spark, awkward_dir, tmp_path):
    df = Dataset(spark, awkward_dir).table("training_rows")
    examples_df = trees.prepare_training_examples(df)
    model = trees.train_categorical_tree(examples_df, build_category_index(examples_df))
    reloaded = save_and_reload(spark, model, str(tmp_path / "model"))
    assert_tables_equal(reloaded.categories.index, feature_index(df))


def test_saved_model_encodes_features_with_saved_index(spark, data_dir):
    def build_index_sql(name: str) -> str:
        return f"""coalesce((SELECT number FROM (
            SELECT {name} AS value, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS number
            FROM valid GROUP BY {name}) WHERE value = {name}), -1)::DOUBLE"""

    result_df = models.apply_saved_model(spark, data_dir)
    expected_sql = f"""
        WITH valid AS (FROM ({LOAD_TRAINING_CSV}) WHERE is_valid)
        SELECT row_id, label, CASE WHEN {" AND ".join(f"isfinite({name})" for name in FEATURES)}
            THEN [{", ".join(map(build_index_sql, FEATURES))}] END AS features
        FROM training_rows"""
    assert_tables_equal(
        result_df.drop("predicted_label"), query(data_dir, expected_sql)
    )
    assert result_df.where("isnull(features) != isnull(predicted_label)").isEmpty()
    pdf = join_with_features(result_df.dropna(), data_dir)
    accuracy = (pdf.label == pdf.predicted_label).mean()
    assert len(pdf) < 2000 or accuracy > rule_based_accuracy(pdf) - 0.15


def test_saved_model_node_counts_match_split_rules(spark, data_dir, capsys):
    nodes = {
        node.node_id: node
        for node in models.inspect_saved_model(spark, data_dir).collect()
    }

    def verify_subtree(node, pdf: pd.DataFrame) -> int:
        if node.feature is None:
            n_correct = (pdf.label == node.predicted_label).sum()
        else:
            assert node.predicted_label is None
            assert node.left_values == sorted(set(node.left_values))
            left_mask = pdf[node.feature].isin(node.left_values)
            n_correct = verify_subtree(nodes.pop(2 * node.node_id), pdf[left_mask])
            n_correct += verify_subtree(
                nodes.pop(2 * node.node_id + 1), pdf[~left_mask]
            )
        assert (node.n_lines, node.n_correct) == (len(pdf), n_correct) and len(pdf) > 0
        return n_correct

    valid_pdf = query(
        data_dir, f"FROM ({LOAD_TRAINING_CSV}) WHERE is_valid"
    ).to_pandas()
    verify_subtree(nodes.pop(1), valid_pdf)
    assert not nodes and ".maxDepth = 5: Maximum depth" in capsys.readouterr().out


def test_tree_and_forest(spark, data_dir):
    pdf = join_with_features(models.compare_tree_and_forest(spark, data_dir), data_dir)
    assert_model_accuracy(pdf, "tree_label", slack=0.05)
    assert_model_accuracy(pdf, "forest_label", slack=0.05)
    assert pdf.forest_confidence.between(1 / pdf.label.nunique(), 1).all()
    assert pdf.groupby(FEATURES).forest_confidence.nunique().max() == 1


def test_node_statistics_match_training_rows(spark, data_dir):
    nodes = {
        node.node_id: node for node in models.tree_nodes(spark, data_dir).collect()
    }
    usable_pdf = load_usable_rows(data_dir)
    visited, n_correct = set(), 0
    stack = [(1, usable_pdf)]
    while stack:
        node_id, node_pdf = stack.pop()
        node, label_counts = nodes[node_id], node_pdf.label.value_counts()
        visited.add(node_id)
        assert node.n_rows == len(node_pdf) > 0
        assert label_counts[node.predicted_label] == label_counts.max()
        assert node.gini == pytest.approx(
            1 - ((label_counts / len(node_pdf)) ** 2).sum()
        )
        if node.feature is None:
            assert node.threshold is None
            n_correct += label_counts.max()
        else:
            left_mask = node_pdf[node.feature] <= node.threshold
            stack += [
                (2 * node_id, node_pdf[left_mask]),
                (2 * node_id + 1, node_pdf[~left_mask]),
            ]
    assert visited == set(nodes) and max(nodes) <= 63
    assert n_correct / len(usable_pdf) >= rule_based_accuracy(usable_pdf) - 0.03


def test_weighted_examples_produce_same_tree_as_raw_rows(spark):
    ratio_grid = [(pos / 4, neg / 4) for pos in range(4) for neg in range(4)]
    df = training_rows(
        spark,
        [
            (
                pos,
                neg,
                1,
                1,
                "positive" if (pos >= neg) == (copy_idx % 7 > 0) else "negative",
            )
            for i, (pos, neg) in enumerate(ratio_grid)
            for copy_idx in range(3 + i * i)
        ],
    )
    weighted_model = trees.train_tree(trees.prepare_training_examples(df))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeClassifier(labelCol=INDEXED_LABEL),
    ]
    reference = fit(df, weighted_model.stages[-1].getLabels(), stages)
    assert inspection.format_tree_rules(
        spark, weighted_model
    ) == inspection.format_tree_rules(spark, reference)


def test_tree_rules_show_feature_names_values_and_labels(spark):
    rows = [
        (0.0, 0.0, size, 1, "short" if size in (2, 10) else "long")
        for size in (2, 5, 10, 10)
    ]
    examples_df = trees.prepare_training_examples(training_rows(spark, rows))
    model = trees.train_categorical_tree(examples_df, build_category_index(examples_df))
    assert inspection.format_tree_rules(spark, model) == [
        "if no_words in {2, 10}:",
        "  predict short (3 rows, gini 0.000)",
        "else:",
        "  predict long (1 rows, gini 0.000)",
    ]


def test_tree_debug_text_describes_full_binary_tree(spark, sample_dir):
    numbered_lines = sorted(models.tree_debug_text(spark, sample_dir).collect())
    lines = [line.strip() for _, line in numbered_lines]
    n_splits = sum(line.startswith("if ") for line in lines)
    assert n_splits == lines.count("else:") > 0
    assert sum(line.startswith("predict ") for line in lines) == n_splits + 1


def test_saved_model_preserves_params(spark, sample_dir):
    rows = models.model_settings(spark, sample_dir).collect()
    params = {
        row.setting: row.value for row in rows if row.stage.startswith("DecisionTree")
    }
    assert (params["maxDepth"], params["maxBins"], params["impurity"]) == (
        "5",
        "32",
        "gini",
    )
    assert params["thresholds"] is None
    assert all(row.explanation for row in rows)


@pytest.mark.parametrize("kind", ["numeric", "categorical", "words"])
def test_reloaded_model_matches_original_on_unlabeled_data(
    spark, awkward_dir, tmp_path, kind
):
    df = filter_usable_rows(Dataset(spark, awkward_dir).table("training_rows")).dropna(
        subset="text"
    )
    examples_df = trees.prepare_training_examples(df)
    model = {
        "numeric": lambda: trees.train_tree(examples_df),
        "categorical": lambda: trees.train_categorical_tree(
            examples_df, build_category_index(examples_df)
        ),
        "words": lambda: train_naive_bayes(df),
    }[kind]()
    reloaded = save_and_reload(spark, model, str(tmp_path / "model"))
    assert_tables_equal(
        predict(reloaded, df.drop("label")), predict(model, df.drop("label"))
    )
    with pytest.raises(FileExistsError):
        save_and_reload(spark, model, str(tmp_path / "model"))


def test_models_train_on_small_single_class_dataset(spark, tmp_path):
    df = training_rows(spark, [(i / 10, 0.0, i, i, "only") for i in range(6)])
    numeric_tree_df = experiments.run_numeric_tree(df, str(tmp_path / "tree"))
    naive_bayes_df = experiments.run_word_count_classifier(df, str(tmp_path / "words"))
    for result_df in (
        numeric_tree_df,
        naive_bayes_df,
        experiments.evaluate_unseen_categories(df),
    ):
        assert [row.predicted_label for row in result_df.collect()] == ["only"] * 6


@pytest.mark.parametrize(
    "plan",
    [
        models.train_tree_from_csv,
        models.apply_saved_model,
        models.inspect_saved_model,
        models.train_numeric_tree,
        models.tree_unseen_categories,
        models.tree_test_metrics,
        models.compare_tree_and_forest,
        models.word_count_classifier,
        models.tree_nodes,
        models.tree_debug_text,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()))).isEmpty()


def test_cross_validation_selects_and_saves_best_depth(spark, data_dir, tmp_path):
    df = Dataset(spark, data_dir).table("training_rows")
    path = str(tmp_path / "model")
    metrics_pdf = (
        validation.tune_max_depth(df, path).toPandas().sort_values("max_depth")
    )
    usable_pdf = load_usable_rows(data_dir)
    best = metrics_pdf.loc[metrics_pdf.n_correct.idxmax()]
    assert list(metrics_pdf.max_depth) == [2, 3, 5, 7, 10]
    assert set(metrics_pdf.n_rows) == {len(usable_pdf)}
    assert list(metrics_pdf.max_depth[metrics_pdf.is_best]) == [best.max_depth]
    assert (
        best.accuracy
        == best.n_correct / best.n_rows
        >= rule_based_accuracy(usable_pdf) - 0.03
    )
    assert get_classifier(load_model(spark, path)).getMaxDepth() == best.max_depth


def test_truncated_tree_matches_shallow_tree_predictions(spark, sample_dir):
    examples_df = trees.prepare_training_examples(
        Dataset(spark, sample_dir).table("training_rows")
    )
    truncated_df = validation.predict_at_depths(
        trees.train_tree(examples_df, 10), examples_df, [2, 5, 10]
    )
    for depth in (2, 5, 10):
        shallow_df = predict(trees.train_tree(examples_df, depth), examples_df)
        assert_tables_equal(
            truncated_df.where(F.col("max_depth") == depth).select(shallow_df.columns),
            shallow_df,
        )


def test_word_count_classifier_beats_majority_class_baseline(spark, sample_dir):
    result_df = models.word_count_classifier(spark, sample_dir)
    expected_sql = "SELECT row_id, label FROM training_rows WHERE text IS NOT NULL AND label IS NOT NULL"
    assert_tables_equal(
        result_df.select("row_id", "label"), query(sample_dir, expected_sql)
    )
    pdf = result_df.toPandas()
    assert_train_split_ratio(pdf)
    assert holdout_accuracy(pdf) >= majority_class_share(pdf) + 0.05


def test_naive_bayes_matches_reference_and_ignores_word_order_and_case(spark):
    labeled_texts = [
        ("sunny warm", "up"),
        ("warm", "up"),
        ("", "up"),
        ("cold wet cold", "down"),
    ] * 3
    df = create_local_table(
        spark, labeled_texts, "text string, label string"
    ).repartition(5)
    model = train_naive_bayes(df)
    reference = fit(
        df, ["up", "down"], [*model.stages[:2], NaiveBayes(labelCol=INDEXED_LABEL)]
    )
    assert get_classifier(model).pi.toArray() == pytest.approx(
        get_classifier(reference).pi.toArray()
    )
    assert (
        abs(
            get_classifier(model).theta.values - get_classifier(reference).theta.values
        ).max()
        < 1e-9
    )

    test_texts = ["cold wet", "WET\n\tCold1", "", "42 unheard"]
    predictions_df = predict(
        model, create_local_table(spark, zip(test_texts), "text string")
    )
    assert [row.predicted_label for row in predictions_df.collect()] == [
        "down",
        "down",
        "up",
        "up",
    ]


def test_tree_from_csv(spark, data_dir, capsys):
    result_pdf = models.train_tree_from_csv(spark, data_dir).toPandas()
    valid_pdf = query(
        data_dir, f"FROM ({LOAD_TRAINING_CSV}) WHERE is_valid"
    ).to_pandas()
    pdf = result_pdf.merge(valid_pdf, on=["line_id", "label"], validate="1:1")
    assert len(pdf) == len(result_pdf) == len(valid_pdf)
    assert_model_accuracy(pdf, "predicted_label", slack=0.15)
    (test_error,) = set(pdf.test_error)
    assert test_error == pytest.approx(1 - holdout_accuracy(pdf))
    stdout = capsys.readouterr().out
    assert f"test error: {test_error}" in stdout and "predict " in stdout
    printed_tables = re.findall(
        r"(?m)^\+[-+]+\n\|.*\n\+[-+]+\n((?:\|.*\n)*)\+[-+]+$", stdout
    )
    n_test = (pdf.split_name == "test").sum()
    assert [table.count("\n") for table in printed_tables] == [
        10,
        min(n_test, 20),
        min(n_test, 5),
    ]
    n_invalid = query(data_dir, "FROM training_lines").num_rows - len(valid_pdf)
    assert f"invalid lines left out: {n_invalid}\n" in stdout


def test_feed_to_classifier(spark, data_dir):
    result_df = models.feed_to_classifier(spark, data_dir)
    expected_sql = f"""{WITH_POSTS}
        SELECT post_id, (generate_subscripts(hashtags, 1) - 1)::INTEGER AS tag_pos, label
        FROM posts SEMI JOIN matches USING (row_no)"""
    assert_tables_equal(
        result_df.select("post_id", "tag_pos", "label"), query(data_dir, expected_sql)
    )
    pdf = result_df.toPandas()
    assert_train_split_ratio(pdf)
    assert holdout_accuracy(pdf) >= 0.85


def test_daily_backtest(spark, data_dir):
    result_df = models.daily_retrain_backtest(spark, data_dir)
    expected_sql = f"""{WITH_RECORDS}
        SELECT published_at::DATE AS day,
               (sum(count(*)) OVER (ORDER BY day) - count(*))::BIGINT AS n_train,
               count(*) AS n_test, count(*) FILTER (label = 'positive') AS n_positive
        FROM records GROUP BY day QUALIFY n_train > 0"""
    assert_tables_equal(
        result_df.drop("n_correct", "accuracy"), query(data_dir, expected_sql)
    )
    for row in result_df.collect():
        assert row.accuracy == row.n_correct / row.n_test
        assert row.accuracy >= 0.9 or row.n_train < 2000


def test_models_meet_stricter_accuracy_thresholds_on_large_dataset(spark, large_dir):
    unseen_pdf = join_with_features(
        models.tree_unseen_categories(spark, large_dir), large_dir
    )
    assert_model_accuracy(unseen_pdf, "predicted_label", slack=0.08)

    lines_pdf = query(large_dir, LOAD_TRAINING_CSV).to_pandas()
    csv_tree_pdf = (
        models.train_tree_from_csv(spark, large_dir).toPandas().merge(lines_pdf)
    )
    assert_model_accuracy(csv_tree_pdf, "predicted_label", slack=0.08)

    naive_bayes_pdf = models.word_count_classifier(spark, large_dir).toPandas()
    assert (
        holdout_accuracy(naive_bayes_pdf)
        >= majority_class_share(naive_bayes_pdf) + 0.12
    )

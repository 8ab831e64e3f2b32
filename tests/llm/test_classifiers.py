"""Test the accuracy of the toxicity classifier chain and factorisation machine on held-out data."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedtone.llm import plans, quality, toxicity, words
from feedtone.llm.learning import labelled_sample, save_classifier
from feedtone.llm.tables import SCHEMAS, read_corpus_table
from feedtone.sources.tables import create_local_table
from tests.llm.support import (
    bag,
    documents,
    keeps_clashing_columns,
    random_words,
    with_clashing_columns,
)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, "?!"),
    (3, "twice"),
    (3, "twice"),
    (4, "long text " * 300_000),
]


@pytest.fixture(scope="module")
def chain(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_chain_from_keywords(docs, labels.filter("doc_id % 4 != 0"))


def test_chain_has_high_recall_and_low_false_positive_rate(spark, large_dir, chain):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(docs, chain).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = dict(
        scored.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


@pytest.mark.xfail(
    strict=True, reason="recall is 0.80: some languages have only five examples"
)
def test_chain_reaches_target_recall_with_small_training_set(
    spark, sample_dir, large_dir
):
    train_tables, eval_tables = (
        [read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")]
        for data_dir in (sample_dir, large_dir)
    )
    unseen_docs = eval_tables[0].join(train_tables[0], "text", "anti")
    scored = toxicity.score_toxicity(
        unseen_docs, toxicity.train_chain_from_keywords(*train_tables)
    )
    by_label = scored.join(eval_tables[1], "doc_id").groupBy("toxic")
    rejection_rates = dict(by_label.agg(F.avg(F.col("rejected").cast("int"))).collect())
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.01


@pytest.mark.parametrize("letters", ["abcdef", "éaçèob", "абвгде", "日本語文字列"])
def test_stem_length_counts_characters_in_any_script(letters):
    forms = [
        letters,
        letters[:4],
        letters[:4] + letters[0],
        letters[:3] + letters[4],
        letters[:3],
    ]
    hashes, _ = words.hash_words_and_stems(pa.array([" ".join(forms).upper()]), 4)
    assert (hashes[1::2] == hashes[1]).tolist() == [True, True, True, False, False]


def test_chain_scores_edge_case_documents_without_truncation(spark, chain):
    # The abusive text is synthetic test data.
    toxic_rows = [
        (5, "“IDIOT”, you moron—loser!"),
        (6, "calm " * 20_000 + "worthless pathetic scum"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCS + toxic_rows))
    scored = toxicity.score_toxicity(docs, chain).collect()
    assert [row.doc_id for row in scored if row.rejected] == [5, 6]
    assert scored[0][1:] == scored[1][1:] and scored[3] == scored[4]
    assert (
        scored[6].p_insult > scored[6].p_contempt
        and scored[7].p_contempt > scored[7].p_insult
    )
    clean_rows = toxicity.drop_toxic(docs, chain).collect()
    assert bag(row[:2] for row in clean_rows) == bag(
        EDGE_CASE_DOCS
    ) and keeps_clashing_columns(clean_rows)


def test_chain_scores_are_unchanged_after_save_and_load(
    spark, sample_dir, chain, tmp_path
):
    save_classifier(spark, chain, str(tmp_path / "chain"))
    docs = read_corpus_table(spark, sample_dir, "documents")
    rescored = toxicity.score_toxicity(
        docs, toxicity.load_chain(spark, str(tmp_path / "chain"))
    )
    assert rescored.collect() == toxicity.score_toxicity(docs, chain).collect()


def test_chained_classifier_uses_previous_prediction(spark):
    rng = random.Random(8)
    toxic_words = [f"rude{word}" for word in random_words(rng, 25)]
    targets = [int(rng.random() < 0.25) for _ in range(1200)]
    texts = [
        " ".join(random_words(rng, 20, 200) + rng.sample(toxic_words, 2 * target))
        for target in targets
    ]
    labels = create_local_table(
        spark, zip(range(1200), targets, targets), "doc_id long, a int, b int"
    )
    links = toxicity.train_chain(
        documents(spark, enumerate(texts)), labels, ["a", "b"]
    ).links
    assert links["b"].input_weights[-1] > 1
    assert links["b"].word_weights.sum() < links["a"].word_weights.sum()


def test_chain_learns_rare_predictive_word_in_large_vocabulary(spark):
    # The abusive text is synthetic test data.
    long_toxic_text = " ".join(random_words(random.Random(11), 10_000, 10**7))
    texts = [f"{long_toxic_text} {n}" for n in range(12)] + [
        f"snarglefoot {n}" for n in range(12, 22)
    ]
    texts += [f"calm {n}" for n in range(22, 300)]
    labels = create_local_table(
        spark, [(n, int(n < 22)) for n in range(300)], "doc_id long, toxic int"
    )
    model = toxicity.train_chain(documents(spark, enumerate(texts)), labels, ["toxic"])
    clean_docs = toxicity.drop_toxic(
        documents(spark, [(1, "snarglefoot"), (2, "calm")]), model
    )
    assert [row.doc_id for row in clean_docs.collect()] == [2]
    assert len(model.vocabulary) > 10_000


def test_models_trained_on_empty_data_can_score(spark):
    docs = documents(spark, EDGE_CASE_DOCS[:5])
    empty_docs = documents(spark, [])
    labels = create_local_table(spark, [], SCHEMAS["labels"])
    empty_chain = toxicity.train_chain_from_keywords(empty_docs, labels)
    assert toxicity.drop_toxic(docs, empty_chain).count() == 5
    assert toxicity.score_toxicity(empty_docs, empty_chain).isEmpty()
    model = quality.train_quality_model(empty_docs, labels)
    assert {row[1:] for row in quality.score_quality(docs, model).collect()} == {
        (0.5, 0)
    }
    assert quality.score_quality(empty_docs, model).isEmpty()


def test_labelled_sample_limits_size_and_resolves_label_conflicts(spark):
    docs = documents(spark, zip([1, 2, 3, 3, 4, None, 5], "aabbcde"))
    label_rows = [(1, 0), (2, 1), (3, 0), (3, 1), (4, None), (None, 1), (5, 0), (6, 1)]
    labels = create_local_table(spark, label_rows, "doc_id long, mark int")
    sample = labelled_sample(docs, labels, 10, 0).select("text", "mark")
    assert bag(sample.collect()) == [("a", 1), ("b", 1), ("e", 0)]
    assert labelled_sample(docs, labels, 1, 0).count() == 1


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(9)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(3, 8))
    values = rng.normal(size=8)
    model = quality.FactorisationMachine((), np.zeros(0), np.zeros(0), weights, factors)
    logits, _ = model.logits(
        quality.SparseFeatures(np.arange(8), values, np.array([5, 3]))
    )
    for logit, indices in zip(logits, (range(5), range(5, 8))):
        interactions = (
            a @ b for a, b in combinations((factors * values).T[indices], 2)
        )
        assert logit == pytest.approx(
            weights[-1] + weights[indices] @ values[indices] + sum(interactions)
        )


def test_factorisation_machine_learns_xor_interaction(spark, tmp_path):
    rows = [
        (n, f"{('verse', 'code')[n % 2]} w{n}", "ab"[n // 2 % 2]) for n in range(400)
    ]
    docs = create_local_table(spark, rows, "doc_id long, text string, site string")
    labels = docs.selectExpr(
        "doc_id", "int(startswith(text, 'v') = (site = 'a')) AS quality"
    )
    trained_model = quality.train_quality_model(
        docs, labels.filter("doc_id < 300"), ["site"]
    )
    save_classifier(spark, trained_model, str(tmp_path / "model"))
    model = quality.load_quality_model(spark, str(tmp_path / "model"))
    scored = quality.score_quality(docs.filter("doc_id >= 300"), model).join(
        labels, "doc_id"
    )
    assert scored.filter("predicted = quality").count() >= 95

    edge_case_docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCS)).withColumn(
        "site", F.expr("string(NULL)")
    )
    scores = [
        row.score for row in quality.score_quality(edge_case_docs, model).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4]


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    scored = plans.quality_scores(spark, sample_dir).collect()
    labels = dict(
        read_corpus_table(spark, sample_dir, "labels").drop("toxic").collect()
    )
    held_out = {row.doc_id for row in scored if row.held_out}
    assert held_out == {
        r.doc_id for r in scored if zlib.crc32(str(r.doc_id).encode()) % 4 == 2
    }
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out), 0) for doc_id, label in labels.items()
    ]
    create_local_table(spark, flipped_labels, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = read_corpus_table(spark, sample_dir, "documents").repartition(3)
    masked_docs = docs.withColumns({"lang": F.lit("?"), "source": F.lit("?")})
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert bag(plans.quality_scores(spark, str(tmp_path)).collect()) == bag(scored)

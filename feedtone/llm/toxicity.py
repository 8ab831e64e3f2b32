"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier takes a text's words and the upstream classifiers' probabilities as features. It is
trained on out-of-fold probabilities, so label leakage does not make it over-rely on them for unseen
texts. See Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification"
(2011).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm.frames import sliced_udf
from feedtone.llm.learning import (
    labelled_sample,
    sanitised_text,
    load_classifier_fields,
    sigmoid,
)
from feedtone.llm.words import (
    to_list_array,
    hash_words_and_stems,
    count_term_frequencies,
)
from feedtone.storage.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 20_000
FOLDS = 3
THRESHOLD = 0.5

# Keywords that assign categories to toxic texts when only a binary toxic label is available.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Minimum log-likelihood ratio on a model's training rows for a word to be used as a feature.
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
# A word's prefix is also a token, so learned weights generalise to its other forms.
_STEM_LENGTH = 4
# Term frequency cap. Further repeats add no signal, as in a text that repeats one line.
_SIGNIFICANT_REPEATS = 3
# The ridge penalty applies in full at the minimum log-likelihood ratio and decays with its square.
_WORD_LASSO, _WORD_RIDGE = 0.02, 1.0
# Using an upstream classifier's output is penalised less than relearning its word weights.
_EARLIER_RIDGE, _LENGTH_RIDGE = 0.002, 1.0
_TRAINING_STEPS = 120


class WordCounts(NamedTuple):
    """Sparse weighted term frequencies by text (``row``) and ``word``, plus each text's length."""

    row: np.ndarray
    word: np.ndarray
    strength: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(
        cls,
        row: np.ndarray,
        word: np.ndarray,
        frequency: np.ndarray,
        n_words: np.ndarray,
    ) -> WordCounts:
        """Scale capped term frequencies by a weight that favours short texts, with a 0.5 floor."""
        length_weights = (1 + np.sqrt(200 / (n_words + 20))) / 2
        return cls(
            row,
            word,
            np.minimum(frequency, _SIGNIFICANT_REPEATS) * length_weights[row],
            n_words,
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression over word counts, text length and upstream probabilities."""

    word_weights: np.ndarray
    input_weights: np.ndarray

    def predict(self, counts: WordCounts, inputs: np.ndarray) -> np.ndarray:
        terms = self.word_weights[counts.word] * counts.strength
        return sigmoid(
            np.bincount(counts.row, terms, len(inputs)) + inputs @ self.input_weights
        )


@dataclass(frozen=True)
class ToxicityChain:
    """One ``CategoryClassifier`` per category, in order, over a sorted word hash vocabulary."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryClassifier]

    def probabilities(self) -> Column:
        """Return a struct with each category's probability for the full ``text``."""
        schema = ", ".join(f"`{category}` double" for category in self.links)
        return sliced_udf(self._predict, schema)(sanitised_text())

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        hashes, n_words = hash_words_and_stems(texts, _STEM_LENGTH)
        positions, word_ids = _lookup_hashes(self.vocabulary, hashes.view(np.int64))
        rows = np.repeat(np.arange(len(texts)), n_words)[positions // 2]
        counts = WordCounts.of(
            *count_term_frequencies(word_ids, np.bincount(rows, minlength=len(texts))),
            n_words,
        )
        probs: dict[str, np.ndarray] = {}
        for category, classifier in self.links.items():
            probs[category] = classifier.predict(
                counts, _dense_features(counts, list(probs.values()))
            )
        return pa.record_batch(probs).to_struct_array()


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> ToxicityChain:
    """Train a chain to predict the 0/1 label columns ``categories``, in order, from ``text``.

    Training uses a ``labelled_sample`` of at most ``max_rows`` texts. Only counts of the selected
    vocabulary, whose size is not capped, are collected to the driver. A category with no positive
    examples, as with empty input tables, gets probabilities below 0.5.
    """
    sample = _sample(docs, labels.select("doc_id", *categories), max_rows, seed)
    return _train(sample, {category: F.col(category) == 1 for category in categories})


def train_chain_from_keywords(
    docs: DataFrame,
    labels: DataFrame,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> ToxicityChain:
    """Train a chain as in ``train_chain``, from labels that have only ``toxic``.

    A toxic text is labelled with every category whose keywords it matches, or ``other`` if none.
    The chain ends with ``toxic`` itself. Keywords are not used for scoring.
    """
    sample = _sample(docs, labels.select("doc_id", "toxic"), max_rows, seed)
    is_toxic = F.col("toxic") == 1

    def contains_any(terms: Sequence[str]) -> Column:
        return F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, terms))})\b")

    keyword_targets = {
        category: is_toxic & contains_any(terms) for category, terms in keywords.items()
    }
    is_other = is_toxic & ~contains_any(
        [term for terms in keywords.values() for term in terms]
    )
    return _train(sample, {**keyword_targets, "other": is_other, "toxic": is_toxic})


def load_chain(spark: SparkSession, path: str) -> ToxicityChain:
    """Load a chain written by ``save_classifier``."""
    fields = load_classifier_fields(spark, path)
    classifiers = {
        name: CategoryClassifier(*map(np.array, params.values()))
        for name, params in fields["links"].items()
    }
    return ToxicityChain(np.array(fields["vocabulary"], np.int64), classifiers)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``p_<category>``, their maximum as ``score``, and ``rejected``.

    Scores depend only on the full ``text``, so duplicate rows score the same and null ids or extra
    columns have no effect. Null text is treated as empty. Scores >= ``threshold`` are rejected.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("p"))
    score = _max_probability(F.col("p"), chain)
    return scored.select(
        "doc_id",
        *(F.col("p")[category].alias(f"p_{category}") for category in chain.links),
        score.alias("score"),
        (score >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` rejects, keeping all columns."""
    return docs.filter(_max_probability(chain.probabilities(), chain) < threshold)


def _max_probability(probabilities: Column, chain: ToxicityChain) -> Column:
    return F.array_max(F.array(*(probabilities[category] for category in chain.links)))


def _sample(docs: DataFrame, labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    texts = docs.select("doc_id", sanitised_text().alias("text"))
    return labelled_sample(texts, labels, max_rows, seed)


def _train(sample: DataFrame, targets: Mapping[str, Column]) -> ToxicityChain:
    vocabulary, counts, labels = _collect_training_data(
        sample, F.array(*targets.values()), len(targets)
    )
    all_rows = np.ones(len(labels), bool)
    fold_ids = np.arange(len(labels)) % FOLDS
    classifiers, out_of_fold = {}, []
    for category, target in zip(targets, labels.T):
        inputs = _dense_features(counts, out_of_fold)
        fit = _make_fitter(counts, inputs, target, len(vocabulary))
        classifiers[category] = fit(all_rows)
        if len(classifiers) < len(targets):
            fold_probs = [
                fit(fold_ids != fold).predict(counts, inputs) for fold in range(FOLDS)
            ]
            out_of_fold.append(np.choose(fold_ids, fold_probs))
    return ToxicityChain(vocabulary, classifiers)


def _collect_training_data(
    sample: DataFrame, labels: Column, n_labels: int
) -> tuple[np.ndarray, WordCounts, np.ndarray]:
    """Select the vocabulary on the executors, then collect its counts and the sample's labels."""
    bag = sliced_udf(
        _bags_of_words, "n_words long, words array<long>, frequencies array<long>"
    )("text")
    with scratch_scope():
        bags = materialize(
            sample.select("lot", labels.alias("marks"), bag.alias("bag"))
        )
        vocabulary = _select_vocabulary(bags)
        rows = bags.select("lot", "marks", "bag.n_words").toArrow().sort_by("lot")
        entries = bags.select(
            "lot", F.inline(F.arrays_zip("bag.words", "bag.frequencies"))
        )
        vocab_entries = entries.toDF("lot", "word", "frequency").join(
            F.broadcast(vocabulary), "word"
        )
        term_freqs = vocab_entries.toArrow().sort_by(
            [("lot", "ascending"), ("word", "ascending")]
        )
    hashes, word_ids = np.unique(term_freqs["word"].to_numpy(), return_inverse=True)
    row_ids = np.searchsorted(rows["lot"].to_numpy(), term_freqs["lot"].to_numpy())
    counts = WordCounts.of(
        row_ids,
        word_ids,
        term_freqs["frequency"].to_numpy(),
        rows["n_words"].to_numpy(),
    )
    return (
        hashes,
        counts,
        np.array(rows["marks"].to_pylist(), float).reshape(-1, n_labels),
    )


def _bags_of_words(texts: pa.Array) -> pa.StructArray:
    hashes, n_words = hash_words_and_stems(texts, _STEM_LENGTH)
    rows, words, frequencies = count_term_frequencies(
        hashes.view(np.int64), 2 * n_words
    )
    sizes = np.bincount(rows, minlength=len(texts))
    list_columns = {
        "words": to_list_array(words, sizes),
        "frequencies": to_list_array(frequencies, sizes),
    }
    return pa.record_batch({"n_words": n_words, **list_columns}).to_struct_array()


def _select_vocabulary(bags: DataFrame) -> DataFrame:
    """Select all words that are strongly over-represented in positive examples."""
    is_positive = F.array_max("marks").cast("int").alias("marked")
    base_rate = bags.agg(F.avg(is_positive)).first()[0] or 0.0
    words = bags.select(is_positive, F.explode("bag.words").alias("word"))
    doc_freqs = words.groupBy("word").agg(
        F.count("*").alias("n"), F.sum("marked").alias("k")
    )
    n, k = F.col("n"), F.col("k")
    # The word must at least double the odds of a positive label.
    return doc_freqs.filter(
        (k >= 2) & (k * (1 - base_rate) >= 2 * (n - k) * base_rate)
    ).select("word")


def _lookup_hashes(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of in-vocabulary hashes and their indices in the sorted vocabulary."""
    # A low-bits lookup table rejects nearly all unknown words before the slower binary search.
    low_bits_mask = (1 << 18) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[vocabulary & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[hashes & low_bits_mask])
    word_ids = np.searchsorted(vocabulary[:-1], hashes[candidates])
    in_vocab = vocabulary[word_ids] == hashes[candidates]
    return candidates[in_vocab], word_ids[in_vocab]


def _dense_features(counts: WordCounts, upstream_probs: list[np.ndarray]) -> np.ndarray:
    """Stack the intercept, a length term (negligible unless long) and upstream probabilities."""
    return np.column_stack(
        [np.ones(len(counts.n_words)), np.log1p(counts.n_words / 500), *upstream_probs]
    )


def _make_fitter(
    counts: WordCounts, inputs: np.ndarray, target: np.ndarray, vocab_size: int
) -> Callable[[np.ndarray], CategoryClassifier]:
    """Return a function that fits a classifier on a row mask by resilient propagation (Rprop).

    Word weights are non-negative, so benign text cannot mask a toxic passage. Words with strong
    evidence are barely penalised, so they keep a weight even when correlated with other words.
    """
    input_penalties = np.array(
        [0.0, _LENGTH_RIDGE] + [_EARLIER_RIDGE] * (inputs.shape[1] - 2)
    )

    def fit(train_mask: np.ndarray) -> CategoryClassifier:
        relative_llr = (
            _log_likelihood_ratios(counts, target, train_mask, vocab_size)
            / _MIN_LOG_LIKELIHOOD_RATIO
        )
        feature_mask = relative_llr >= 1
        ridge_scale = np.maximum(relative_llr, 1) ** -2
        weights = np.zeros(vocab_size + inputs.shape[1])
        classifier = CategoryClassifier(weights[:vocab_size], weights[vocab_size:])
        step_sizes = np.full(len(weights), 0.1)
        prev_signs = np.zeros(len(weights))
        for _ in range(_TRAINING_STEPS):
            errors = (classifier.predict(counts, inputs) - target) * train_mask
            word_grads = np.bincount(
                counts.word, errors[counts.row] * counts.strength, vocab_size
            )
            word_grads = (
                word_grads * feature_mask
                + _WORD_LASSO
                + _WORD_RIDGE * ridge_scale * classifier.word_weights
            )
            input_grads = errors @ inputs + input_penalties * classifier.input_weights
            # An empty, non-toxic pseudo-observation keeps the intercept low when there are no rows.
            input_grads[0] += sigmoid(classifier.input_weights[0]) - 0.01
            signs = np.sign(np.concatenate([word_grads, input_grads]))
            sign_products = signs * prev_signs
            step_sizes = np.clip(
                step_sizes
                * np.select([sign_products > 0, sign_products < 0], [1.2, 0.5], 1.0),
                1e-4,
                0.5,
            )
            prev_signs = np.where(sign_products < 0, 0.0, signs)
            weights -= step_sizes * prev_signs
            np.maximum(classifier.word_weights, 0.0, out=classifier.word_weights)
        return classifier

    return fit


def _log_likelihood_ratios(
    counts: WordCounts, target: np.ndarray, train_mask: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Compute the log-likelihood ratio of each word's positive rate against the base rate."""
    n, k = (
        np.bincount(counts.word, row_weights[counts.row], vocab_size)
        for row_weights in (train_mask, train_mask * target)
    )
    base_rate = (target[train_mask].sum() + 0.5) / (train_mask.sum() + 1)

    def llr_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9)
        )

    return llr_term(k, n * base_rate) + llr_term(n - k, n * (1 - base_rate))

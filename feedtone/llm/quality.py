"""A quality classifier: a factorisation machine over words, text structure and metadata.

Every feature has a linear weight and a latent factor vector, and pairwise interactions are dot
products of those vectors. The sum over all pairs equals half the difference between the squared sum
of the vectors and the sum of their squares, so scoring is linear in text length. See Rendle,
"Factorization machines" (ICDM 2010).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    hash_normalized_words,
    counts_to_offsets,
    count_term_frequencies,
    to_utf8_bytes,
)

MAX_TRAINING_ROWS = 12_000
THRESHOLD = 0.7
WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

# Byte classes whose proportions are used as features. All other bytes form an extra symbol class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    bytes(range(128, 256)),
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (index for index, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# One proportion per byte class, four line statistics and five word statistics.
_N_STATISTICS = len(_BYTE_CLASSES) + 1 + 4 + 5
_N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _N_STATISTICS
_FEATURES_SCHEMA = (
    "words array<smallint>, shares array<float>, tags array<int>, shape array<float>"
)

_STEPS, _BATCH_ROWS = 1200, 48
_LEARNING_RATE = 0.3
_FACTOR_RATE = 0.05
_FIRST_SPREAD = 0.02
_PENALTY = 1e-3


class SparseFeatures(NamedTuple):
    """Non-zero feature indices and values, concatenated by text with ``sizes`` entries each."""

    number: np.ndarray
    value: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """Quality model. ``metadata`` names the categorical columns; the last weight is the bias."""

    metadata: tuple[str, ...]
    shape_means: np.ndarray
    shape_spreads: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self) -> Column:
        """Return the probability that the full ``text`` is of good quality."""
        return sliced_udf(self._predict, "double")(
            sanitised_text(), _tags(self.metadata)
        )

    def logits(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and the weighted sum of its factor vectors."""
        starts = counts_to_offsets(features.sizes)[:-1]
        scaled = self.factors.take(features.number, axis=1) * features.value
        factor_sums = np.add.reduceat(scaled, starts, axis=1)
        unary_terms = self.weights[features.number] * features.value - 0.5 * (
            scaled * scaled
        ).sum(axis=0)
        return (
            self.weights[-1]
            + np.add.reduceat(unary_terms, starts)
            + 0.5 * (factor_sums**2).sum(0),
            factor_sums,
        )

    def features(self, raw_features: pa.StructArray) -> SparseFeatures:
        """Map words, metadata tags and standardised statistics into one sparse feature space."""
        n_texts = len(raw_features)
        words, word_values, tags, stats = (
            field.flatten().to_numpy() for field in raw_features.flatten()
        )
        tags = tags.reshape(n_texts, -1)[:, 1:]
        z_scores = (stats.reshape(n_texts, -1) - self.shape_means) / self.shape_spreads
        stat_indices = np.tile(
            np.arange(_N_FEATURES - _N_STATISTICS, _N_FEATURES), (n_texts, 1)
        )
        indices = np.hstack([tags + WORD_BUCKETS, stat_indices])
        values = np.hstack([np.full(tags.shape, 0.5), np.arcsinh(z_scores) / 2])
        n_words = raw_features.field("words").value_lengths().to_numpy()
        insert_positions = np.repeat(counts_to_offsets(n_words)[1:], indices.shape[1])
        return SparseFeatures(
            np.insert(words.astype(np.int64), insert_positions, indices.ravel()),
            np.insert(word_values.astype(float), insert_positions, values.ravel()),
            n_words + indices.shape[1],
        )

    def _predict(self, texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.logits(self.features(_extract_features(texts, tags)))[0])
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> FactorisationMachine:
    """Train a model to predict the 0/1 ``quality`` label from ``text`` and ``metadata`` columns.

    Training uses features from a ``labelled_sample`` of at most ``max_rows`` texts. If the sample
    is empty, as with empty input tables, every score is 0.5.
    """
    inputs = docs.select(
        "doc_id", sanitised_text().alias("text"), _tags(metadata).alias("tags")
    )
    sample = labelled_sample(inputs, labels.select("doc_id", "quality"), max_rows, seed)
    features_col = sliced_udf(_extract_features, _FEATURES_SCHEMA)(
        "text", "tags"
    ).alias("described")
    table = sample.select("lot", "quality", features_col).toArrow().sort_by("lot")
    raw_features = table["described"].combine_chunks()
    target = table["quality"].to_numpy()

    stats = raw_features.field("shape").flatten().to_numpy().reshape(-1, _N_STATISTICS)
    scaling_stats = stats.astype(float) if len(stats) else np.zeros((1, _N_STATISTICS))
    model = FactorisationMachine(
        tuple(metadata),
        shape_means=scaling_stats.mean(axis=0),
        shape_spreads=scaling_stats.std(axis=0) + 0.01,
        weights=np.zeros(_N_FEATURES + 1),
        factors=np.zeros((rank, _N_FEATURES)),
    )
    if len(target):
        _fit_adagrad(model, raw_features, target, np.random.default_rng(seed))
    return model


def load_quality_model(spark: SparkSession, path: str) -> FactorisationMachine:
    """Load a quality model written by ``save_classifier``."""
    metadata, *arrays = load_classifier_fields(spark, path).values()
    return FactorisationMachine(tuple(metadata), *map(np.array, arrays))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and 0/1 ``predicted`` (``score >= threshold``).

    Scores depend only on the full text and the model's metadata columns, so duplicate rows score
    the same and null ids or extra columns have no effect. Null text is treated as empty, and null
    metadata is its own category.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _tags(metadata: Sequence[str]) -> Column:
    """Build an array of the metadata column count followed by each value's hash bucket."""
    buckets = [
        F.pmod(F.hash(F.lit(name), name), F.lit(METADATA_BUCKETS)) for name in metadata
    ]
    return F.array(F.lit(len(buckets)), *buckets)


def _extract_features(texts: pa.Array, tags: pa.Array) -> pa.StructArray:
    """Extract each text's L2-normalised hashed word vector, tags and structure statistics."""
    hashes, n_words = hash_normalized_words(texts)
    rows, words, frequencies = count_term_frequencies(
        (hashes % np.uint64(WORD_BUCKETS)).astype(np.int32), n_words
    )
    n_distinct = np.bincount(rows, minlength=len(texts))
    relative_freqs = frequencies / n_words[rows]
    n_bytes = pc.binary_length(texts).to_numpy()
    stats = np.column_stack(
        [
            np.sqrt([_layout_features(text) for text in to_utf8_bytes(texts)]),
            np.log1p(n_words),
            10 / (n_words + 10),
            np.log((n_bytes + 1) / (n_words + 1)),
            np.log(n_distinct + 2) / np.log(n_words + 2),
            np.sqrt(np.bincount(rows, relative_freqs**2, len(texts))),
        ]
    )
    fields = {
        "words": to_list_array(words.astype(np.int16), n_distinct),
        "shares": to_list_array(np.sqrt(relative_freqs).astype(np.float32), n_distinct),
        "tags": tags,
        "shape": to_list_array(
            stats.astype(np.float32).ravel(), np.full(len(texts), _N_STATISTICS)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _layout_features(text: bytes) -> list[float]:
    """Compute the proportions of each byte class and of duplicate, short and sentence-end lines."""
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    distinct_lines = set(lines)
    n_lines = max(len(lines), 1)
    n_bytes = max(len(text), 1)
    return [
        *(
            np.bincount(byte_classes, minlength=len(_BYTE_CLASSES) + 1) / n_bytes
        ).tolist(),
        (len(lines) - len(distinct_lines)) / n_lines,
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / n_bytes,
        sum(len(line) < 30 for line in lines) / n_lines,
        sum(line[-1] in b'.?"' for line in lines) / n_lines,
    ]


def _fit_adagrad(
    model: FactorisationMachine,
    texts: pa.StructArray,
    target: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place by minimising log loss with mini-batch AdaGrad."""
    weight_accumulator = np.full_like(model.weights, 1e-3)
    factor_accumulator = np.full_like(model.factors, 1e-3)
    initialised = np.zeros(_N_FEATURES, bool)
    for _ in range(_STEPS):
        rows = rng.integers(len(target), size=_BATCH_ROWS)
        batch = model.features(texts.take(rows))
        active = np.flatnonzero(np.bincount(batch.number, minlength=_N_FEATURES))
        # Randomly initialise factors on first use, so features unseen in training have no effect.
        new_features = active[~initialised[active]]
        model.factors[:, new_features] = rng.normal(
            0, _FIRST_SPREAD, (len(model.factors), len(new_features))
        )
        initialised[new_features] = True

        logits, factor_sums = model.logits(batch)
        errors = (sigmoid(logits) - target[rows]) / _BATCH_ROWS
        entry_grads = np.repeat(errors, batch.sizes) * batch.value
        terms = [
            entry_grads,
            entry_grads * batch.value,
            *(entry_grads * np.repeat(factor_sums, batch.sizes, axis=1)),
        ]
        linear_term, self_term, *interaction_terms = (
            np.bincount(batch.number, term)[active] for term in terms
        )

        gradients = np.append(
            linear_term + _PENALTY * model.weights[active], errors.sum()
        )
        _adagrad_step(
            model.weights,
            weight_accumulator,
            np.append(active, -1),
            gradients,
            _LEARNING_RATE,
        )
        gradients = (
            np.array(interaction_terms)
            + (_PENALTY - self_term) * model.factors[:, active]
        )
        _adagrad_step(
            model.factors, factor_accumulator, active, gradients, _FACTOR_RATE
        )


def _adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator[..., indices] += gradients**2
    params[..., indices] -= (
        learning_rate * gradients / np.sqrt(accumulator[..., indices])
    )

"""Quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent score, and ordered
thresholds map it to grades: ``P(grade >= g) = sigmoid(weights . features - threshold[g])``. Unlike
with one classifier per grade, the probabilities are always consistent, and every rating trains the
same weights.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stepwell.llm.corpus import sample_by_label
from stepwell.llm.kernels.arrays import (
    from_binary,
    mix64,
    offsets_to_row_indices,
    sigmoid,
    to_binary,
)
from stepwell.llm.kernels.linear import (
    NUM_FEATURES,
    SparseRows,
    hash_to_feature_index,
    minimise,
)
from stepwell.llm.kernels.words import (
    LOWER_CASE_ALPHANUMERIC,
    Words,
    repeated_window_mask,
)
from stepwell.llm.tasks import annotate, batch_from_columns, map_slices

_BYTE_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        f"{string.ascii_letters}{string.digits}".encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)
"""Maps letters to ``a`` or ``A`` and digits to ``0``; other ASCII bytes are unchanged."""

_EXAMPLE_SCHEMA = (
    "doc_id BIGINT, grade DOUBLE, weight DOUBLE, columns BINARY, values BINARY"
)
_PREDICTION_SCHEMA = "expected_grade DOUBLE, tail_probability DOUBLE"


@dataclass(frozen=True)
class QualityGrader:
    """An ordinal model: ascending ``grades``, ``thresholds`` between them and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        *,
        docs_per_grade: int = 4000,
        bytes_per_grade: int = 8 << 20,
        penalty: float = 2e-6,
        steps: int = 150,
    ) -> QualityGrader:
        """Train on ``ratings``, which map each ``doc_id`` to a ``grade`` on a small integer scale.

        Each grade is sampled down to at most ``docs_per_grade`` full texts and ``bytes_per_grade``
        bytes, then reweighted to its original proportion. Null grades and ids are ignored. If an id
        has several grades, the highest is used.
        """
        labels = ratings.selectExpr("doc_id", "int(grade) AS label")
        sample = sample_by_label(docs, labels, docs_per_grade, bytes_per_grade)
        examples = (
            map_slices(sample, _build_training_examples, _EXAMPLE_SCHEMA)
            .toArrow()
            .sort_by("doc_id")
        )
        grades, grade_indices = np.unique(
            examples["grade"].to_numpy(), return_inverse=True
        )
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.zeros(NUM_FEATURES, np.float32))
        columns, offsets = from_binary(examples["columns"], np.int32)
        features = SparseRows(
            columns, from_binary(examples["values"], np.float32)[0], offsets
        )
        sample_weights = (
            examples["weight"].to_numpy() / examples["weight"].to_numpy().sum()
        )
        return cls(
            grades,
            *_fit_ordinal_regression(
                features, grade_indices, sample_weights, penalty, steps
            ),
        )

    def grade(self, docs: DataFrame, at_least: float) -> DataFrame:
        """Add each text's ``expected_grade``, and P(grade >= at_least) as ``tail_probability``.

        Null text is treated as empty. A model trained on no ratings returns nulls, and one trained
        on a single grade predicts it with probability 1. All rows are preserved, including
        duplicates, and existing columns with either output name are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            lambda texts: broadcast_model.value.predict(texts, at_least),
            _PREDICTION_SCHEMA,
        )

    def predict(
        self, texts: pa.Array, at_least: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected grade and P(grade >= at_least) for each text."""
        if not len(self.grades):
            return (np.full(len(texts), None),) * 2
        tail_probs = _compute_tail_probabilities(
            extract_text_features(texts).dot(self.weights), self.thresholds
        )
        return (
            -np.diff(tail_probs) @ self.grades,
            tail_probs[:, np.searchsorted(self.grades, at_least)],
        )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of the relative frequencies of each text's words and token shapes.

    A shape encodes the character classes of a token's first byte and last two bytes, and whether
    the token is part of a repeated n-gram. Shapes let the model generalise all-caps text, markup
    and spam to unseen words.
    """
    words = Words.of(texts, LOWER_CASE_ALPHANUMERIC)
    tokens = Words.of(texts)
    token_bytes, byte_offsets = from_binary(tokens.values)
    shapes = repeated_window_mask(tokens.hashes(), tokens.offsets, 3).astype(np.uint64)
    for positions in (
        byte_offsets[:-1],
        np.maximum(byte_offsets[1:] - 2, byte_offsets[:-1]),
        byte_offsets[1:] - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE[token_bytes[positions]]
    row_indices = np.concatenate(
        (offsets_to_row_indices(words.offsets), offsets_to_row_indices(tokens.offsets))
    )
    hashes = np.concatenate((words.hashes(), mix64(shapes)))
    counts = SparseRows.counting(row_indices, hash_to_feature_index(hashes), len(texts))
    totals = np.repeat(words.counts + tokens.counts, np.diff(counts.offsets)).astype(
        np.float32
    )
    return SparseRows(counts.columns, np.sqrt(counts.values / totals), counts.offsets)


def cumulative_link_loss(
    params: np.ndarray,
    features: SparseRows,
    grade_indices: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the logarithms of the gaps between
    consecutive thresholds, which keeps the thresholds ordered throughout optimisation.
    """
    weights = params[:NUM_FEATURES]
    threshold_params = params[NUM_FEATURES:]
    tail_probs = _compute_tail_probabilities(
        features.dot(weights), _decode_thresholds(threshold_params)
    )
    row_indices = np.arange(len(grade_indices))
    p_at_least = tail_probs[row_indices, grade_indices]
    p_above = tail_probs[row_indices, grade_indices + 1]
    likelihood = np.maximum(p_at_least - p_above, 1e-15)
    lower_term, upper_term = (
        sample_weights * p * (1 - p) / likelihood for p in (p_at_least, p_above)
    )
    threshold_grad = (
        np.bincount(grade_indices, lower_term)[1:]
        - np.bincount(grade_indices, upper_term)[:-1]
    )
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, np.diff(_decode_thresholds(threshold_params))
    )
    weight_grad = features.weighted_sum(upper_term - lower_term) + penalty * weights
    loss = penalty / 2 * (weights @ weights) - sample_weights @ np.log(likelihood)
    return loss, np.concatenate((weight_grad, threshold_param_grad))


def _fit_ordinal_regression(
    features: SparseRows,
    grade_indices: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its thresholds and weights.

    Thresholds are optimised relative to the score of the mean feature vector. Without this centring
    they are nearly collinear with features common to all texts, which slows convergence.
    """
    mean_features = features.weighted_sum(sample_weights)

    def uncentre(params: np.ndarray) -> np.ndarray:
        shifted = params.copy()
        shifted[NUM_FEATURES] += mean_features @ params[:NUM_FEATURES]
        return shifted

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = cumulative_link_loss(
            uncentre(params), features, grade_indices, sample_weights, penalty
        )
        gradient[:NUM_FEATURES] += gradient[NUM_FEATURES] * mean_features
        return loss, gradient

    best_params = uncentre(
        minimise(objective, np.zeros(NUM_FEATURES + grade_indices.max()), steps)
    )
    return _decode_thresholds(best_params[NUM_FEATURES:]), best_params[
        :NUM_FEATURES
    ].astype(np.float32)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.append(threshold_params[0], np.exp(np.minimum(threshold_params[1:], 20)))
    )


def _compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade >= g) for each grade, starting at 1 and followed by a final column of 0."""
    return sigmoid(scores[:, None] - np.concatenate(([-np.inf], thresholds, [np.inf])))


def _build_training_examples(rows: pa.RecordBatch) -> pa.RecordBatch:
    features = extract_text_features(rows["text"])
    packed_features = (
        to_binary(array, features.offsets)
        for array in (features.columns, features.values)
    )
    return batch_from_columns(
        _EXAMPLE_SCHEMA, rows["doc_id"], rows["label"], rows["weight"], *packed_features
    )
